"""Jobs for temperature and humidity readings from field sensors."""
