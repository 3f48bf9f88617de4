"""Jobs for current device state, device history and fleet health."""
