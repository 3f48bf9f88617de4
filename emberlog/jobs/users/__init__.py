"""Jobs for user registrations."""
