"""Alerts for readings above a threshold, and related reports."""
