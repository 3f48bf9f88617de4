"""Models trained on telemetry and sales data."""
