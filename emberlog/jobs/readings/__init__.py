"""Jobs on the telemetry topic: filters, tables, sessions and reports."""
