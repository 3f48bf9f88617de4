"""Output sinks. Writes to folders and tables are idempotent."""
