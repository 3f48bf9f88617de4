"""Input sources: stored logs and tables, Kafka, and data generators."""
