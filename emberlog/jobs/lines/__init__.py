"""Jobs that ingest and publish readings as keyed lines of JSON text."""
