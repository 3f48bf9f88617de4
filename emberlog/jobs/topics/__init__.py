"""Topic-level jobs that are independent of payload semantics."""
