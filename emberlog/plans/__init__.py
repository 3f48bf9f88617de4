"""Query plan helpers: lineage truncation, size checks and skew detection."""
