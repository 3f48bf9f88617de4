"""Avro support: schemas, schema registry lookups, and encoding and decoding of framed messages."""
