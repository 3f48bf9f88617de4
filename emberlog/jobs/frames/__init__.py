"""Jobs for readings and other topics encoded as Avro frames, with schema evolution."""
