"""Jobs that move farm shop sales between topics and a relational table."""
