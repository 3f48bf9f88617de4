"""General-purpose DataFrame transformations. Reading and publishing data is left to the jobs."""
