"""Column expressions used by the jobs. All are built-in Spark expressions except
Unicode normalization, which Spark SQL lacks and which runs as an Arrow-batched
pandas UDF on non-ASCII values only."""
