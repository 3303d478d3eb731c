"""Table-level building blocks. Each takes and returns lazy DataFrames."""
