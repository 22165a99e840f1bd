"""Plain Parquet tables that are updated incrementally, one delivery at a time."""
