"""Storage layer: day-partitioned Parquet tables and job state persisted between steps."""
