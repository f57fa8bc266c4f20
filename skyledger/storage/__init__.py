"""Storage for job output: shared scratch space and idempotent Parquet sinks."""
