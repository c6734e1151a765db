"""Parquet, JDBC, Redis and console sinks. Batches can be safely replayed."""
