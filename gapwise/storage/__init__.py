"""Persistence for job outputs and state, as Parquet directories on shared storage."""
