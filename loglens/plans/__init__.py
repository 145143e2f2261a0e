"""Batch jobs, and runs of them over a folder of the Parquet log tables."""
