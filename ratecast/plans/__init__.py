"""Batch jobs. Each takes DataFrames and an output directory, and writes results for downstream jobs or users."""
