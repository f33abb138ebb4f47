"""Idempotent batch jobs. Each takes DataFrames and an output folder."""
