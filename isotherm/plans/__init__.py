"""Batch jobs that take DataFrames as input and write their output to tables."""
