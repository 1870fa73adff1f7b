"""Sinks for Parquet data lake tables and a relational database."""
