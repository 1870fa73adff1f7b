"""Structured Streaming jobs. Each takes a streaming DataFrame, its tables and a `Schedule`."""
