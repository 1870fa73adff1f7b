"""A weather lakehouse on Spark: raw JSON observations to silver and gold tables, and reports."""

__version__ = "0.1.0"
