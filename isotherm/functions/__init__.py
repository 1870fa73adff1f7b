"""Column expressions for time, numeric, geospatial and text operations."""
