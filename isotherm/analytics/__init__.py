"""Time-series and geospatial weather analytics."""
