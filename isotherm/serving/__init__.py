"""Serving layer: dashboard and report queries over the gold tables."""
