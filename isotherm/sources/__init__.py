"""Data sources: the raw topic, landed files, gold directories and exported tables."""
