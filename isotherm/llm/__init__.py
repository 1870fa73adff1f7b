"""Text preprocessing for language model training: scoring, deduplication, mixing and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Words are delimited by ASCII
whitespace, and null text is treated as an empty string.
"""
