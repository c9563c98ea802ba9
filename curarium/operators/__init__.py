"""Curation operators: DataFrame transformations that do not publish their output."""
