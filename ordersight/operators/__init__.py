"""Reusable DataFrame operators: deduplication, joins, ranking, sketches, sampling, checks."""
