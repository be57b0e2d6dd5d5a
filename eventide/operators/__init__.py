"""Reusable DataFrame operators: ordering, windows, joins, aggregates, patterns."""
