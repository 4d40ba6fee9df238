"""Reusable DataFrame operators: ranking, joins, aggregates, sketches, clustering."""
