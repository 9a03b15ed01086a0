"""Relational building blocks: staging projections, joins, aggregates, checks, masking."""
