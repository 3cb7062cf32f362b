"""Relational building blocks: filters, joins, aggregates, profiles and layouts."""
