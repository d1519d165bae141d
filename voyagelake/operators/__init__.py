"""DataFrame operators: Silver typing, rollups, joins and vector search."""
