"""Reusable DataFrame operators: ranking, joins, keyed cells, element-wise maxima, graph groups."""
