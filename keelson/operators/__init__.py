"""Operators composed from DataFrame operations: indexing, ordering, grouping,
field projections, weather interpolation and user functions."""
