"""Reusable DataFrame transformations that depend on column names, but not table names or paths."""
