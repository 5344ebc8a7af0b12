"""Reusable DataFrame transformations from which the queries and jobs are built."""
