"""Batch queries.

Each query is a DataFrame transformation, with a named entry point at the end of its module that
takes ``(spark, data_dir)`` and reads the tables in that directory. ``expected_sql`` provides
DuckDB SQL reference implementations of the exact queries, which the tests compare against.
"""
