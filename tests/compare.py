"""Test helpers for comparing results and inspecting query plans."""

import duckdb
import pytest

from gapwise.sources.tables import TABLE_SCHEMAS, table_path


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as scalars if a single column is requested."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns or ["*"]).collect()), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def get_physical_plan(df, capsys):
    """Return the operator names and full text of a DataFrame's physical plan."""
    capsys.readouterr()
    df.explain("formatted")
    plan_text = capsys.readouterr().out
    return [
        line.split()[1] for line in plan_text.splitlines() if line.startswith("(")
    ], plan_text


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB query, with a tolerance for doubles."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    sort_keys = [
        (field.name, "ascending") for field in actual.schema if field.type != "double"
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        expected_values = expected[field.name].to_pylist()
        if field.type == "double":
            expected_values = [
                None if x is None else pytest.approx(x, 1e-9, nan_ok=True)
                for x in expected_values
            ]
        assert actual[field.name].to_pylist() == expected_values, field.name
