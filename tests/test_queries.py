"""Tests for catalog queries: parity with reference SQL on sample and edge-case tables, and empty input."""

import pytest

from gapwise.catalog import QUERIES
from gapwise.jobs import expected_sql as jobs_sql
from gapwise.plans import expected_sql as plans_sql
from gapwise.plans.sessions import SWEEP_SETTINGS
from gapwise.streaming import expected_sql as streaming_sql
from tests.compare import assert_matches_sql, values

SQL_BY_QUERY = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (jobs_sql, plans_sql, streaming_sql)
    if hasattr(module, name.upper())
}


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_sample_tables(spark, sample_tables, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_tables), SQL_BY_QUERY[name], sample_tables
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_edge_case_tables_with_hot_keys(spark, hostile_tables, sliced, name):
    assert_matches_sql(
        QUERIES[name](spark, hostile_tables), SQL_BY_QUERY[name], hostile_tables
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables(spark, empty_tables, name):
    zero_sweep_rows = sorted((*setting, 0, 0, 0, 0, 0) for setting in SWEEP_SETTINGS)
    assert values(QUERIES[name](spark, empty_tables)) == (
        zero_sweep_rows if name == "timeout_sweep" else []
    )
