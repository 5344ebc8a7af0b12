"""Shared corpus fixtures."""

import pytest

from tests.llm import made_up


@pytest.fixture
def odd_docs(spark):
    return made_up.with_conflicting_columns(
        made_up.create_docs_df(spark, made_up.EDGE_CASE_DOCS)
    )


@pytest.fixture
def no_docs(spark):
    return made_up.create_docs_df(spark, [])
