"""Helpers for deriving columns in stages, using intermediate columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

# Groups of named column expressions, each of which may reference earlier groups. They are not
# bound to a DataFrame, so a stream builds them once and reuses them for every micro-batch.
Stages = Sequence[Mapping[str, Column]]


def with_stages(df: DataFrame, stages: Stages) -> DataFrame:
    """Add each stage's columns in order, then drop the added columns prefixed with ``_``."""
    for columns in stages:
        df = df.withColumns(dict(columns))
    return df.drop(
        *(name for columns in stages for name in columns if name.startswith("_"))
    )
