"""Approximate quantiles of integer values, one row per group and quantile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
)

from gapwise.spark import coalesce_for_sketching

# A quantile's rank error is at most 1 / ACCURACY of the group size.
ACCURACY = 10_000


def compute_group_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    points: Sequence[int],
    out_of: int,
    **counts: Column,
) -> DataFrame:
    """Compute the approximate ``point / out_of`` quantiles of ``value_col`` for each group.

    The result has ``group_col``, ``point``, the exact ``counts`` and the quantile as ``value_col``.
    Each task builds a partial sketch of its own rows, so large groups do not cause skew.
    """
    estimates = percentile_approx(
        value_col, [point / out_of for point in points], ACCURACY
    )
    summary = (
        coalesce_for_sketching(df)
        .groupBy(group_col)
        .agg(
            map_from_arrays(lit(list(points)), estimates).alias("estimates"),
            F.min(value_col).alias("lowest"),
            F.max(value_col).alias("highest"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    # The sketch stores doubles, so rounding could push very large values outside the group's range.
    clamped = least(greatest("estimate", "lowest"), col("highest"))
    return summary.select("*", explode("estimates").alias("point", "estimate")).select(
        group_col, "point", *counts, clamped.alias(value_col)
    )
