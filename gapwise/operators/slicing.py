"""Range-partition the ordered rows of hot keys into contiguous slices of roughly equal size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from gapwise.functions.stages import Stages
from gapwise.functions.times import trunc_div
from gapwise.operators.skew import SAMPLE_SEED, cached_sample, detect_hot_keys
from gapwise.spark import get_shuffle_partitions

SLICE_COLUMN = "slice_number"

# Caps the number of split points and all per-slice state. Past this limit, slices get larger.
MAX_SLICES = 2**15

# Slices are hashed to shuffle partitions; many slices per partition keep the partitions balanced.
_SLICES_PER_PARTITION = 32
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicingPlan:
    """Plan for splitting hot keys into slices.

    Attributes:
        is_hot: predicate matching rows whose key is split.
        numbering: stages that compute ``SLICE_COLUMN``, which is non-decreasing in a key's sort
            order and constant for a key that is not split.
        blocked_by_copies: whether more rows tie on all order columns than a task should process.
            No split point can separate such rows.
    """

    is_hot: Column
    numbering: Stages
    blocked_by_copies: bool


def plan_slices(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> SlicingPlan | None:
    """Find the hot keys and their split points in one read of the key and order columns.

    Unlike the partition ids of ``repartitionByRange``, the slice number is a pure function of
    the row, so every pass over the data and every retried task sees the same slices.
    """
    target_slices = min(
        MAX_SLICES, _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    with cached_sample(
        df, (*key_cols, *order_cols), target_slices * _SAMPLES_PER_SLICE
    ) as sample_df:
        hot_keys = detect_hot_keys(sample_df, key_cols)
        if hot_keys is None:
            return None
        supported_slices = max(2, hot_keys.sampled / _SAMPLES_PER_SLICE)
        num_slices = 2 ** math.ceil(math.log2(min(target_slices, supported_slices)))

        fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(hot_keys.sampled, 1))
        hot_sample_df = sample_df.where(hot_keys.condition).sample(
            fraction, SAMPLE_SEED + 1
        )
        sort_key = _global_sort_key(df, key_cols, order_cols)
        quantiles_df = _compute_split_points(hot_sample_df, sort_key, num_slices)
        split_points = json.loads(quantiles_df.select(to_json("cuts")).collect()[0][0])

    # Unsplit keys use their hash as the slice number. Sorts start with that column, so they rarely
    # need to compare strings.
    default_slice = F.hash(*key_cols) if key_cols else lit(0)
    stages = (
        {"_position": when(hot_keys.condition, sort_key), "_node": lit(0)},
        *_search(split_points, quantiles_df.schema["cuts"].dataType),
        {SLICE_COLUMN: coalesce("_node", default_slice)},
    )
    tied_fraction = (
        max(len(list(ties)) - 1 for _, ties in groupby(split_points)) / num_slices
    )
    return SlicingPlan(
        hot_keys.condition,
        stages,
        tied_fraction * hot_keys.sampled > hot_keys.sampled_per_task,
    )


def _global_sort_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Build a sort key that orders rows across all keys, in types that round-trip through JSON."""
    dtypes = dict(df.dtypes)
    parts = [xxhash64(*key_cols)] if key_cols else []
    parts += [
        unix_micros(name) if dtypes[name] == "timestamp" else col(name)
        for name in order_cols
    ]
    return struct(*(part.alias(f"_{index}") for index, part in enumerate(parts)))


def _compute_split_points(
    sample_df: DataFrame, sort_key: Column, num_slices: int
) -> DataFrame:
    """Return one row whose ``cuts`` array holds evenly spaced quantiles of a bounded sample."""
    sorted_df = sample_df.agg(sort_array(collect_list(sort_key)).alias("points"))
    count = size("points").cast("bigint")
    indexes = sequence(lit(1), lit(num_slices - 1))
    split_points = transform(
        indexes, lambda i: get("points", trunc_div(i * count, num_slices).cast("int"))
    )
    return sorted_df.select(split_points.alias("cuts"))


def _search(split_points: Sequence[dict], array_type: DataType) -> Stages:
    """Build a binary search for ``_position`` in ``2 ** n - 1`` split points, one stage per level.

    Spark generates code for this unrolled form; a loop in a higher-order function is interpreted.
    """
    node = col("_node")
    sort_key = col("_position")
    stages = []
    while split_points:
        level = from_json(lit(json.dumps(split_points[::2])), array_type)
        stages.append({"_node": 2 * node + (get(level, node) <= sort_key).cast("int")})
        split_points = split_points[1::2]
    return stages[::-1]
