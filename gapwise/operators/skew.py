"""Hot key detection and skew-safe joins."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from gapwise.spark import cached, estimate_input_bytes, get_shuffle_partitions
from gapwise.storage.folders import truncate_lineage

# Spark session config: the row count acceptable for one task, however small the other tasks are.
TASK_ROWS_SETTING = "spark.gapwise.taskRows"
DEFAULT_TASK_ROWS = 50_000

# Any key outside the top MAX_HOT_KEYS holds under 1 / MAX_HOT_KEYS of the rows. It is
# processed without splitting, which gives the same result.
MAX_HOT_KEYS = 4_096
MAX_BROADCAST_BYTES = 32 * 2**20

# Pass as ``row_count`` to skip hot key detection when no key needs splitting.
NO_HOT_KEYS = 0

# Number of 64-bit words in the key bitmap. With their indexes they fill MAX_BROADCAST_BYTES.
_BITMAP_WORDS = MAX_BROADCAST_BYTES // 16

SAMPLE_SEED = 7
_SAMPLES_PER_TASK = 100
# Deliberately overestimates the stored size of an event, so samples are rarely too small.
_BYTES_PER_ROW = 256


@dataclass(frozen=True)
class HotKeys:
    """Keys that individually exceed the target row count for a task.

    Attributes:
        condition: predicate matching rows with a hot key.
        sampled: number of hot-key rows in the sample.
        sampled_per_task: target task size, in sampled rows.
    """

    condition: Column
    sampled: int
    sampled_per_task: float


def target_rows_per_task(rows: DataFrame) -> int:
    """Return the configured row count below which a key is never split."""
    return int(rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def sample_for_skew(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sample ``columns`` for hot key detection. The sample affects partitioning, never results."""
    return rows.select(*columns).sample(_sample_fraction(rows), SAMPLE_SEED)


@contextmanager
def cached_sample(
    rows: DataFrame, columns: Sequence[str], target_rows: int
) -> Iterator[DataFrame]:
    """Yield a cached sample like :func:`sample_for_skew`, scaled down to suit ``target_rows``.

    The fraction is estimated from the input size in bytes and increased if it yields too few rows.
    """
    target_rows = max(
        target_rows, _SAMPLES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    )
    projected_df = rows.select(*columns)
    max_fraction = _sample_fraction(rows)
    input_bytes = estimate_input_bytes(projected_df)
    fraction = (
        target_rows * _BYTES_PER_ROW / input_bytes if input_bytes else max_fraction
    )
    while True:
        with cached(
            projected_df.sample(min(fraction, max_fraction), SAMPLE_SEED)
        ) as sample_df:
            if (
                fraction >= max_fraction
                or (sample_count := sample_df.count()) >= target_rows
            ):
                yield sample_df
                return
        fraction = (
            2 * fraction * target_rows / sample_count if sample_count else max_fraction
        )


def _sample_fraction(rows: DataFrame) -> float:
    return min(1.0, _SAMPLES_PER_TASK / target_rows_per_task(rows))


def detect_hot_keys(sample_df: DataFrame, key: Sequence[str]) -> HotKeys | None:
    """Detect hot keys in a :func:`sample_for_skew` sample, returning None if there are none.

    A key is hot if its estimated row count exceeds both :func:`target_rows_per_task` and the
    average shuffle partition size. An empty ``key`` groups all rows together and is always hot.
    """
    min_threshold = min(_SAMPLES_PER_TASK, target_rows_per_task(sample_df))
    key_hash = xxhash64(*key) if key else lit(0)
    counts_df = sample_df.select(key_hash.alias("key_hash")).rollup("key_hash").count()
    candidates_df = counts_df.where(
        col("key_hash").isNull() | (col("count") > min_threshold)
    )
    key_counts = dict(
        candidates_df.orderBy(desc("count")).limit(MAX_HOT_KEYS + 1).collect()
    )
    total = key_counts.pop(None, 0)
    threshold = max(
        min_threshold, total / get_shuffle_partitions(sample_df.sparkSession)
    )
    if not key:
        return HotKeys(lit(True), total, threshold)
    hot_counts = {
        value: count for value, count in key_counts.items() if count > threshold
    }
    return (
        HotKeys(key_hash.isin(*hot_counts), sum(hot_counts.values()), threshold)
        if hot_counts
        else None
    )


def apply_with_hot_key_isolation(
    rows: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame, int | None], DataFrame],
) -> DataFrame:
    """Apply a per-key ``transform``, reading ``rows`` at most three times.

    Splitting a hot key costs one pass over its rows per scan, so hot-key rows, which should be
    narrow, are materialised once and processed separately. All other rows use the regular plan.
    The ``row_count`` passed to ``transform`` is None for hot keys and ``NO_HOT_KEYS`` otherwise.
    """
    hot_keys = detect_hot_keys(sample_for_skew(rows, key), key)
    if hot_keys is None:
        return transform(rows, NO_HOT_KEYS)
    hot_df = truncate_lineage(rows.where(hot_keys.condition))
    return transform(rows.where(~hot_keys.condition), NO_HOT_KEYS).unionByName(
        transform(hot_df, None)
    )


def split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that can't.

    The keys are broadcast as a bounded-size bitmap of their hashes. The fuller the bitmap, the
    more false positives end up in the first DataFrame.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap_df, is_set, "semi"), df.join(bitmap_df, is_set, "anti")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast limit.

    Larger inputs are shuffled. Pass a materialised DataFrame so that Spark can split the join's
    hot keys.
    """
    return broadcast(df) if fits_broadcast(df) else df


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of ``df`` is within ``MAX_BROADCAST_BYTES``."""
    row_bytes = octet_length(to_json(struct("*")))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= MAX_BROADCAST_BYTES


def skew_safe_left_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join possibly skewed ``rows`` to a lookup table with one row per ``key``.

    The lookup table is broadcast if its measured size allows. Otherwise only its hot-key entries
    are broadcast, if they fit, and the remaining rows use a shuffle join.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, "left")
    hot_keys = detect_hot_keys(sample_for_skew(rows, [key]), [key])
    if hot_keys is None:
        return rows.join(lookup_df, key, "left")
    hot_lookup_df = broadcast_if_small(lookup_df.where(hot_keys.condition))
    hot_joined_df = rows.where(hot_keys.condition).join(hot_lookup_df, key, "left")
    return (
        rows.where(~hot_keys.condition)
        .join(lookup_df, key, "left")
        .unionByName(hot_joined_df)
    )
