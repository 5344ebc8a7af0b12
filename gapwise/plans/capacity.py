"""Capacity planning queries that use fixed-size sketches instead of shuffling keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from gapwise.functions.times import local_date
from gapwise.operators.decode import usable
from gapwise.sources.tables import app_events
from gapwise.spark import coalesce_for_sketching

# The count error of a frequent-items sketch is at most 3.5 / TRACKED_KEYS of the rows.
TRACKED_KEYS = 4_096
# 2 ** 14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
WEEK_DAYS = 7


def find_heavy_hitters(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return approximate counts for accounts and IPs with at least ``min_share`` of usable events.

    Keys that fall short by less than the sketch's error (under 0.1% of events) may be included.
    """
    threshold = min_share - 3.5 / TRACKED_KEYS
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small for {TRACKED_KEYS} tracked keys"
        )
    top_k_args = lit(math.ceil(2 / threshold)), lit(TRACKED_KEYS)
    top_k_df = coalesce_for_sketching(usable(events)).agg(
        count("*").alias("total_events"),
        *(
            call_function("approx_top_k", col(key), *top_k_args).alias(key)
            for key in ("uid", "ip")
        ),
    )
    return (
        top_k_df.unpivot("total_events", ["uid", "ip"], "key_kind", "leaders")
        .select(
            "key_kind",
            inline("leaders").alias("key_value", "approx_events"),
            "total_events",
        )
        .where(col("approx_events") >= threshold * col("total_events"))
    )


def count_active_keys(events: DataFrame) -> DataFrame:
    """Estimate distinct accounts and IPs for each local date and its trailing 7-day window."""
    key_cols = {"users": "uid", "ips": "ip"}
    # Hash the keys first because the sketch ignores empty strings.
    daily_df = (
        coalesce_for_sketching(usable(events))
        .groupBy(local_date(col("ts")).alias("day"))
        .agg(
            count("*").alias("events"),
            *(
                hll_sketch_agg(xxhash64(k), SKETCH_BITS).alias(name)
                for name, k in key_cols.items()
            ),
        )
    )
    is_same_day = col("days_later") == 0
    sketches = {
        **{name: when(is_same_day, col(name)) for name in key_cols},
        **{f"{name}_7d": col(name) for name in key_cols},
    }
    return (
        daily_df.withColumn("days_later", explode(lit(list(range(WEEK_DAYS)))))
        .groupBy(date_add("day", "days_later").alias("event_date"))
        .agg(
            F.sum(when(is_same_day, col("events"))).alias("events"),
            *(
                hll_sketch_estimate(hll_union_agg(s)).alias(n)
                for n, s in sketches.items()
            ),
        )
        .where(col("events").isNotNull())
    )


def heavy_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys in ``app_events`` that would overload a single task."""
    return find_heavy_hitters(app_events(spark, data_dir))


def active_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active keys in ``app_events``, which also drive job state size."""
    return count_active_keys(app_events(spark, data_dir))
