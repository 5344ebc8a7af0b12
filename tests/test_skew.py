"""Tests that windows and joins stay correct on skewed data and split hot keys across tasks."""

import random
from itertools import groupby
from statistics import median_low

import pytest
from pyspark.sql.functions import col, count, lit, when

from gapwise.models.automation import score_automation
from gapwise.operators import skew, timeline
from gapwise.operators.slicing import SLICE_COLUMN
from gapwise.operators.timeline import Timeline, mark_lower_median
from gapwise.plans.journeys import stays
from gapwise.plans.lateness import explain_starts, late_corrections
from gapwise.sources.tables import app_events
from tests.compare import get_physical_plan, values
from tests.made_up import frame

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = rng.choices(["hot", "warm", "cool", ""], [60, 36, 2, 2], k=900)
    return sorted(
        (key, position, rng.randrange(99) if rng.random() < 0.1 else None)
        for position, key in enumerate(keys)
    )


def compute_expected_scan(group):
    for index, (_, position, _) in enumerate(group):
        preceding_values = [value for _, _, value in group[:index] if value is not None]
        yield (
            position,
            group[index - 1][1] if index else None,
            group[index + 1][1] if index + 1 < len(group) else None,
            preceding_values[-1] if preceding_values else None,
            max(preceding_values, default=None),
            min(preceding_values, default=None),
            sum(preceding_values),
            len(group),
        )


@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "one order"])
def test_scans_match_brute_force(spark, rows, whole_and_sliced, key):
    position, value = col("place"), col("value")
    scans = {
        "previous": timeline.lag_scan(position),
        "following": timeline.lead_scan(position),
        "latest": timeline.last_non_null_before(value),
        "most": timeline.max_before(value),
        "least": timeline.min_before(value),
        "sum": timeline.sum_before(value),
        "size": timeline.sum_over_key(lit(1)),
    }
    groups = [list(group) for _, group in groupby(rows, lambda row: row[0])]
    if not key:
        groups = [sorted(rows, key=lambda row: row[1])]
    actual_df = (
        Timeline.of(frame(spark, rows, SCHEMA), key, ["place"]).scan(**scans).rows
    )
    assert actual_df.columns == ["key", "place", "value", *scans]
    assert values(actual_df, "place", *scans) == sorted(
        r for g in groups for r in compute_expected_scan(g)
    )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(spark, rows, sliced):
    sliced_df = Timeline.of(frame(spark, rows, SCHEMA), ["key"], ["place"]).frame
    sizes = values(sliced_df.groupBy("key", SLICE_COLUMN).count(), "key", "count")
    assert max(size for _, size in sizes) <= 40
    assert [key for key, _ in sizes if key in ("", "cool")] == ["", "cool"]


def test_cached_sample_size_does_not_grow_with_input_size(spark):
    def count_sampled_rows(df):
        with skew.cached_sample(df, ["id"], 500) as sample_df:
            return sample_df.count()

    large_df = spark.range(20_000_000)
    larger_df = spark.range(200_000_000)
    assert count_sampled_rows(larger_df) == pytest.approx(
        count_sampled_rows(large_df), rel=0.1
    )
    assert 500 <= count_sampled_rows(larger_df.where("id % 100 = 0")) < 2_000
    assert count_sampled_rows(larger_df.where("id < 0")) == 0


def test_hot_key_in_large_input_is_sliced_evenly(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1_000).alias("key")
    sliced_timeline = Timeline.of(
        spark.range(60_000_000).select(key, "id"), ["key"], ["id"]
    )
    sizes = values(sliced_timeline.per_slice(rows=count("*")), "rows")
    assert sum(sizes) == 20_000_000 and max(sizes) < 400_000


def test_median_is_exact(spark, rows, whole_and_sliced):
    ordered = Timeline.of(frame(spark, rows, SCHEMA), ["key"], ["value", "place"])
    medians_df = mark_lower_median(ordered, "median").rows.dropna(subset="median")
    non_null_groups = groupby(
        (row for row in rows if row[2] is not None), lambda row: row[0]
    )
    assert values(medians_df, "key", "median") == [
        (key, median_low(value for _, _, value in group))
        for key, group in non_null_groups
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [0, 2**20], ids=["large table", "small table"]
)
def test_skew_safe_left_join_preserves_all_rows(
    spark, rows, sliced, monkeypatch, capsys, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    names = {"hot": "h", "cool": "c", "unused": "u"}
    left_rows = [*rows, *[(None, -1, None)] * 50]
    lookup_df = frame(spark, list(names.items()), "key string, name string")
    joined_df = skew.skew_safe_left_join(
        frame(spark, left_rows, SCHEMA), lookup_df, "key"
    )
    assert values(joined_df, "place", "name") == sorted(
        (p, names.get(key)) for key, p, _ in left_rows
    )
    assert ("Union" in get_physical_plan(joined_df, capsys)[0]) == (
        broadcast_bytes == 0
    )


@pytest.mark.parametrize(
    "report", [stays, score_automation, explain_starts, late_corrections]
)
def test_chained_scans_read_input_at_most_three_times(
    spark, hostile_tables, sliced, report
):
    events_df = app_events(spark, hostile_tables)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert report(events_df.mapInArrow(count_rows, events_df.schema)).collect()
    assert rows_read.value == 3 * events_df.count()
