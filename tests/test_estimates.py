"""Check that approximate queries match exact results within their stated error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from zoneinfo import ZoneInfo

from gapwise.plans.capacity import (
    active_keys_approx,
    find_heavy_hitters,
    heavy_keys_approx,
)
from gapwise.plans.lateness import DELAY_PER_MILLE, arrival_delay_quantiles
from gapwise.plans.sessions import DURATION_PERCENTILES, session_duration_quantiles
from tests import brute_force
from tests.compare import values
from tests.made_up import T0, make_event, frame, from_epoch_ms, to_epoch_ms


def assert_is_quantile(estimate, samples, quantile, rank_error):
    assert min(samples) <= estimate <= max(samples)
    assert sum(sample < estimate for sample in samples) <= (
        quantile + rank_error
    ) * len(samples)
    assert sum(sample <= estimate for sample in samples) >= (
        quantile - rank_error
    ) * len(samples)


def assert_heavy_hitters_match(actual_df, rows):
    exact_counts = Counter(
        (key_type, row[key_type]) for row in rows for key_type in ("uid", "ip")
    )
    estimates = {
        (key_type, key): (estimate, total)
        for key_type, key, estimate, total in values(actual_df)
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        assert total == len(rows)
        assert exact_counts[key] >= 0.005 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total


def test_delay_quantiles(spark, log):
    delays = defaultdict(list)
    for row in log.events:
        if row["ts"] is not None:
            is_pc = (row["system_type"] or "").upper() == "PC"
            delays[is_pc].append(to_epoch_ms(row["arrived_at"]) - row["ts"])
    actual = values(arrival_delay_quantiles(spark, log.folder))
    assert [row[:2] for row in actual] == [
        (pc, q) for pc in (False, True) for q in DELAY_PER_MILLE
    ]
    for is_pc, per_mille, event_count, over_5s_count, estimate in actual:
        assert (event_count, over_5s_count) == (
            len(delays[is_pc]),
            sum(d > 5_000 for d in delays[is_pc]),
        )
        assert_is_quantile(estimate, delays[is_pc], per_mille / 1_000, 0.0005)


def test_duration_quantiles(spark, log):
    durations = defaultdict(list)
    for session in log.sessions:
        has_cin = any(row["log_name"] == "CIN" for row in session)
        durations[has_cin].append(session[-1]["ts"] - session[0]["ts"])
    actual = values(session_duration_quantiles(spark, log.folder))
    assert [row[:2] for row in actual] == [
        (c, q) for c in (False, True) for q in DURATION_PERCENTILES
    ]
    for has_cin, percentile, session_count, estimate in actual:
        assert session_count == len(durations[has_cin])
        assert_is_quantile(estimate, durations[has_cin], percentile / 100, 0.005)


def test_heavy_keys(spark, log):
    usable_events = list(filter(brute_force.is_usable, log.events))
    assert_heavy_hitters_match(heavy_keys_approx(spark, log.folder), usable_events)


def test_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark):
    uids = [""] * 600 + ["nearly"] * 299 + [f"rare {i}" for i in range(59_101)]
    random.Random(0).shuffle(uids)
    rows = [make_event(i, T0, uid=uid) for i, uid in enumerate(uids)]
    assert_heavy_hitters_match(find_heavy_hitters(frame(spark, rows)), rows)


def test_active_keys(spark, log):
    events_by_day = defaultdict(list)
    for row in filter(brute_force.is_usable, log.events):
        events_by_day[
            from_epoch_ms(row["ts"]).astimezone(ZoneInfo("Asia/Seoul")).date()
        ].append(row)
    actual = values(active_keys_approx(spark, log.folder))
    assert [row[:2] for row in actual] == sorted(
        (day, len(rows)) for day, rows in events_by_day.items()
    )
    for day, _, *estimates in actual:
        trailing_week = [
            row
            for days_ago in range(7)
            for row in events_by_day.get(day - timedelta(days_ago), [])
        ]
        windows = (events_by_day[day], trailing_week)
        exact_counts = [
            len({row[key] for row in rows}) for rows in windows for key in ("uid", "ip")
        ]
        for estimate, count in zip(estimates, exact_counts, strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)
