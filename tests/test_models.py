"""Tests for the models against held-out outcomes, synthetic data and reference fits to raw values."""

import random
from collections import defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from gapwise.functions.times import midnight_ms
from gapwise.models.automation import score_automation
from gapwise.models.continuation import (
    FIRST_SCORED_DATE,
    score_continuation,
    session_continuation_model,
)
from gapwise.models.segments import segment_sessions, session_segments
from gapwise.models.timeouts import GaussianMixture, fit_mixture, timeout_mixture_fit
from tests import brute_force, made_up
from tests.compare import values
from tests.made_up import DAY, MINUTE, SECOND, T0, make_event, frame


def test_continuation_beats_base_rate_on_held_out_days(spark, sample_log):
    cutoff_ms = midnight_ms(FIRST_SCORED_DATE)
    train_labels = []
    test_labels = {}
    for session in sample_log.sessions:
        for seq, row in enumerate(session, 1):
            if row["ts"] < cutoff_ms:
                train_labels.append(seq < len(session))
            else:
                test_labels[brute_force.name(session), seq, row["event_id"]] = (
                    seq < len(session)
                )

    actual = values(session_continuation_model(spark, sample_log.folder))
    assert [row[:3] for row in actual] == sorted(test_labels)
    probabilities, outcomes = np.array(
        [(row[3], test_labels[row[:3]]) for row in actual]
    ).T
    assert np.all((probabilities >= 0) & (probabilities <= 1))
    assert np.mean((probabilities - outcomes) ** 2) <= 0.92 * np.mean(
        (np.mean(train_labels) - outcomes) ** 2
    )


def test_continuation_scores_do_not_leak_future_data(spark):
    rows = [row for row in made_up.events(600) if row["ts"]]
    earlier_rows = [row for row in rows if row["ts"] < T0 + 5 * DAY]
    with_future, without_future = (
        {
            row[:3]: row[3]
            for row in values(score_continuation(frame(spark, events), T0 + 4 * DAY))
        }
        for events in (rows, earlier_rows)
    )
    assert 0 < len(without_future) < len(with_future)
    assert without_future == pytest.approx(
        {key: with_future[key] for key in without_future}
    )


def compute_weighted_densities(x, weight, short_mean, short_sd, long_mean, long_sd):
    components = [(weight, short_mean, short_sd), (1 - weight, long_mean, long_sd)]
    return [
        w * np.exp(-(((x - m) / sd) ** 2) / 2) / sd / np.sqrt(2 * np.pi)
        for w, m, sd in components
    ]


def compute_reference_likelihood(x):
    """Return the best mean log-likelihood of EM on the raw values across several initial splits."""
    log_likelihoods = []
    for split in np.quantile(x, [0.1, 0.3, 0.5, 0.7, 0.9]):
        short_posterior = np.where(x <= split, 0.99, 0.01)
        for _ in range(100):
            params = [short_posterior.mean()]
            for posterior in (short_posterior, 1 - short_posterior):
                mean = np.average(x, weights=posterior)
                params += [
                    mean,
                    max(0.1, np.sqrt(np.average((x - mean) ** 2, weights=posterior))),
                ]
            short_density, long_density = compute_weighted_densities(x, *params)
            short_posterior = short_density / (short_density + long_density)
        log_likelihoods.append(np.log(short_density + long_density).mean())
    return max(log_likelihoods)


def test_timeout_mixture_fits_as_well_as_reference_em(spark, log):
    log_gaps = defaultdict(list)
    events = sorted(
        chain(*log.sessions), key=lambda row: (row["uid"], row["ts"], row["event_id"])
    )
    for row, next_row in pairwise(events):
        if row["uid"] == next_row["uid"] and next_row["ts"] > row["ts"]:
            event_type = (
                row["log_name"] if row["log_name"] in ("CIN", "COUT") else "other"
            )
            log_gaps[event_type].append(np.log10((next_row["ts"] - row["ts"]) / SECOND))

    actual = values(timeout_mixture_fit(spark, log.folder))
    eligible_groups = [
        (event_type, len(x)) for event_type, x in log_gaps.items() if len(x) >= 50
    ]
    assert [row[:2] for row in actual] == sorted(eligible_groups)
    for event_type, _, *params, timeout_minutes in actual:
        x = np.array(log_gaps[event_type])
        assert (
            np.log(sum(compute_weighted_densities(x, *params))).mean()
            >= compute_reference_likelihood(x) - 0.01
        )
        if timeout_minutes is not None:
            decision_boundary = np.log10(timeout_minutes * 60)
            short_density, long_density = compute_weighted_densities(
                decision_boundary, *params
            )
            assert params[1] <= decision_boundary <= params[3]
            assert short_density == pytest.approx(long_density, rel=0.01)


def test_bimodal_mixture_is_recovered_and_unimodal_mixture_has_no_timeout():
    sample_normal = np.random.default_rng(0).normal
    x = np.concatenate([sample_normal(1, 0.5, 8_000), sample_normal(5, 0.4, 2_000)])
    mixture = fit_mixture(*np.unique(x.round(2), return_counts=True))
    assert mixture == pytest.approx((0.8, 1, 0.5, 5, 0.4), abs=0.03)
    assert GaussianMixture(0.99, 1, 1, 1.1, 1).timeout_minutes() is None


def compute_inertia(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def compute_reference_inertia(points):
    """Return the lowest inertia of k-means on all sessions across random initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(np.unique(points, axis=0), 5, replace=False)
        for _ in range(25):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def test_segment_inertia_is_close_to_reference_k_means(spark, log):
    sessions = sorted(log.sessions, key=brute_force.name)
    features = []
    for session in sessions:
        event_types = [row["log_name"] for row in session]
        duration_seconds = (session[-1]["ts"] - session[0]["ts"]) / SECOND
        click_ratio = event_types.count("CLICK") / len(event_types)
        features.append(
            (
                np.log(len(event_types)),
                np.log1p(duration_seconds),
                click_ratio,
                "CIN" in event_types,
            )
        )
    points = (features - np.mean(features, axis=0)) / np.std(features, axis=0)

    actual = values(session_segments(spark, log.folder))
    assert [row[:2] for row in actual] == [
        (brute_force.name(s), len(s)) for s in sessions
    ]
    labels = np.array([segment for _, _, segment in actual])
    assert set(labels) == set(range(5))
    assert len(set(zip(features, labels))) == len(set(features))
    assert compute_inertia(points, labels) <= 1.05 * compute_reference_inertia(points)


def test_identical_sessions_form_one_segment(spark):
    rows = [make_event(n, T0 + n * DAY) for n in range(3)]
    assert values(segment_sessions(frame(spark, rows)), "segment") == [0, 0, 0]


def test_only_sustained_periodic_polling_is_flagged_as_automated(
    spark, whole_and_sliced
):
    rng = random.Random(0)
    gaps_by_uid = {
        "poller": [10 * MINUTE + rng.randrange(9 * SECOND) for _ in range(300)],
        "shared account": [rng.expovariate(1 / MINUTE) for _ in range(2_000)],
        "person": [rng.lognormvariate(10, 2) for _ in range(300)],
        "short streak": [MINUTE] * 5,
        "one event": [0],
    }
    rows = [
        make_event(n, T0 + int(elapsed), uid=uid)
        for uid, gaps in gaps_by_uid.items()
        for n, elapsed in enumerate(np.cumsum(gaps))
    ]
    actual = values(
        score_automation(frame(spark, rows + rows[:50])), "uid", "score", "is_automated"
    )
    assert [uid for uid, _, _ in actual] == sorted(gaps_by_uid)
    assert all(0 <= score <= 1 for _, score, _ in actual)
    assert [uid for uid, _, is_automated in actual if is_automated] == ["poller"]
