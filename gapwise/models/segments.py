"""Session segmentation using k-means on event count, duration, click share and check-in state."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from gapwise.functions.times import SECOND_MS
from gapwise.operators.bursts import SessionRollup, count_if_measure
from gapwise.operators.decode import usable
from gapwise.rule import CLICK, DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage, scratch_table

FEATURES = ("log_events", "log_seconds", "click_share", "checked_in")

# Grid cells are a sixth of a standard deviation wide near the mean and widen further out. With
# 49 per feature, and two values for the last feature, there are at most 235,298 cells.
_CELLS_PER_STDDEV = 6
_MAX_CELL_INDEX = 24

_RESTARTS = 12
_MAX_ITERATIONS = 100
_SEED = 11


def build_session_features(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return ``session_id``, ``events`` and the unscaled ``FEATURES`` for each session."""
    rollup = SessionRollup(rule=rule, clicks=count_if_measure(col("log_name") == CLICK))
    return rollup.sessions(usable(events)).select(
        "session_id",
        "events",
        log("events").alias("log_events"),
        log1p(col("duration_ms") / SECOND_MS).alias("log_seconds"),
        (col("clicks") / col("events")).alias("click_share"),
        col("cin_opened").cast("double").alias("checked_in"),
    )


def segment_sessions(
    events: DataFrame, n_segments: int = 5, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Assign each session a ``segment``, numbered from 0 in ascending order of session size."""
    with scratch_table(
        build_session_features(events, rule), "session-features"
    ) as sessions:
        return truncate_lineage(_with_segments(sessions, n_segments))


def _with_segments(sessions: DataFrame, n_segments: int) -> DataFrame:
    features = _standardize_features(sessions)
    cells = (
        sessions.groupBy(array(*map(_grid_cell_index, features)).alias("cell"))
        .agg(array(*map(avg, features)).alias("mean"), count("*").alias("sessions"))
        .collect()
    )
    segment = lit(0)
    if cells:
        _, means, counts = zip(*sorted(cells))
        segment = _nearest_centroid_index(
            features, weighted_kmeans(np.array(means), np.array(counts), n_segments)
        )
    return sessions.select("session_id", "events", segment.alias("segment"))


def _standardize_features(sessions: DataFrame) -> list[Column]:
    stats = sessions.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in FEATURES)
    ).collect()[0]
    return [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, stats)
    ]


def _grid_cell_index(value: Column) -> Column:
    index = rint(asinh(value) * _CELLS_PER_STDDEV).cast("int")
    return least(greatest(index, lit(-_MAX_CELL_INDEX)), lit(_MAX_CELL_INDEX))


def _nearest_centroid_index(features: list[Column], centroids: np.ndarray) -> Column:
    # Squared distance to each centroid, minus the feature vector's squared norm (common to all).
    scores = array(
        *(
            sum(c * c - 2 * c * x for x, c in zip(features, centroid))
            for centroid in centroids.tolist()
        )
    )
    return (array_position(scores, array_min(scores)) - 1).cast("int")


def weighted_kmeans(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` sorted centroids from the best of several k-means++ seeded Lloyd runs."""
    rng = np.random.default_rng(_SEED)
    runs = (
        _run_lloyd(points, weights, _init_centroids(points, weights, k, rng))
        for _ in range(_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    return np.array(sorted(centroids.tolist()))


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = []
    sampling_weights = weights.astype(float)
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(
            points[rng.choice(len(points), p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(
            points, np.array(centroids)
        ).min(axis=1)
    return np.array(centroids)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    labels = None
    for _ in range(_MAX_ITERATIONS):
        distances = _squared_distances(points, centroids)
        prev_labels, labels = labels, distances.argmin(axis=1)
        if np.array_equal(prev_labels, labels):
            break
        masks = (labels == label for label in np.unique(labels))
        centroids = np.array(
            [np.average(points[m], axis=0, weights=weights[m]) for m in masks]
        )
    return float((weights * distances.min(axis=1)).sum()), centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sessions in ``app_events`` into five behavioural segments."""
    return segment_sessions(app_events(spark, data_dir))
