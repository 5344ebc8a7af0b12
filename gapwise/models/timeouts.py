"""Estimate session timeouts that separate within-session gaps from between-session gaps.

The log-scaled gaps between a user's events are bimodal, and the boundary between the two modes
is a natural timeout. See Halfaker et al., "User Session Identification Based on Strong
Regularities in Inter-activity Time" (WWW 2015).
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, log10, when

from gapwise.functions.times import SECOND_MS, saturating_sub
from gapwise.operators.decode import usable
from gapwise.operators.timeline import Timeline, lead_scan
from gapwise.rule import BY_EVENT_TIME, CHECK_IN, CHECK_OUT
from gapwise.sources.tables import app_events
from gapwise.spark import create_literal_df

MIN_GAP_COUNT = 50
MIN_STDDEV = 0.1

# 64-bit timestamps span under 20 orders of magnitude, so a histogram has under 2,000 bins.
_BINS_PER_DECADE = 100
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7
_EPSILON = 1e-12

_FIT_SCHEMA = (
    "after_type string, pauses bigint, short_weight double, short_mean double, short_sd double, "
    "long_mean double, long_sd double, timeout_minutes double"
)


class GaussianMixture(NamedTuple):
    """A two-component Gaussian mixture over the log10 of the gap in seconds."""

    short_weight: float
    short_mean: float
    short_sd: float
    long_mean: float
    long_sd: float

    def timeout_minutes(self) -> float | None:
        """Return the gap between the two means where both components are equally likely, if any."""
        # The log odds of the long component increase between the means, so there is at most one root.
        x = np.linspace(self.short_mean, self.long_mean, 10_001)
        log_odds = _log_density(x, 1 - self.short_weight, self.long_mean, self.long_sd)
        log_odds -= _log_density(x, self.short_weight, self.short_mean, self.short_sd)
        if not log_odds[0] <= 0 <= log_odds[-1]:
            return None
        return float(10 ** np.interp(0, log_odds, x) / 60)


def build_gap_histogram(events: DataFrame) -> DataFrame:
    """Return the gap count (``pauses``) and mean ``log_seconds`` per ``after_type`` and bin."""
    event_type, ts = col("log_name"), col("ts")
    log_seconds = log10(saturating_sub(col("ts_after"), ts) / SECOND_MS)
    return (
        Timeline.of(usable(events), BY_EVENT_TIME.key, BY_EVENT_TIME.order)
        .scan(ts_after=lead_scan(ts))
        .rows.where(col("ts_after") > ts)
        .groupBy(
            when(event_type.isin(CHECK_IN, CHECK_OUT), event_type)
            .otherwise("other")
            .alias("after_type"),
            floor(log_seconds * _BINS_PER_DECADE).alias("bin"),
        )
        .agg(avg(log_seconds).alias("log_seconds"), count("*").alias("pauses"))
    )


def fit_mixture(values: np.ndarray, counts: np.ndarray) -> GaussianMixture:
    """Fit a maximum-likelihood mixture to ascending, weighted values by batched multi-start EM."""
    proportions = counts / counts.sum()
    responsibilities = _init_responsibilities(values, proportions)
    log_likelihood = np.full(len(responsibilities), -np.inf)
    for _ in range(_MAX_ITERATIONS):
        mass = (responsibilities + _EPSILON) * proportions
        weight = mass.sum(axis=2, keepdims=True)
        mean = (mass * values).sum(axis=2, keepdims=True) / weight
        variance = (mass * (values - mean) ** 2).sum(axis=2, keepdims=True) / weight
        stddev = np.maximum(np.sqrt(variance), MIN_STDDEV)
        weight /= weight.sum(axis=1, keepdims=True)

        log_joint = _log_density(values, weight, mean, stddev)
        log_marginal = np.logaddexp(log_joint[:, 0], log_joint[:, 1])
        responsibilities = np.exp(log_joint - log_marginal[:, None])
        prev_log_likelihood = log_likelihood
        log_likelihood = (log_marginal * proportions).sum(axis=1)
        if np.all(log_likelihood - prev_log_likelihood < _TOLERANCE):
            break
    best = log_likelihood.argmax()
    short, long = sorted(np.hstack([mean[best], stddev[best], weight[best]]).tolist())
    return GaussianMixture(short[2], *short[:2], *long[:2])


def _init_responsibilities(values: np.ndarray, proportions: np.ndarray) -> np.ndarray:
    """Initialise one component with all values up to a quantile, or a narrow band around it."""
    quantiles = np.concatenate([[0.01], np.linspace(0.05, 0.95, 19), [0.99]])
    pivots = values[np.searchsorted(np.cumsum(proportions), quantiles)]
    pivots = np.append(pivots, values[proportions.argmax()])[:, None]
    in_first_component = np.vstack(
        [values <= pivots, np.abs(values - pivots) <= 2 * MIN_STDDEV]
    )
    return np.stack([in_first_component, ~in_first_component], axis=1).astype(float)


def _log_density(
    x: np.ndarray,
    weight: np.ndarray | float,
    mean: np.ndarray | float,
    sd: np.ndarray | float,
) -> np.ndarray:
    return np.log(weight / (sd * np.sqrt(2 * np.pi))) - ((x - mean) / sd) ** 2 / 2


def learn_timeouts(events: DataFrame) -> DataFrame:
    """Fit separate mixtures and timeouts for gaps after check-ins, check-outs and other events."""
    histograms = defaultdict(list)
    for row in build_gap_histogram(events).collect():
        histograms[row.after_type].append((row.log_seconds, row.pauses))
    fits = []
    for after_type, bins in sorted(histograms.items()):
        values, counts = map(np.array, zip(*sorted(bins)))
        if counts.sum() >= MIN_GAP_COUNT:
            mixture = fit_mixture(values, counts)
            fit = {
                "after_type": after_type,
                "pauses": int(counts.sum()),
                **mixture._asdict(),
            }
            fits.append(fit | {"timeout_minutes": mixture.timeout_minutes()})
    return create_literal_df(events.sparkSession, fits, _FIT_SCHEMA)


def timeout_mixture_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session timeouts from the gaps between events in ``app_events``."""
    return learn_timeouts(app_events(spark, data_dir))
