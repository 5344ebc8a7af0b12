"""Predict the probability that a session continues after an event."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    get,
    least,
    lit,
    log,
    log2,
    sequence,
    transform,
    when,
)

from gapwise.functions.times import SECOND_MS, midnight_ms
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize
from gapwise.operators.timeline import (
    lead_scan,
    last_non_null_before,
    lag_scan,
    sum_before,
)
from gapwise.rule import DEFAULT_RULE, KNOWN_EVENT_TYPES, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage, scratch_table

FIRST_SCORED_DATE = date(2025, 3, 13)

# Cardinality of each categorical feature. Levels are numbered from 0.
FEATURE_LEVELS = {
    "kind_and_stay": 3 * (len(KNOWN_EVENT_TYPES) + 1),
    "depth": 8,
    "pause": 8,
    "habit": 12,
}

_L2_PENALTY = 1e-4
# Additive smoothing keeps the coefficients finite when a cell contains only one class.
_SMOOTHING = 0.001


@dataclass(frozen=True)
class ContinuationModel:
    """A logistic regression model with one coefficient per level of each feature."""

    intercept: float
    effects: dict[str, list[float]]

    def probability(self) -> Column:
        """Return the continuation probability for rows from :func:`build_event_features`."""
        terms = (get(lit(coefs), col(name)) for name, coefs in self.effects.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def build_event_features(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return each event with its ``goes_on`` label and point-in-time features.

    The features are the event type crossed with check-in state, the position in the session, the
    time since the previous event, and the account's average events per session so far.
    """
    event_type = col("log_name")
    ts = col("ts")
    is_start = col("opens_session")
    check_in_flag = when(rule.opens(event_type), True).when(
        rule.closes(event_type), False
    )
    timeline = sessionize(usable(events), rule=rule).timeline.scan(
        ts_before=lag_scan(ts),
        ts_after=lead_scan(ts),
        inside=last_non_null_before(check_in_flag),
        sessions_before=sum_before(is_start.cast("int")),
    )
    check_in_state = (
        when(~col("cin_opened"), 0)
        .when(coalesce(check_in_flag, "inside"), 1)
        .otherwise(2)
    )
    pause_seconds = (ts - col("ts_before")) / SECOND_MS
    levels = {
        "kind_and_stay": 3 * array_position(lit(list(KNOWN_EVENT_TYPES)), event_type)
        + check_in_state,
        "depth": log2("seq_in_session"),
        "pause": when(is_start, 0).otherwise(1 + log(4.0, 1 + pause_seconds)),
        "habit": 2
        * log2(col("seq_in_key") / (col("sessions_before") + is_start.cast("int"))),
    }
    return timeline.rows.select(
        "session_id",
        "seq_in_session",
        "event_id",
        "ts",
        "session_expire_at",
        (col("ts_after") <= col("session_expire_at")).eqNullSafe(True).alias("goes_on"),
        *(
            least(level, lit(FEATURE_LEVELS[name] - 1)).cast("int").alias(name)
            for name, level in levels.items()
        ),
    )


def train_continuation_model(features_df: DataFrame) -> ContinuationModel:
    """Fit the model on all given events. With empty input, the model always predicts 0.5."""
    weight = count("*") + 2 * _SMOOTHING
    cells = truncate_lineage(
        features_df.groupBy(*FEATURE_LEVELS).agg(
            weight.alias("weight"),
            ((count_if("goes_on") + _SMOOTHING) / weight).alias("label"),
        )
    )
    if cells.isEmpty():
        return ContinuationModel(0.0, {})
    indicators = concat(
        *(_one_hot(name, size) for name, size in FEATURE_LEVELS.items())
    )
    glm_model = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=_L2_PENALTY, tol=1e-3
    ).fit(cells.withColumn("features", array_to_vector(indicators)))
    coefs = iter(glm_model.coefficients.toArray().tolist())
    effects = {
        name: [next(coefs) for _ in range(size)]
        for name, size in FEATURE_LEVELS.items()
    }
    return ContinuationModel(glm_model.intercept, effects)


def _one_hot(name: str, size: int) -> Column:
    levels = sequence(lit(0), lit(size - 1))
    return transform(levels, lambda level: (level == col(name)).cast("double"))


def score_continuation(
    events: DataFrame, cutoff_ms: int, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Train on events before ``cutoff_ms`` and predict ``p_continue`` for those at or after it.

    To avoid label leakage, training excludes events that expire at or after ``cutoff_ms``: their
    labels depend on the events being scored.
    """
    with scratch_table(
        build_event_features(events, rule), "continuation-features"
    ) as features_df:
        model = train_continuation_model(
            features_df.where(col("session_expire_at") < cutoff_ms)
        )
        scores = features_df.where(col("ts") >= cutoff_ms).select(
            "session_id",
            "seq_in_session",
            "event_id",
            model.probability().alias("p_continue"),
        )
        return truncate_lineage(scores)


def session_continuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last days of ``app_events`` to identify finished sessions before they expire."""
    return score_continuation(
        app_events(spark, data_dir), midnight_ms(FIRST_SCORED_DATE)
    )
