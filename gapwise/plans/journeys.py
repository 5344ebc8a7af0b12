"""In-session journey analysis: stays, funnels, event transitions and conversion probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from gapwise.functions.times import local_date
from gapwise.operators.decode import usable
from gapwise.operators.markov import CORE_STATES, compute_expected_rewards
from gapwise.operators.sessionize import sessionize
from gapwise.operators.skew import apply_with_hot_key_isolation
from gapwise.operators.timeline import (
    Timeline,
    lead_scan,
    last_non_null_before,
    max_before,
    sum_before,
    sum_over_key,
)
from gapwise.rule import BY_EVENT_TIME, CLICK, DEFAULT_RULE, VISIT, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage

START, END = "<start>", "<end>"


def stays(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Return one row per stay, from check-in to next check-out; ``cout_ts`` is null on timeout."""
    is_checkin = rule.opens(col("log_name"))
    is_checkout = rule.closes(col("log_name"))
    marker = when(is_checkin | is_checkout, struct(is_checkin.alias("checks_in"), "ts"))
    in_stay = col("marker.checks_in") & (col("marker.ts") >= col("session_start_ts"))
    starts_stay = (is_checkin & ~in_stay.eqNullSafe(True)).cast("int")
    cin_ts = F.min("ts")
    cout_ts = F.max(when(is_checkout, col("ts")))

    def aggregate_stays(account_events: DataFrame, row_count: int | None) -> DataFrame:
        return (
            sessionize(account_events, rule=rule, row_count=row_count)
            .timeline.scan(marker=last_non_null_before(marker))
            .where(is_checkin | in_stay)
            .within("session_start_ts", "seq_in_session")
            .scan(stays_before=sum_before(starts_stay))
            .rows.groupBy(
                "session_id",
                (col("stays_before") + starts_stay).alias("stay_no"),
                "uid",
            )
            .agg(
                cin_ts.alias("cin_ts"),
                cout_ts.alias("cout_ts"),
                (cout_ts - cin_ts).alias("stay_ms"),
                count("*").alias("events"),
            )
        )

    return apply_with_hot_key_isolation(
        usable(events).select(*BY_EVENT_TIME.columns), ["uid"], aggregate_stays
    )


def compute_funnel(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count sessions per start date that reach visit, click, check-in and check-out in order.

    Each event is tagged with the number of preceding check-ins. A check-in lies between a click and
    a check-out if and only if their counts differ, so one scan covers all four steps.
    """
    event_type = col("log_name")
    prior_checkins = col("check_ins_before")
    timeline = sessionize(usable(events), rule=rule).timeline.scan(
        last_visit_ts=max_before(when(event_type == VISIT, col("ts"))),
        check_ins_before=sum_before(rule.opens(event_type).cast("int")),
    )
    after_visit = col("last_visit_ts") >= col("session_start_ts")
    sessions = timeline.rows.groupBy("uid", "session_start_ts").agg(
        bool_or(event_type == VISIT).alias("visited"),
        F.min(when((event_type == CLICK) & after_visit, prior_checkins)).alias(
            "first_click"
        ),
        F.max(when(rule.opens(event_type), prior_checkins)).alias("last_cin"),
        F.max(when(rule.closes(event_type), prior_checkins)).alias("last_cout"),
    )
    return sessions.groupBy(
        local_date(col("session_start_ts")).alias("start_date")
    ).agg(
        count("*").alias("sessions"),
        count_if("visited").alias("reached_visit"),
        count("first_click").alias("reached_click"),
        count_if(col("last_cin") >= col("first_click")).alias("reached_cin"),
        count_if(col("last_cout") > col("first_click")).alias("reached_cout"),
    )


def count_transitions(events: DataFrame, rule: SessionRule = DEFAULT_RULE) -> DataFrame:
    """Count transitions (``moves``) and sum ``gap_ms`` per ``source`` and ``target`` event type.

    A null source marks the start of a session and a null target marks its end.
    """
    timeline = sessionize(usable(events), rule=rule).timeline
    enriched = timeline.scan(next=lead_scan(struct("ts", "log_name"))).rows
    next_in_session = col("next.ts") <= col("session_expire_at")
    next_transition = struct(
        col("log_name").alias("source"),
        when(next_in_session, col("next.log_name")).alias("target"),
        when(next_in_session, col("next.ts") - col("ts")).alias("gap_ms"),
    )
    start_transition = struct(
        lit(None).alias("source"),
        col("log_name").alias("target"),
        lit(None).alias("gap_ms"),
    )
    transitions = when(
        col("opens_session"), array(next_transition, start_transition)
    ).otherwise(array(next_transition))
    return (
        enriched.select(inline(transitions))
        .groupBy("source", "target")
        .agg(count("*").alias("moves"), F.sum("gap_ms").alias("gap_ms"))
    )


def compute_transition_stats(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Return the count, probability and mean time gap of each in-session event type transition."""
    timed_transition_count = F.sum(when(col("gap_ms").isNotNull(), col("moves")))
    transitions = truncate_lineage(
        count_transitions(events, rule)
        .fillna({"source": START, "target": END})
        .groupBy(col("source").alias("from_name"), col("target").alias("to_name"))
        .agg(
            F.sum("moves").alias("moves"),
            (F.sum("gap_ms") / timed_transition_count).alias("mean_gap_ms"),
        )
    )
    # Event types are free text, so a common type can have an unbounded number of successors.
    totals = Timeline.of(transitions, ["from_name"], ["to_name"]).scan(
        total=sum_over_key(col("moves"))
    )
    share = (col("moves") / col("total")).alias("share")
    return totals.rows.select("from_name", "to_name", "moves", share, "mean_gap_ms")


def compute_conversion_probabilities(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE, core_states: int = CORE_STATES
) -> DataFrame:
    """Return the check-out probability and expected number of remaining events per event type.

    Both are computed from a Markov chain with the observed transition probabilities.
    """
    transitions = truncate_lineage(
        count_transitions(events, rule).where(col("source").isNotNull())
    )
    transitions = (
        Timeline.of(transitions, ["source"], ["target"])
        .scan(visits=sum_over_key(col("moves")))
        .rows
    )
    transitions = truncate_lineage(
        transitions.withColumn("share", col("moves") / col("visits"))
    )
    has_target = col("target").isNotNull()
    edges = transitions.where(has_target)
    states = transitions.groupBy(col("source").alias("state"), "visits").agg(
        F.sum(when(has_target, col("share")).otherwise(0.0)).alias("reward")
    )

    expected_remaining = compute_expected_rewards(states, edges, core_states)
    checkout_rewards = expected_remaining.withColumnRenamed(
        "value", "expected_further_events"
    ).withColumn("reward", rule.closes(col("state")).cast("double"))
    checkout_probs = compute_expected_rewards(
        checkout_rewards, edges.where(~rule.closes(col("source"))), core_states
    )
    return checkout_probs.select(
        col("state").alias("log_name"),
        col("visits").alias("events"),
        least(greatest("value", "reward"), lit(1.0)).alias("p_checkout"),
        "expected_further_events",
    )


def checkin_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the check-ins in ``app_events`` with their check-outs."""
    return stays(app_events(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel from visit to check-out for ``app_events``."""
    return compute_funnel(app_events(spark, data_dir))


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event type transitions in ``app_events``, including session starts and ends."""
    return compute_transition_stats(app_events(spark, data_dir))


def checkout_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a check-out from each event type in ``app_events``."""
    return compute_conversion_probabilities(app_events(spark, data_dir))
