"""Identity resolution across accounts and devices, and detection of shared IP addresses."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    stack,
    struct,
    when,
)

from gapwise.functions.clients import device_identity, null_if_placeholder
from gapwise.operators.bursts import SessionRollup, count_if_measure
from gapwise.operators.components import find_component_roots
from gapwise.operators.decode import usable
from gapwise.operators.skew import skew_safe_left_join
from gapwise.operators.timeline import Timeline, sum_over_key
from gapwise.rule import DEFAULT_RULE, LogLayout, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage, scratch_table


@dataclass(frozen=True)
class IdentityGraph:
    """Links between accounts and devices, used to resolve them to a person.

    Attributes:
        pairs: distinct ``uid`` and ``uuid`` pairs in the events; either may be null.
        devices: one row per linked ``uuid``, with its minimum ``uid`` (``anchor``), its number
            of ``accounts`` and whether it was ``used_anonymously``.
        aliases: ``uid`` to ``person_id`` mapping, excluding each person's minimum ``uid``.
    """

    pairs: DataFrame
    devices: DataFrame
    aliases: DataFrame

    @classmethod
    def of(cls, events: DataFrame) -> IdentityGraph:
        """Build the graph, running connected components only on the small set of shared devices."""
        pairs = events.select(
            null_if_placeholder("uid").alias("uid"),
            null_if_placeholder("uuid").alias("uuid"),
        )
        pairs = truncate_lineage(pairs.distinct())
        devices = truncate_lineage(
            pairs.groupBy("uuid")
            .agg(
                F.min("uid").alias("anchor"),
                count("uid").alias("accounts"),
                bool_or(col("uid").isNull()).alias("used_anonymously"),
            )
            .dropna()
        )
        shared_devices = devices.where(col("accounts") > 1).select("uuid", "anchor")
        edges = (
            skew_safe_left_join(pairs.dropna(), shared_devices, "uuid")
            .select("uid", "anchor")
            .dropna()
        )
        return cls(pairs, devices, find_component_roots(edges).toDF("uid", "person_id"))


def cluster_accounts(events: DataFrame) -> DataFrame:
    """Return each account with its ``person_id`` and that person's account and device counts."""
    graph = IdentityGraph.of(events)
    accounts = (
        graph.pairs.select("uid", lit(0).alias("anchored"))
        .union(graph.devices.select("anchor", lit(1)))
        .where(col("uid").isNotNull())
        .groupBy("uid")
        .agg(F.sum("anchored").alias("anchored"))
        .join(graph.aliases, "uid", "left")
        .withColumn("person_id", coalesce("person_id", "uid"))
    )
    return (
        Timeline.of(accounts, ["person_id"], ["uid"], sample_from=graph.aliases)
        .scan(accounts=sum_over_key(lit(1)), devices=sum_over_key(col("anchored")))
        .rows.select("uid", "person_id", "accounts", "devices")
    )


def with_person_id(events: DataFrame) -> DataFrame:
    """Add ``person_id``, resolved by account or, for anonymous events, by device."""
    graph = IdentityGraph.of(events)
    anonymous_devices = graph.devices.where("used_anonymously").withColumnRenamed(
        "anchor", "uid"
    )
    device_lookup = skew_safe_left_join(anonymous_devices, graph.aliases, "uid").select(
        _device_node_id(col("uuid")), coalesce("person_id", "uid")
    )
    account_lookup = graph.aliases.select(
        _account_node_id(col("uid")).alias("sender"), "person_id"
    )
    join_key = coalesce(
        _account_node_id(null_if_placeholder("uid")),
        _device_node_id(null_if_placeholder("uuid")),
    )
    return (
        skew_safe_left_join(
            events.withColumn("sender", join_key),
            account_lookup.union(device_lookup),
            "sender",
        )
        .withColumn("person_id", coalesce("person_id", null_if_placeholder("uid")))
        .drop("sender")
    )


def _account_node_id(uid: Column) -> Column:
    return concat(lit("account:"), uid)


def _device_node_id(uuid: Column) -> Column:
    return concat(lit("device:"), uuid)


def summarize_person_sessions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Sessionize by person, across accounts and devices, and return one row per session."""
    layout = LogLayout(key=("person_id",))
    person_events = usable(with_person_id(events), layout.key).select(
        "person_id",
        "ts",
        "event_id",
        "log_name",
        null_if_placeholder("uid").isNull().alias("anonymous"),
        null_if_placeholder("uuid").alias("device"),
    )
    rollup = SessionRollup(
        layout, rule, anonymous_events=count_if_measure(col("anonymous"))
    )
    with scratch_table(person_events, "person-events") as staged_events:
        return truncate_lineage(
            rollup.sessions_with_members(staged_events, "device")
            .groupBy("person_id", "start_ts", "last_ts", "events", "anonymous_events")
            .agg(count_distinct("device").alias("devices"))
        )


def find_session_id_collisions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Find ID collisions when sessions are keyed by IP but their IDs are derived from the device."""
    layout = LogLayout(key=("ip",), id_base="device")
    events_with_device = usable(events, layout.key).withColumn(
        "device", device_identity()
    )
    return (
        SessionRollup(layout, rule)
        .sessions(events_with_device)
        .groupBy("session_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("events").alias("events"),
            F.min("ip").alias("first_ip"),
            F.max("ip").alias("last_ip"),
        )
        .where(col("sessions") > 1)
    )


def find_multi_account_ip_sessions(
    events: DataFrame, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Find IP-keyed sessions with multiple accounts, and the most active account in each."""
    layout = LogLayout(key=("ip",))
    is_account = col("is_account")
    member = col("member")
    # Unpivot so that each event is counted once for its account and once for its device.
    unpivoted_ids = stack(lit(2), lit(True), "uid", lit(False), "uuid").alias(
        "is_account", "member"
    )
    session_cols = ("ip", "start_ts", "last_ts", "events")
    member_counts = (
        SessionRollup(layout, rule)
        .sessions_with_members(usable(events, layout.key), "uid", "uuid")
        .select(*session_cols, "member_events", unpivoted_ids)
        .groupBy(*session_cols, "is_account", "member")
        .agg(F.sum("member_events").alias("sent"))
    )
    is_known_account = is_account & member.isNotNull()
    top_account = F.min(when(is_known_account, struct(-col("sent"), member, "sent")))
    return (
        member_counts.groupBy(*session_cols)
        .agg(
            count_if(is_known_account).alias("users"),
            count_if(~is_account & member.isNotNull()).alias("devices"),
            top_account["member"].alias("top_uid"),
            top_account["sent"].alias("top_uid_events"),
        )
        .where(col("users") > 1)
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts in ``app_events`` into people based on shared devices."""
    return cluster_accounts(app_events(spark, data_dir))


def cross_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-person sessions for ``app_events``, including anonymous events."""
    return summarize_person_sessions(app_events(spark, data_dir))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP-keyed sessions in ``app_events`` that a consumer grouping by ID would merge."""
    return find_session_id_collisions(app_events(spark, data_dir))


def shared_ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP-keyed sessions in ``app_events`` that contain multiple accounts."""
    return find_multi_account_ip_sessions(app_events(spark, data_dir))
