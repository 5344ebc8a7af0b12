"""Ingestion queries: event parsing, payload profiling, partition progress and clock anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    lit,
    map_keys,
    map_values,
    reverse,
    unix_millis,
    when,
)

from gapwise.functions.json_text import STRICT_JSON, json_type, tag_strings, strip_tag
from gapwise.functions.times import (
    MIN_PLAUSIBLE_EPOCH_MS,
    MINUTE_MS,
    arrival_delay_ms,
    event_time_ms,
)
from gapwise.operators.decode import decode_events
from gapwise.operators.timeline import Timeline, mark_lower_median, lag_scan
from gapwise.operators.watermark import watermark_ms
from gapwise.rule import DEFAULT_RULE, WATERMARK_DELAY_MS
from gapwise.schemas import ACCOUNT_EVENT_FIELDS
from gapwise.sources.tables import app_events, read_table
from gapwise.storage.folders import truncate_lineage


def parse_readable_events(records: DataFrame) -> DataFrame:
    """Parse readable topic records into the fixed event schema and add their event time."""
    return (
        decode_events(records)
        .where("readable")
        .select(
            "topic_partition",
            "topic_offset",
            "log_name",
            "ip",
            "ts",
            "uuid",
            "system_type",
            "uid",
            event_time_ms().alias("event_time_ms"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the frequency and first/last seen times per top-level payload field and JSON type."""
    fields = from_json(tag_strings(col("payload")), "map<string,string>", STRICT_JSON)
    json_objects = records.select(
        unix_millis("arrived_at").alias("seen_ms"),
        explode(array(fields)).alias("fields"),
    ).where(col("fields").isNotNull())

    # The parsed map keeps duplicate keys. Reverse it so that a lookup finds each key's last value.
    # Append a null sentinel key to each object to count the objects in the same pass.
    exploded_fields = json_objects.select(
        "seen_ms",
        reverse(map_keys("fields")).alias("names"),
        reverse(map_values("fields")).alias("values"),
    ).withColumn("name", explode(array_append(array_distinct("names"), lit(None))))
    value = get("values", (array_position("names", col("name")) - 1).cast("int"))
    field_counts = truncate_lineage(
        exploded_fields.groupBy("name", json_type(value).alias("json_type")).agg(
            count("*").alias("records"),
            F.min("seen_ms").alias("first_seen_ms"),
            F.max("seen_ms").alias("last_seen_ms"),
        )
    )
    object_count = sum(
        row.records for row in field_counts.where(col("name").isNull()).collect()
    )
    field_name = strip_tag(col("name"))
    return field_counts.where(col("name").isNotNull()).select(
        field_name.alias("field_name"),
        "json_type",
        "records",
        (col("records") / object_count).alias("share"),
        field_name.isin("ts", *ACCOUNT_EVENT_FIELDS).alias("known"),
        "first_seen_ms",
        "last_seen_ms",
    )


def summarize_partition_progress(records: DataFrame) -> DataFrame:
    """Return offsets, idle time and watermark per topic partition, flagging the lowest watermark."""
    partition_stats = (
        decode_events(records)
        .groupBy("topic_partition")
        .agg(
            count("*").alias("records"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            unix_millis(F.max("arrived_at")).alias("arrived_ms"),
            watermark_ms(F.max(when(col("readable"), event_time_ms()))).alias(
                "watermark_ms"
            ),
        )
    )
    # An unpartitioned window is cheap here because there is only one row per topic partition.
    global_window = Window.partitionBy()
    offset_span = col("last_offset") - col("first_offset") + 1
    is_min_watermark = col("watermark_ms") == F.min("watermark_ms").over(global_window)
    return partition_stats.select(
        "topic_partition",
        "records",
        "first_offset",
        "last_offset",
        (offset_span - col("records")).alias("skipped_offsets"),
        (F.max("arrived_ms").over(global_window) - col("arrived_ms")).alias("idle_ms"),
        "watermark_ms",
        coalesce(is_min_watermark, lit(False)).alias("holds_back"),
    )


def detect_faulty_clocks(events: DataFrame) -> DataFrame:
    """Return anomaly counts and the median arrival delay for devices with anomalous timestamps.

    A timestamp is anomalous if it is null, non-positive, in epoch seconds, in the future or stale.
    """
    ts, delay = col("ts"), col("delay_ms")
    anomaly_conditions = {
        "no_ts": ts.isNull(),
        "unset": ts <= 0,
        "in_seconds": (ts > 0) & (ts < MIN_PLAUSIBLE_EPOCH_MS),
        "ahead": delay < -WATERMARK_DELAY_MS,
        "stale": delay > DEFAULT_RULE.short_minutes * MINUTE_MS,
    }
    device_events = events.where(col("uuid").isNotNull()).withColumn(
        "delay_ms", when(ts >= MIN_PLAUSIBLE_EPOCH_MS, arrival_delay_ms())
    )
    # Sorting for the median makes duplicate events adjacent, so reuse that sort to deduplicate.
    deduplicated = (
        Timeline.of(device_events, ["uuid"], ["delay_ms", "event_id"])
        .scan(id_before=lag_scan(col("event_id")))
        .where(~col("event_id").eqNullSafe(col("id_before")))
    )
    return (
        mark_lower_median(deduplicated, "median")
        .rows.groupBy("uuid")
        .agg(
            count("*").alias("events"),
            *(
                count_if(condition).alias(name)
                for name, condition in anomaly_conditions.items()
            ),
            F.max("median").alias("median_delay_ms"),
        )
        .where(greatest(*anomaly_conditions) > 0)
    )


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the readable payloads in ``raw_log`` into events."""
    return parse_readable_events(read_table(spark, data_dir, "raw_log"))


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payloads in ``raw_log`` to detect schema drift and fields the parser ignores."""
    return profile_fields(read_table(spark, data_dir, "raw_log"))


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report progress per topic partition in ``raw_log`` to identify idle partitions."""
    return summarize_partition_progress(read_table(spark, data_dir, "raw_log"))


def clock_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices in ``app_events`` whose clocks would break sessionization or the watermark."""
    return detect_faulty_clocks(app_events(spark, data_dir))
