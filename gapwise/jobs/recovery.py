"""Repair quarantined records and replay them into the enriched table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from gapwise.functions.records import extract_account_id
from gapwise.jobs.backfill import (
    BACKFILLED_EVENTS_SCHEMA,
    QUARANTINE_SCHEMA,
    backfill,
    enrich_records,
    write_by_date,
)
from gapwise.operators.decode import decode_with_repairs, usable
from gapwise.operators.skew import split_by_keys
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.schemas import TOPIC_POSITION_SCHEMA, get_column_names
from gapwise.sources.tables import read_table
from gapwise.storage.folders import scratch_table, new_work_folder
from gapwise.storage.outputs import VersionedOutput

CHANGES_SCHEMA = (
    f"{TOPIC_POSITION_SCHEMA}, recovered boolean, uid string, ts bigint, session_id string, "
    "session_expire_at bigint, seq_in_session bigint"
)

_POSITION_COLUMNS = get_column_names(TOPIC_POSITION_SCHEMA)
_EVENT_COLUMNS = (*_POSITION_COLUMNS, "uid", "ip", "log_name", "ts")


def replay_quarantine(
    spark: SparkSession, backfill_dir: str, rule: SessionRule = DEFAULT_RULE
) -> DataFrame:
    """Write a new version of the tables in ``backfill_dir`` that includes the repairable records.

    Sessions are recomputed only for accounts with a recovered record. Inserted and updated rows
    are written to ``changes`` and returned. Unrepairable records stay in ``rejected`` unchanged,
    so the replay is idempotent.
    """
    output = VersionedOutput(spark, backfill_dir)
    rejected = output.read("rejected", QUARANTINE_SCHEMA)
    enriched = output.read("enriched", BACKFILLED_EVENTS_SCHEMA)
    enriched = enriched.withColumn("uid", extract_account_id("session_id"))
    repaired = usable(decode_with_repairs(rejected).where("readable")).select(
        *_EVENT_COLUMNS
    )
    session_fields = struct("session_id", "session_expire_at", "seq_in_session")
    with scratch_table(repaired, "recovered") as recovered:
        affected, unaffected = split_by_keys(enriched, recovered.select("uid"))
        existing = affected.select(*_EVENT_COLUMNS, session_fields.alias("before"))
        recomputed = enrich_records(
            existing.unionByName(recovered, allowMissingColumns=True), rule
        )
        with scratch_table(
            recomputed, "replayed"
        ) as replayed, output.replace() as version:
            write_by_date(
                replayed.select(*unaffected.columns).union(unaffected),
                version / "enriched",
            )
            rejected.join(recovered, _POSITION_COLUMNS, "anti").write.parquet(
                (version / "rejected").path
            )
            changes = replayed.where(~session_fields.eqNullSafe(col("before")))
            changelog = changes.withColumn("recovered", col("before").isNull())
            changelog.select(*get_column_names(CHANGES_SCHEMA)).write.parquet(
                (version / "changes").path
            )
    return output.read("changes", CHANGES_SCHEMA)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``raw_log``, replay its rejected records and return the inserted or updated rows."""
    backfill_dir = new_work_folder(spark, "backfill")
    backfill(read_table(spark, data_dir, "raw_log"), backfill_dir)
    return replay_quarantine(spark, backfill_dir)
