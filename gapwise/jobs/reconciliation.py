"""Reconcile the output topic with the input, since publishing can drop or duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from gapwise.functions.records import extract_account_id, from_records
from gapwise.operators.decode import decode_events, usable
from gapwise.storage.outputs import VersionedOutput

_EVENT_COLUMNS = ("uid", "ip", "log_name", "ts")


def reconcile(received: DataFrame, published: DataFrame, report_dir: str) -> DataFrame:
    """Write events flagged ``lost`` or ``doubled`` to the ``differences`` table and return it.

    Published records do not reference their source record, so the topics are compared by content:
    each event must be published as many times as it was received and accepted.
    """
    input_events = usable(decode_events(received).where("readable"))
    output_events = from_records(published).withColumn(
        "uid", extract_account_id("session_id")
    )
    all_events = input_events.select(
        *_EVENT_COLUMNS, lit(True).alias("is_input")
    ).union(output_events.select(*_EVENT_COLUMNS, lit(False)))
    input_count = count_if("is_input")
    output_count = count_if(~col("is_input"))
    fault = when(output_count < input_count, "lost").when(
        output_count > input_count, "doubled"
    )
    counts = all_events.groupBy(*_EVENT_COLUMNS).agg(
        input_count.alias("received"),
        output_count.alias("published"),
        fault.alias("fault"),
    )
    output = VersionedOutput(received.sparkSession, report_dir)
    return output.replace_with("differences", counts.dropna(subset="fault"))
