"""The most common session paths (sequences of event types).

A shared account's session can be unbounded, so its path may not fit in a task's memory. Paths
are therefore materialized in chunks first. Oversized paths are split into fixed-size blocks,
grouped by their block hashes and ranked block by block. Only those in the top N are
reassembled.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    substr,
    unhex,
    when,
)

from gapwise.functions.times import trunc_div
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize
from gapwise.operators.skew import skew_safe_left_join
from gapwise.operators.timeline import lag_scan
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage, scratch_table

SEPARATOR = ">"
PIECE_EVENTS = 4_096
OVERSIZED_BYTES = 2**16

_FIGURES = ("sessions", "users", "events")


def top_paths(
    events: DataFrame,
    top: int = 100,
    rule: SessionRule = DEFAULT_RULE,
    *,
    piece_events: int = PIECE_EVENTS,
    oversized_bytes: int = OVERSIZED_BYTES,
) -> DataFrame:
    """Return the ``top`` paths by session count, collapsing consecutive events of the same type.

    The result is exact for any ``piece_events`` and ``oversized_bytes``.
    """
    with scratch_table(_pieces(events, rule, piece_events), "path-pieces") as chunks:
        oversized_sessions = truncate_lineage(
            chunks.groupBy("session_id")
            .agg(F.sum(octet_length("text")).alias("bytes"))
            .where(col("bytes") > oversized_bytes)
        )
        if oversized_sessions.isEmpty():
            selected_paths = _aggregate_top_paths(chunks, top)
        else:
            flagged_chunks = skew_safe_left_join(
                chunks, oversized_sessions, "session_id"
            )
            is_oversized = col("bytes").isNotNull()
            regular_paths = truncate_lineage(
                _aggregate_top_paths(flagged_chunks.where(~is_oversized), top)
            )
            selected_paths = _top_paths_with_oversized(
                regular_paths, flagged_chunks.where(is_oversized), top, oversized_bytes
            )
        rank = row_number().over(Window.orderBy(*_ranking_order()))
        return truncate_lineage(selected_paths.select(rank.alias("path_rank"), "*"))


def _top_paths_with_oversized(
    regular_paths: DataFrame, chunks: DataFrame, top: int, size: int
) -> DataFrame:
    """Return the top paths across ``regular_paths`` (one block each) and those in ``chunks``."""
    session_blocks = truncate_lineage(_split_paths_into_blocks(chunks, size))
    digests = session_blocks.groupBy("route").agg(
        sha2(_concat_text_in_order(sha2("bytes", 256), col("block")), 256).alias(
            "digest"
        )
    )
    sessions = chunks.groupBy("uid", col("session_id").alias("route")).agg(
        F.sum("events").alias("events")
    )
    # An oversized path is identified by one of its session IDs. These contain an underscore, so
    # they cannot collide with the digests that identify regular paths.
    oversized_paths = (
        sessions.join(digests, "route")
        .groupBy("digest")
        .agg(F.min("route"), *_path_aggregates())
    )
    keyed_paths = regular_paths.withColumn("route", sha2("path", 256))
    path_metrics = truncate_lineage(
        keyed_paths.select("route", *_FIGURES).union(oversized_paths.drop("digest"))
    )
    blocks = session_blocks.union(
        keyed_paths.select("route", lit(0), col("path").cast("binary"))
    )
    top_blocks = blocks.where(
        col("route").isin(_select_top_path_ids(path_metrics, blocks, top))
    )
    return _assembled(top_blocks).join(path_metrics, "route").select("path", *_FIGURES)


def _split_paths_into_blocks(chunks: DataFrame, size: int) -> DataFrame:
    """Split each session's path into blocks of ``size`` bytes, regardless of chunk boundaries."""
    session_window = Window.partitionBy("session_id").orderBy("piece")
    start = col("start")
    end = col("end")
    block = col("block")
    byte_ranges = (
        chunks.select("session_id", "piece", octet_length("text").alias("length"))
        .withColumn("end", F.sum("length").over(session_window))
        .withColumn("start", end - col("length"))
        .where(start < end)
    )
    overlapping_blocks = sequence(trunc_div(start, size), trunc_div(end - 1, size))
    slice_start = greatest(block * size, start)
    slice_end = least((block + 1) * size, end)
    byte_slice = substr(
        col("text").cast("binary"), slice_start - start + 1, slice_end - slice_start
    )
    return (
        chunks.join(byte_ranges, ["session_id", "piece"])
        .withColumn("block", explode(overlapping_blocks))
        .groupBy(col("session_id").alias("route"), "block")
        .agg(_concat_bytes_in_order(byte_slice, col("piece")).alias("bytes"))
    )


def _select_top_path_ids(
    candidates: DataFrame, blocks: DataFrame, top: int
) -> list[str]:
    """Return the IDs of the top paths, reading further blocks only to break ties at the cutoff."""
    selected_ids: list[str] = []
    for block_index in count():
        remaining = top - len(selected_ids)
        candidate_blocks = candidates.join(
            blocks.where(col("block") == block_index), "route", "left"
        )
        top_rows = (
            candidate_blocks.orderBy(desc("sessions"), "bytes")
            .limit(remaining + 1)
            .collect()
        )
        if len(top_rows) <= remaining:
            return selected_ids + [row.route for row in top_rows]
        cutoff_key = top_rows[-1].sessions, top_rows[-1].bytes
        selected_ids += [
            row.route for row in top_rows if (row.sessions, row.bytes) != cutoff_key
        ]
        if len(selected_ids) == top:
            return selected_ids
        is_tied = (col("sessions") == cutoff_key[0]) & col("bytes").eqNullSafe(
            lit(cutoff_key[1])
        )
        candidates = truncate_lineage(
            candidate_blocks.where(is_tied).select("route", "sessions")
        )


def _assembled(blocks: DataFrame) -> DataFrame:
    path = _concat_bytes_in_order(col("bytes"), col("block")).cast("string")
    return blocks.groupBy("route").agg(path.alias("path"))


def _pieces(events: DataFrame, rule: SessionRule, piece_events: int) -> DataFrame:
    event_type = col("log_name")
    seq = col("seq_in_session")
    step = when(col("opens_session"), event_type).when(
        event_type != col("kind_before"), concat(lit(SEPARATOR), event_type)
    )
    return (
        sessionize(usable(events), rule=rule)
        .timeline.scan(kind_before=lag_scan(event_type))
        .rows.groupBy("uid", "session_id", trunc_div(seq, piece_events).alias("piece"))
        .agg(
            _concat_text_in_order(step, seq).alias("text"), F.count("*").alias("events")
        )
    )


def _aggregate_top_paths(chunks: DataFrame, top: int) -> DataFrame:
    return (
        chunks.groupBy("uid", "session_id")
        .agg(
            _concat_text_in_order(col("text"), col("piece")).alias("path"),
            F.sum("events").alias("events"),
        )
        .groupBy("path")
        .agg(*_path_aggregates())
        .orderBy(*_ranking_order())
        .limit(top)
    )


def _concat_text_in_order(text: Column, place: Column) -> Column:
    parts = collect_list(when(text.isNotNull(), struct(place, text.alias("text"))))
    return array_join(sort_array(parts)["text"], "")


def _concat_bytes_in_order(byte_slice: Column, place: Column) -> Column:
    """Concatenate byte slices in order, via hex because a block can split a multibyte character."""
    return unhex(_concat_text_in_order(F.hex(byte_slice), place))


def _path_aggregates() -> list[Column]:
    aggregates = F.count("*"), count_distinct("uid"), F.sum("events")
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, _FIGURES)]


def _ranking_order() -> tuple[Column, Column]:
    return desc("sessions"), asc("path")


def session_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common session paths in ``app_events``."""
    return top_paths(app_events(spark, data_dir))
