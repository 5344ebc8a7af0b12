"""Frequent sequential pattern mining over session event types, allowing gaps between steps.

Each pass extends the frequent patterns by one step and counts their support. Sessions that fit in
one row are deduplicated into distinct *paths* and matched within each partition, so only counts
are shuffled. A shared account's session is too large for one row, which Spark's built-in
PrefixSpan requires. Such sessions stay chunked, and each pattern tracks the end position of its
first match in them, as in Pei et al., "PrefixSpan" (ICDE 2001). Frequent patterns are collected
to the driver only one length at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from gapwise.functions.times import trunc_div
from gapwise.operators.decode import usable
from gapwise.operators.sessionize import sessionize
from gapwise.plans.paths import SEPARATOR
from gapwise.rule import DEFAULT_RULE, SessionRule
from gapwise.sources.tables import app_events
from gapwise.storage.folders import truncate_lineage, loop_table, scratch_table

EVENTS_PER_CHUNK = 1_024

# Limits the size of the NumPy arrays used to match patterns against paths.
_MAX_CELLS_PER_STEP = 2**18


def mine_frequent_sequences(
    events: DataFrame,
    min_percent: float = 5,
    rule: SessionRule = DEFAULT_RULE,
    piece_events: int = EVENTS_PER_CHUNK,
) -> DataFrame:
    """Return event type sequences of any length found in at least ``min_percent`` of sessions."""
    with (
        scratch_table(_pieces(events, rule, piece_events), "sequence-pieces") as chunks,
        scratch_table(
            _places(chunks.where("is_long"), piece_events), "sequence-places"
        ) as positions,
    ):
        session_count = chunks.where(col("piece") == 0).count()
        is_frequent = 100 * col("sessions") >= min_percent * session_count
        short_sessions = chunks.where(~col("is_long"))
        frequent_types = [
            row.kind
            for row in _count_sessions_by_type(short_sessions, positions)
            .where(is_frequent)
            .collect()
        ]
        type_names = lit(frequent_types).cast("array<string>")
        encoded_positions = positions.withColumn(
            "kind", _encode_event_type(col("kind"), type_names)
        ).where(col("kind") >= 0)
        with scratch_table(
            _count_paths(short_sessions, type_names), "sequence-routes"
        ) as paths:
            levels = list(
                _mine_patterns_by_length(
                    paths,
                    encoded_positions,
                    len(frequent_types),
                    piece_events,
                    is_frequent,
                )
            )
    return reduce(DataFrame.union, levels).select(
        array_join(transform("steps", lambda code: type_names[code]), SEPARATOR).alias(
            "pattern"
        ),
        size("steps").alias("pattern_length"),
        "sessions",
        (col("sessions") / max(session_count, 1)).alias("support"),
    )


def _pieces(events: DataFrame, rule: SessionRule, piece_events: int) -> DataFrame:
    seq = col("seq_in_session")
    event_types = sort_array(collect_list(struct(seq, "log_name")))["log_name"]
    return (
        sessionize(usable(events), rule=rule)
        .events.groupBy(
            "uid", "session_id", trunc_div(seq - 1, piece_events).alias("piece")
        )
        .agg(event_types.alias("kinds"))
        .withColumn("is_long", (col("piece") > 0) | (size("kinds") == piece_events))
        .drop("uid")
    )


def _places(chunks: DataFrame, piece_events: int) -> DataFrame:
    """Index each event type's positions in each chunk, plus its next position after the chunk."""
    type_window = Window.partitionBy("session_id", "kind").orderBy("piece")
    chunk_index = col("piece")
    seq_numbers = transform(
        "kinds",
        lambda event_type, i: when(
            event_type == col("kind"), chunk_index * piece_events + i + 1
        ),
    )
    first_occurrence = F.slice("seqs", 1, 1)
    return (
        chunks.withColumn("kind", explode(array_distinct("kinds")))
        .select("session_id", "piece", "kind", array_compact(seq_numbers).alias("seqs"))
        .withColumn("since", zeroifnull(lag(chunk_index).over(type_window) + 1))
        .withColumn("next", coalesce(lead(first_occurrence).over(type_window), array()))
        .withColumn("seen_from", explode(sequence("since", chunk_index)))
        .select(
            "session_id",
            col("seen_from").alias("piece"),
            "kind",
            when(col("seen_from") < chunk_index, first_occurrence)
            .otherwise(concat("seqs", "next"))
            .alias("seqs"),
        )
    )


def _count_sessions_by_type(
    short_sessions: DataFrame, positions: DataFrame
) -> DataFrame:
    """Count the sessions that contain each event type."""
    long_session_types = positions.where(col("piece") == 0).select("kind")
    short_session_types = short_sessions.select(explode(array_distinct("kinds")))
    return (
        long_session_types.union(short_session_types)
        .groupBy("kind")
        .agg(count("*").alias("sessions"))
    )


def _encode_event_type(event_type: Column, type_names: Column) -> Column:
    return array_position(type_names, event_type).cast("int") - 1


def _count_paths(short_sessions: DataFrame, type_names: Column) -> DataFrame:
    """Count sessions per distinct encoded path, keeping only the event types in ``type_names``."""
    codes = F.filter(
        transform(
            "kinds", lambda event_type: _encode_event_type(event_type, type_names)
        ),
        lambda code: code >= 0,
    )
    return short_sessions.groupBy(codes.alias("route")).agg(
        count("*").alias("sessions")
    )


def _mine_patterns_by_length(
    paths: DataFrame,
    positions: DataFrame,
    num_types: int,
    piece_events: int,
    is_frequent: Column,
) -> Iterator[DataFrame]:
    """Yield frequent patterns and session counts for each length; the last DataFrame is empty."""
    patterns = [[]]
    match_ends = positions.select(
        "session_id", array().cast("array<int>").alias("steps")
    ).distinct()
    match_ends = match_ends.withColumn("seq", lit(0).cast("bigint"))
    with loop_table("pattern-ends") as materialize:
        while patterns:
            extensions = _extend_patterns(
                materialize(match_ends), positions, piece_events
            )
            short_session_counts = paths.where(
                size("route") > len(patterns[0])
            ).mapInArrow(
                _make_extension_counter(np.array(patterns, np.int32), num_types),
                "steps array<int>, sessions bigint",
            )
            partial_counts = short_session_counts.union(
                extensions.select("steps", lit(1))
            )
            counts = partial_counts.groupBy("steps").agg(
                F.sum("sessions").alias("sessions")
            )
            yield (level := truncate_lineage(counts.where(is_frequent)))
            patterns = sorted(row.steps for row in level.collect())
            match_ends = extensions.join(broadcast(level), "steps", "semi")


def _extend_patterns(
    match_ends: DataFrame, positions: DataFrame, piece_events: int
) -> DataFrame:
    """Extend each long-session match by every later event type, with its next ``seq``."""
    next_seq = get(F.filter("seqs", lambda seq: seq > col("seq")), 0).alias("seq")
    return (
        match_ends.withColumn("piece", trunc_div(col("seq"), piece_events))
        .join(positions, ["session_id", "piece"])
        .where(element_at("seqs", -1) > col("seq"))
        .select(
            "session_id", array_append("steps", col("kind")).alias("steps"), next_seq
        )
    )


def _make_extension_counter(
    patterns: np.ndarray, num_types: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a ``mapInArrow`` function that counts sessions for each one-step pattern extension.

    ``patterns`` must be sorted and of equal length.
    """

    def count_extensions(paths: pa.Array, session_counts: np.ndarray) -> np.ndarray:
        codes = paths.flatten().to_numpy()
        path_lengths = paths.value_lengths().to_numpy()
        positions = np.arange(len(codes))
        last_positions = np.full((num_types, len(paths)), -1)
        np.maximum.at(
            last_positions,
            (codes, np.repeat(np.arange(len(paths)), path_lengths)),
            positions,
        )
        next_match_end = np.full((num_types, len(codes) + 2), len(codes) + 1)
        next_match_end[codes, positions] = positions + 1
        next_match_end = np.minimum.accumulate(next_match_end[:, ::-1], axis=1)[
            :, ::-1
        ].copy()

        # Common prefixes are matched once. A failed match advances past the end of its path.
        match_ends, is_new_prefix = (np.cumsum(path_lengths) - path_lengths)[
            None
        ], np.arange(len(patterns)) == 0
        for step in patterns.T:
            parent = np.cumsum(is_new_prefix) - 1
            is_new_prefix[1:] |= step[1:] != step[:-1]
            match_ends = next_match_end.take(
                match_ends[parent[is_new_prefix]]
                + step[is_new_prefix, None] * next_match_end.shape[1]
            )
        return np.column_stack(
            [
                (match_ends <= last_position) @ session_counts
                for last_position in last_positions
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(patterns), num_types), np.int64)
        for batch in batches:
            path_lengths = batch["route"].value_lengths().to_numpy().astype(np.int64)
            slice_ids = (
                np.cumsum(len(patterns) + num_types * path_lengths)
                // _MAX_CELLS_PER_STEP
            )
            _, slice_starts, slice_lengths = np.unique(
                slice_ids, return_index=True, return_counts=True
            )
            for batch_slice in map(batch.slice, slice_starts, slice_lengths):
                counts += count_extensions(
                    batch_slice["route"], batch_slice["sessions"].to_numpy()
                )
        pattern_indices, type_codes = np.nonzero(counts)
        steps = pa.array(
            np.column_stack([patterns[pattern_indices], type_codes]).tolist(),
            pa.list_(pa.int32()),
        )
        yield pa.record_batch(
            {"steps": steps, "sessions": counts[pattern_indices, type_codes]}
        )

    return count_partition


def session_frequent_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event type sequences found in at least 5% of the sessions in ``app_events``."""
    return mine_frequent_sequences(app_events(spark, data_dir))
