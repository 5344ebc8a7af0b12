"""Exact edit-distance self-join of lines for small thresholds, using segment partitioning.

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` of it contains one
segment unchanged, at one of a few offsets determined by the two lengths. See Li et al., "Pass-Join:
A Partition-based Method for Similarity Joins" (VLDB 2012).

Segments and probes are first joined on hashes alone, so only colliding lines need their text.
Templated text produces skewed buckets, which two alternating steps shrink. A line needs only one
earlier match, so when lines are similar, comparing against a bucket's earliest lines resolves most
of the others. When they are not, the bucket is refined: removing the shared segment, prefix and
suffix preserves matches, so the remainder can be segmented again. Buckets that remain oversized are
split into tiles of bounded size. No candidate is ever dropped.

Lines whose length allows more edits are handled by :mod:`gapwise.llm.long_lines`.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    array_union,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    encode,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    reverse,
    sequence,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gapwise.llm.arrays import constant_array
from gapwise.llm.edit_distance import PackedLines
from gapwise.llm.execution import iter_chunks
from gapwise.storage.folders import truncate_lineage, scratch_table

# The edit-distance band used for verification must fit in a machine word.
MAX_EDITS = 30
_BYTES_PER_LINE_OF_LOAD = 2_048
# A fixed-width encoding allows slicing a segment without scanning from the start of the line.
_FIXED_WIDTH, _POINT_BYTES = "UTF-32", 4


class _SegmentProbe(NamedTuple):
    """A position at which a line may contain a ``segment`` of one ``surplus`` characters shorter."""

    surplus: Column | int
    segment: Column | int
    shift: Column | int


@dataclass(frozen=True)
class EditJoin:
    """An edit-distance self-join, with its match thresholds and partitioning settings.

    Attributes:
        max_edits: the Levenshtein distance, in code points, allowed regardless of line length.
        min_chars: shorter lines never match, since a few edits change their meaning.
        tile_lines: a bucket with more query lines is oversized. Long lines count as several.
        refinements: maximum rounds of pruning and refining an oversized bucket before tiling it.
        edit_percent: edits allowed from an earlier line, as a percentage of the later line's
            length, rounded down. Applies only where that exceeds ``max_edits``.
        tile_chars: approximate number of characters of such long lines to index at a time.

    The tile sizes and ``refinements`` affect only performance, never the result.
    """

    max_edits: int = 2
    min_chars: int = 20
    tile_lines: int = 1_024
    refinements: int = 5
    edit_percent: int = 0
    tile_chars: int = 2**26

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= MAX_EDITS
            or self.tile_lines < 1
            or self.refinements < 0
        ):
            raise ValueError(f"out of range: {self}")
        if not 0 <= self.edit_percent < 100 or self.tile_chars < 1:
            raise ValueError(f"out of range: {self}")

    @property
    def long_from(self) -> int | None:
        """The minimum line length that allows more than ``max_edits``, or None if none does."""
        if not self.edit_percent:
            return None
        return max(
            self.min_chars, math.ceil(100 * (self.max_edits + 1) / self.edit_percent)
        )

    def with_keys(self, lines: DataFrame) -> DataFrame:
        """Add each ``line``'s length as ``chars`` and its probe ``keys``, own segments first."""
        keys = [self._key(lit(0).cast("bigint"), probe) for probe in self._cuts()]
        needs_keys = col("chars") >= self.min_chars
        encoded = _with_code_points(lines, "line")
        if self.long_from:
            # A long line needs keys only if it can match a short one.
            needs_keys &= col("chars") < self.long_from + self.max_edits
            encoded = encoded.withColumn("points", when(needs_keys, col("points")))
        # Inside a conditional, the keys would not share their boundary subexpressions, and the
        # generated code would be too large for the JVM to compile.
        probe_keys = F.slice(array(keys), 1, when(needs_keys, len(keys)))
        return encoded.withColumn("keys", probe_keys).drop("points")

    def collisions(self, lines: DataFrame) -> DataFrame:
        """Filter distinct lines (``line_id``, ``keys``) to the lines and keys that collide.

        The index is materialized before the join so that Spark can split the probes of a hot key.
        """
        segments = F.slice("keys", 1, self.max_edits + 1)
        entries = lines.select("line_id", explode(segments).alias("key"))
        probes = lines.select("line_id", explode("keys").alias("key"))
        owners = entries.groupBy("key").agg(F.min("line_id").alias("owner"))
        with scratch_table(owners, "segment-index") as index:
            hits = probes.join(index, "key").where(col("line_id") != col("owner"))
            colliding = hits.select(
                "key", explode(array("line_id", "owner")).alias("line_id")
            )
            return truncate_lineage(
                colliding.groupBy("line_id").agg(collect_set("key").alias("keys"))
            )

    def near_repeats(self, candidates: DataFrame) -> DataFrame:
        """Return the ``line_id`` of every near-duplicate of a line at an earlier ``place``.

        Args:
            candidates: the materialized :meth:`collisions`, with each ``line`` and its ``place``.
        """
        unsegmented = candidates.withColumns(
            {
                "key": lit(0).cast("bigint"),
                "rest": col("line"),
                "surplus": lit(None).cast("int"),
                "indexed": lit(True),
                "searches": lit(True),
            }
        )
        members = (
            self._cut_again(unsegmented)
            .where(array_contains("keys", col("key")))
            .drop("keys")
        )
        with ExitStack() as stack:
            return truncate_lineage(
                reduce(DataFrame.union, self._search(members, stack)).distinct()
            )

    def _search(self, members: DataFrame, stack: ExitStack) -> Iterator[DataFrame]:
        """Yield each step's matched lines. They stop querying, but others can still match them."""
        is_oversized = col("search_blocks") > 1
        last_step = 2 * self.refinements
        for step in range(last_step + 1):
            sizes = truncate_lineage(self._sizes(members))
            buckets = members.join(sizes, "key")
            if step == last_step or sizes.where(is_oversized).isEmpty():
                yield self._verify(_assign_tiles(buckets))
                return
            buckets = stack.enter_context(scratch_table(buckets, "buckets"))
            yield self._verify(_assign_tiles(buckets.where(~is_oversized)))
            members = buckets.where(is_oversized).select(*members.columns)
            if step % 2:
                members = self._cut_again(_strip_common_affixes(members))
            else:
                matches = self._verify(
                    _assign_earliest_line_tiles(buckets.where(is_oversized))
                )
                yield (matched_ids := truncate_lineage(matches.distinct()))
                flagged = members.join(
                    matched_ids.withColumn("settled", lit(True)), "line_id", "left"
                )
                is_query = col("searches") & isnull("settled")
                members = flagged.withColumn("searches", is_query).drop("settled")

    def _sizes(self, members: DataFrame) -> DataFrame:
        """Count the blocks needed for all lines and for query lines in each candidate bucket."""
        weight = 1 + floor(octet_length("line") / _BYTES_PER_LINE_OF_LOAD)
        load = least(weight, lit(self.tile_lines))
        query_load = F.sum(when(col("searches"), load))
        return (
            members.groupBy("key")
            .agg(
                ceil(F.sum(load) / self.tile_lines).alias("blocks"),
                ceil(query_load / self.tile_lines).alias("search_blocks"),
                count("*").alias("lines"),
                bool_or("indexed").alias("has_segment"),
            )
            .where(col("has_segment") & (col("lines") > 1) & (col("search_blocks") > 0))
            .drop("has_segment")
        )

    def _verify(self, tiled: DataFrame) -> DataFrame:
        ordered = tiled.repartition("tile").sortWithinPartitions("tile", "place")
        projected = ordered.select("tile", "line_id", "searches", "line")
        return projected.mapInArrow(
            partial(_verify_tiles, self.max_edits), "line_id bigint"
        )

    def _cut_again(self, members: DataFrame) -> DataFrame:
        """Explode to one row per probe, refining ``key`` and removing the segment from ``rest``."""
        probe_schema = "struct<surplus int, segment int, shift int>"
        probes = constant_array(
            [probe._asdict() for probe in self._cuts()], probe_schema
        )
        probe = _SegmentProbe(*(col(f"cut.{name}") for name in _SegmentProbe._fields))
        remainder, chars = col("rest"), col("chars")
        start, end = self._span(probe)
        return (
            _with_code_points(members, "rest")
            .withColumn("cut", explode(probes))
            .where(
                (coalesce("surplus", probe.surplus) == probe.surplus)
                & (chars >= probe.surplus)
            )
            .withColumns(
                {
                    "key": self._key(col("key"), probe),
                    "rest": concat(
                        F.left(remainder, start), substr(remainder, end + 1)
                    ),
                    "surplus": probe.surplus,
                    "indexed": col("indexed")
                    & (probe.surplus == 0)
                    & (probe.shift == 0),
                }
            )
            .drop("cut", "chars", "points")
        )

    def _cuts(self) -> list[_SegmentProbe]:
        """List the probes. Some segment i is intact, with at most i edits before, the rest after."""
        edits = self.max_edits
        probes = [
            _SegmentProbe(length_diff, segment, shift)
            for length_diff in range(edits + 1)
            for segment in range(edits + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= edits - segment
        ]
        return sorted(probes, key=lambda probe: (probe.surplus, abs(probe.shift)))

    def _span(self, probe: _SegmentProbe) -> tuple[Column, Column]:
        def segment_offset(segment: Column | int) -> Column:
            scaled = (col("chars") - probe.surplus).cast("bigint") * segment
            return (
                call_function("div", scaled, lit(self.max_edits + 1)).cast("int")
                + probe.shift
            )

        return segment_offset(probe.segment), segment_offset(probe.segment + 1)

    def _key(self, parent_key: Column, probe: _SegmentProbe) -> Column:
        start, end = self._span(probe)
        segment_bytes = substring(
            "points", start * _POINT_BYTES + 1, (end - start) * _POINT_BYTES
        )
        return xxhash64(
            parent_key, col("chars") - probe.surplus, lit(probe.segment), segment_bytes
        )


def _with_code_points(df: DataFrame, text_col: str) -> DataFrame:
    """Add a column's length as ``chars`` and its fixed-width encoding as ``points``."""
    return df.withColumns(
        {"chars": length(text_col), "points": encode(text_col, _FIXED_WIDTH)}
    )


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix from ``rest``."""

    def common_prefix_length(text: Column) -> Column:
        """Compare only the min and max strings, since all strings in between share their prefix."""
        min_text, max_text = (split(agg_fn(text), "") for agg_fn in (F.min, F.max))
        is_equal = zip_with(
            min_text, max_text, lambda left, right: left.eqNullSafe(right)
        )
        return least(
            array_position(array_append(is_equal, False), False) - 1, min_length
        )

    remainder = col("rest")
    min_length = F.min(length(remainder))
    prefix_len = common_prefix_length(remainder)
    suffix_len = least(
        common_prefix_length(reverse(remainder)), min_length - prefix_len
    )
    affixes = truncate_lineage(
        members.groupBy("key").agg(prefix_len.alias("head"), suffix_len.alias("tail"))
    )
    stripped = substr(
        remainder, col("head") + 1, length(remainder) - col("head") - col("tail")
    )
    return (
        members.join(affixes, "key").withColumn("rest", stripped).drop("head", "tail")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate lines into one ``tile`` per (line block, query block) pair of their bucket."""
    line_block = _block_id(col("blocks"))
    query_block = _block_id(col("search_blocks"))

    def map_blocks(count_col: str, tile_fn: Callable[[Column], Column]) -> Column:
        return transform(sequence(lit(0), col(count_col) - 1), tile_fn)

    target_tiles = map_blocks(
        "search_blocks", lambda block: xxhash64("key", line_block, block)
    )
    query_tiles = map_blocks(
        "blocks", lambda block: xxhash64("key", block, query_block)
    )
    tiles = array_union(
        when(col("searches"), query_tiles).otherwise(array()), target_tiles
    )
    tiled = members.select("*", posexplode(tiles).alias("number", "tile"))
    return tiled.withColumn(
        "searches", col("searches") & (col("number") < col("blocks"))
    )


def _assign_earliest_line_tiles(members: DataFrame) -> DataFrame:
    """Pair each query block with one block made up of the earliest line of each hash group."""
    hash_group = _block_id(ceil(col("lines") / col("blocks")))
    block = explode(sequence(lit(0), col("search_blocks") - 1)).alias("block")
    earliest = (
        members.groupBy("key", "search_blocks", hash_group)
        .agg(F.min(struct("place", "line_id", "line")).alias("first"))
        .select("key", block, "first.*", lit(False).alias("searches"))
    )
    queries = members.where("searches").withColumn(
        "block", _block_id(col("search_blocks"))
    )
    combined = earliest.union(queries.select(*earliest.columns))
    return combined.withColumn("tile", xxhash64("key", "block"))


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("line_id"), n_blocks)


def _verify_tiles(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        lines = PackedLines(batch["line"].to_pylist())
        query_indices = np.flatnonzero(batch["searches"])
        matches = lines.with_earlier_neighbour(
            batch["tile"].to_numpy(), query_indices, max_edits
        )
        yield batch.select(["line_id"]).take(matches)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches):
        tiles = chunk["tile"].to_numpy()
        last_tile_start = int(np.argmax(tiles == tiles[-1]))
        if last_tile_start:
            yield pa.concat_batches([*pending, chunk.slice(0, last_tile_start)])
            pending = []
        pending.append(chunk.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)
