"""Exact similarity self-join of lines, with an edit distance threshold proportional to length.

A line that allows k edits is split into k + 1 segments, and any near duplicate contains one of them
unchanged at a nearby offset. There are too many offsets to shuffle a probe for each, so the text
is shuffled instead. Lines are partitioned by length range into tiles of bounded size. Each task
indexes the segments of one tile and probes that index with every line of a compatible length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    sequence,
    xxhash64,
)

from gapwise.llm.edit_distance import (
    PROFILE_CELLS,
    PackedLines,
    passes_bigram_filter,
    profile_distance,
)
from gapwise.llm.execution import iter_chunks
from gapwise.spark import create_literal_df, create_empty_df
from gapwise.storage.folders import truncate_lineage, scratch_table

_LENGTH_BUCKET_GROWTH = 1.125
# Tiles are shuffled in passes to keep roughly this many copies of the text on disk at a time.
_COPIES_PER_PASS = 1.5
# Limits on the pairs compared and the characters decoded in one step.
_STEP_PAIRS, _STEP_CHARS = 2**16, 2**20
# Number of positions hashed per batch, sized to fit in the CPU cache.
_POSITIONS_PER_BATCH = 2**16
# Maximum length of a segment's lookup key in characters, which are read four at a time.
_KEY_CHARS, _QUAD = 20, 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_FILTER_HASH_MULTIPLIERS = np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)
# A pair is generated once per shared segment, so recent pairs are cached in a prime-sized table.
_CHECKED_PAIR_SLOTS = 1_048_573
_POSITION_FIELDS = ("id", "content", "number")
_TILES_SCHEMA = "tile int, class bigint, shortest bigint, longest bigint, block bigint, blocks bigint"


def find_long_near_duplicates(
    lines: DataFrame, percent: int, min_indexed_chars: int, tile_chars: int
) -> DataFrame:
    """Return the ``line_id`` of lines within ``percent`` edits per 100 chars of an earlier line.

    Args:
        lines: materialized distinct lines, with ``line_id``, ``place``, ``line`` and ``chars``.
        min_indexed_chars: shorter lines probe the index but are never flagged as duplicates.
        tile_chars: approximate number of characters indexed per tile.
    """
    long_lines = lines.where(col("chars") >= min_indexed_chars)
    tiles = [
        row.asDict() for row in _plan_tiles(long_lines, percent, tile_chars).collect()
    ]
    if not tiles:
        return create_empty_df(lines.sparkSession, "line_id bigint")
    tiles.sort(key=itemgetter("traffic"), reverse=True)
    replication = sum(tile["traffic"] for tile in tiles) / sum(
        tile["load"] for tile in tiles
    )
    n_passes = min(len(tiles), math.ceil(replication / _COPIES_PER_PASS))

    def run_pass(pass_idx: int) -> DataFrame:
        pass_tiles = tiles[pass_idx::n_passes]
        duplicates = (
            _replicate_to_tiles(lines, pass_tiles, percent)
            .repartitionById(len(pass_tiles), "tile")
            .sortWithinPartitions(2 * col("tile") - col("searches").cast("int"))
            .mapInArrow(partial(_search_tiles, percent), "line_id bigint")
        )
        with scratch_table(duplicates, "long-repeats") as staged:
            return truncate_lineage(staged)

    return reduce(DataFrame.union, map(run_pass, range(n_passes)))


def _plan_tiles(lines: DataFrame, percent: int, tile_chars: int) -> DataFrame:
    """Return one row per tile with its size (``load``) and estimated shuffle volume (``traffic``).

    Both are in characters. A large length bucket is split into narrower ranges, which fewer lines
    need to probe. A range is hash-partitioned into ``blocks`` only when a single length is too
    common for that.
    """
    load = col("load")
    bucket_window = Window.partitionBy("class")
    bucket_load = F.sum(load).over(bucket_window)
    prior_load = F.sum(load).over(bucket_window.orderBy("chars")) - load
    range_width = col("longest") - col("shortest") + 1
    return (
        lines.groupBy(col("chars").cast("bigint").alias("chars"))
        .agg(F.sum(least("chars", lit(tile_chars))).alias("load"))
        .withColumn("class", _length_bucket(col("chars")))
        .withColumn(
            "range", floor(prior_load / bucket_load * ceil(bucket_load / tile_chars))
        )
        .withColumn("whole", bucket_load)
        .groupBy("class", "whole", "range")
        .agg(
            F.min("chars").alias("shortest"),
            F.max("chars").alias("longest"),
            F.sum(load).alias("load"),
        )
        .withColumn(
            "blocks", greatest(F.round(load / tile_chars).cast("bigint"), lit(1))
        )
        .withColumn("around", load / range_width * col("longest") * 2 * percent / 100)
        .withColumn("traffic", load + least("around", "whole"))
        .withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumn("load", load / col("blocks"))
        .drop("whole", "range", "around")
    )


def _replicate_to_tiles(lines: DataFrame, tiles: list[dict], percent: int) -> DataFrame:
    """Replicate each line to every ``tile`` with a compatible length range.

    ``searches`` is true in the tile that indexes the line.
    """
    tile_rows = [tile | {"tile": tile_id} for tile_id, tile in enumerate(tiles)]
    chars = col("chars").cast("bigint")
    shortest = col("shortest")
    longest = col("longest")
    min_len = ceil(chars * 100 / (100 + percent))
    max_len = floor(chars * 100 / (100 - percent))
    in_own_block = col("block") == pmod(xxhash64("line_id"), col("blocks"))
    return (
        lines.withColumn(
            "class", explode(sequence(_length_bucket(min_len), _length_bucket(max_len)))
        )
        .join(
            broadcast(create_literal_df(lines.sparkSession, tile_rows, _TILES_SCHEMA)),
            "class",
        )
        .where((min_len <= longest) & (max_len >= shortest))
        .select(
            "tile",
            (chars.between(shortest, longest) & in_own_block).alias("searches"),
            "line_id",
            "place.document.*",
            "place.number",
            "chars",
            "line",
        )
    )


def _length_bucket(chars: Column) -> Column:
    return floor(log(_LENGTH_BUCKET_GROWTH, chars))


def _search_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, tile_chunks in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        index = None
        for is_build_side, group in groupby(tile_chunks, itemgetter(1)):
            chunks = map(itemgetter(2), group)
            if is_build_side:
                index = _SegmentIndex(_PackedTexts(list(chunks)), percent)
                chunks = iter_chunks(index.own.rows.to_batches())
            if index is not None:
                for chunk in chunks:
                    index.meet(_PackedTexts([chunk]))
        if index is not None:
            yield pa.record_batch({"line_id": index.found_ids()})


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Yield ``(tile, searches, chunk)``, splitting batches wherever either column changes."""
    for chunk in iter_chunks(batches):
        tile = np.asarray(chunk["tile"])
        is_build_side = np.asarray(chunk["searches"])
        starts = np.flatnonzero(
            np.append(True, (np.diff(tile) != 0) | np.diff(is_build_side))
        )
        for start, end in zip(starts, chain(starts[1:], [len(chunk)])):
            yield tile[start], is_build_side[start], chunk.slice(start, end - start)


class _PackedTexts:
    """Lines packed into a contiguous buffer, keeping only the last UTF-8 byte of each character.

    Equal substrings remain equal, which is all that candidate generation requires.
    """

    def __init__(self, batches: list[pa.RecordBatch]) -> None:
        self.rows = pa.Table.from_batches(batches)
        self.places = [self.rows[name].to_numpy() for name in _POSITION_FIELDS]
        self.chars = self.rows["chars"].to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.chars) - self.chars
        padding = np.zeros(_KEY_CHARS, np.uint8)
        text = np.concatenate(
            [*(_last_bytes(batch["line"]) for batch in batches), padding]
        )
        self.quads = np.ndarray(len(text) - _QUAD + 1, "<u4", text, strides=(1,))
        self._profiles = np.zeros((len(self.chars), PROFILE_CELLS), np.uint8)
        self._profiled = np.zeros(len(self.chars), bool)

    def lines(self, indices: np.ndarray) -> list[str]:
        """Return the full text of the lines at ``indices``."""
        all_lines = self.rows["line"]
        return [all_lines[i].as_py() for i in indices.tolist()]

    def profiles(self, indices: np.ndarray) -> np.ndarray:
        """Return the :meth:`PackedLines.profiles` at ``indices``, computed lazily and cached."""
        missing = np.unique(indices[~self._profiled[indices]])
        for batch in _batch_by_chars(missing, self.chars[missing]):
            self._profiles[batch], self._profiled[batch] = (
                PackedLines(self.lines(batch)).profiles(),
                True,
            )
        return self._profiles[indices]


class _KeyedSegments(NamedTuple):
    """Segments sorted by ``key``, one per key and line. ``recurs`` flags duplicates in a line."""

    key: np.ndarray
    line: np.ndarray
    offset: np.ndarray
    recurs: np.ndarray

    @classmethod
    def of(
        cls, key: np.ndarray, line: np.ndarray, offset: np.ndarray
    ) -> _KeyedSegments:
        """Sort segments by key and deduplicate them per line. The input must be grouped by line."""
        packed = np.sort(
            key.astype(np.uint64) << 32 | np.arange(len(key), dtype=np.uint64)
        )
        key = (packed >> 32).astype(np.uint32)
        order = packed.astype(np.uint32)
        line = line.astype(np.int32)[order]
        is_new = np.ones(len(key) + 1, bool)
        is_new[1:-1] = (key[1:] != key[:-1]) | (line[1:] != line[:-1])
        mask = is_new[:-1]
        return cls(
            key[mask],
            line[mask],
            offset.astype(np.int32)[order[mask]],
            ~is_new[1:][mask],
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct keys, with the start index and segment count of each."""
        starts = np.flatnonzero(
            np.append(True, self.key[1:] != self.key[:-1])[: len(self.key)]
        )
        return self.key[starts], starts, np.diff(starts, append=len(self.key))


class _SegmentIndex:
    """Inverted index of a tile's segments that tracks which lines have an earlier near duplicate.

    As in a hash join, the indexed lines are the build side and the streamed lines the probe side.
    """

    def __init__(self, build: _PackedTexts, percent: int) -> None:
        self.own = build
        self._edits = build.chars * percent // 100
        self._found = np.zeros(len(build.chars), bool)
        self._tried = np.full(_CHECKED_PAIR_SLOTS, -1)
        self._lines_met = 0
        self._waiting: list[tuple[np.ndarray, ...]] = []
        self._waiting_chars = 0
        self._width = min(int((build.chars // (self._edits + 1)).min()), _KEY_CHARS)

        entries = []
        for batch in _batch_by_chars(np.arange(len(build.chars)), build.chars):
            line, segment = _expand_counts(self._edits[batch] + 1)
            build_idx = batch[line]
            offset = self._border(build_idx, segment)
            key = self._hashes(build.quads, build.starts[build_idx] + offset)
            entries.append(np.array([key, build_idx, offset], np.uint32))
        self._segments = _KeyedSegments.of(*np.concatenate(entries, axis=1))
        self._keys, self._firsts, self._counts = self._segments.runs()

        # A Bloom filter with two bitmaps rejects most substrings before the index lookup.
        self._spare_bits = max(28 - len(self._keys).bit_length(), 5)
        self._sieves = []
        for multiplier in _FILTER_HASH_MULTIPLIERS:
            bitmap = np.zeros(1 << 32 - self._spare_bits, bool)
            bitmap[self._keys * multiplier >> self._spare_bits] = True
            self._sieves.append(np.packbits(bitmap, bitorder="little"))

    def found_ids(self) -> np.ndarray:
        """Verify pending pairs and return the ``line_id`` of each near duplicate found so far."""
        self._verify()
        return self.own.rows["line_id"].to_numpy()[self._found]

    def meet(self, probe: _PackedTexts) -> None:
        """Search ``probe`` for earlier near duplicates of the indexed lines."""
        hits = self._hits(probe)
        keys, starts, counts = hits.runs()
        slots = np.searchsorted(self._keys[:-1], keys)
        key_idx, offset = _expand_counts(
            self._counts[slots] * (self._keys[slots] == keys)
        )
        entries = self._firsts[slots][key_idx] + offset
        for entry, hit in self._open_pairs(entries, starts[key_idx], counts[key_idx]):
            self._propose(probe, *self._aligned(probe, hits, entry, hit))
        self._lines_met += len(probe.chars)

    def _border(self, line: np.ndarray, segment: np.ndarray) -> np.ndarray:
        return segment * self.own.chars[line] // (self._edits[line] + 1)

    def _hashes(self, quads: np.ndarray, positions: np.ndarray | slice) -> np.ndarray:
        hashes = quads[positions] & np.uint32(256 ** min(self._width, _QUAD) - 1)
        for offset in range(self._width - _QUAD, 0, -_QUAD):
            hashes *= _HASH_MULTIPLIER
            hashes += quads[offset:][positions]
        return hashes

    def _passing(self, bitmap_idx: int, hashes: np.ndarray) -> np.ndarray:
        bit = hashes * _FILTER_HASH_MULTIPLIERS[bitmap_idx] >> self._spare_bits
        is_set = (
            self._sieves[bitmap_idx].take(bit >> 3, mode="wrap")
            >> (bit.astype(np.uint8) & 7)
            & 1
        )
        return np.flatnonzero(is_set.view(bool))

    def _hits(self, probe: _PackedTexts) -> _KeyedSegments:
        """Return the substrings of ``probe``, at any offset, that pass the Bloom filter."""
        candidates = []
        total_chars = int(probe.chars.sum())
        for start in range(0, total_chars, _POSITIONS_PER_BATCH):
            count = min(_POSITIONS_PER_BATCH, total_chars - start)
            hashes = self._hashes(
                probe.quads[start:][: count + _KEY_CHARS].copy(), slice(count)
            )
            passing = self._passing(0, hashes)
            candidates.append((hashes[passing], start + passing))
        hashes, positions = map(np.concatenate, zip(*candidates))
        passing = self._passing(1, hashes)
        line = np.searchsorted(probe.starts, positions[passing], "right") - 1
        return _KeyedSegments.of(
            hashes[passing], line, positions[passing] - probe.starts[line]
        )

    def _open_pairs(
        self, entries: np.ndarray, hit_starts: np.ndarray, hit_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (entry, hit) pairs in growing batches, skipping lines that are already matched."""
        build_idx = self._segments.line[entries]
        for start in range(0, len(entries), _STEP_PAIRS):
            active = np.arange(start, min(start + _STEP_PAIRS, len(entries)))
            consumed = 0
            while True:
                active = active[
                    (hit_counts[active] > consumed) & ~self._found[build_idx[active]]
                ]
                if not len(active):
                    break
                batch_size = max(1, min(3 * consumed, _STEP_PAIRS // len(active)))
                row, offset = _expand_counts(
                    np.minimum(hit_counts[active] - consumed, batch_size)
                )
                yield entries[active[row]], hit_starts[active[row]] + consumed + offset
                consumed += batch_size

    def _aligned(
        self,
        probe: _PackedTexts,
        hits: _KeyedSegments,
        entry: np.ndarray,
        hit: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter candidate line pairs by corpus order and the position of their shared segment.

        With fewer edits than segments, some segment is unchanged and has at most j edits in the j
        segments after it, for every j. See Qin and Xiao, "Pigeonring" (VLDB 2018). A segment that
        repeats within its line has no unique offset, so a length filter is used instead.
        """
        build_idx, probe_idx = self._segments.line[entry], hits.line[hit]
        not_later = np.flatnonzero(
            probe.places[0][probe_idx] <= self.own.places[0][build_idx]
        )
        is_earlier = np.zeros(len(not_later), bool)
        for build_pos, probe_pos in zip(self.own.places[::-1], probe.places[::-1]):
            build_pos = build_pos[build_idx[not_later]]
            probe_pos = probe_pos[probe_idx[not_later]]
            is_earlier = np.where(
                probe_pos == build_pos, is_earlier, probe_pos < build_pos
            )
        entry, hit, build_idx, probe_idx = (
            arr[not_later[is_earlier]] for arr in (entry, hit, build_idx, probe_idx)
        )

        offset = self._segments.offset[entry].astype(np.int64)
        chars = self.own.chars[build_idx]
        max_edits = self._edits[build_idx]
        shift = hits.offset[hit] - offset
        len_diff = probe.chars[probe_idx] - chars
        is_candidate = (self._segments.recurs[entry] | hits.recurs[hit]) & (
            np.abs(len_diff) <= max_edits
        )
        in_band = np.flatnonzero(np.abs(shift) + np.abs(len_diff - shift) <= max_edits)
        segment = -(-offset[in_band] * (max_edits[in_band] + 1) // chars[in_band])
        within_budget = (
            np.abs(len_diff - shift)[in_band] <= max_edits[in_band] - segment
        )
        in_band = in_band[within_budget]
        segment = segment[within_budget]
        is_candidate[in_band] |= self._goes_on(
            build_idx[in_band],
            segment,
            probe,
            probe.starts[probe_idx[in_band]] + shift[in_band],
        )
        return build_idx[is_candidate], probe_idx[is_candidate]

    def _goes_on(
        self,
        build_idx: np.ndarray,
        segment: np.ndarray,
        probe: _PackedTexts,
        aligned_starts: np.ndarray,
    ) -> np.ndarray:
        """Return False where both ends of the next segment differ, which one edit cannot cause."""
        head = self._border(build_idx, segment + 1)
        tail = self._border(build_idx, segment + 2) - _QUAD
        may_match = (segment == self._edits[build_idx]) | (tail < head + _QUAD)
        for offset, shift in ((head, 0), (tail, -1), (tail, 0), (tail, 1)):
            build_pos = (self.own.starts[build_idx] + offset).clip(
                0, len(self.own.quads) - 1
            )
            probe_pos = (aligned_starts + offset + shift).clip(0, len(probe.quads) - 1)
            may_match |= self.own.quads[build_pos] == probe.quads[probe_pos]
        return may_match

    def _propose(
        self, probe: _PackedTexts, build_idx: np.ndarray, probe_idx: np.ndarray
    ) -> None:
        """Buffer the pairs that pass the bigram filter, and verify them once the buffer is full."""
        build_idx, probe_idx = self._untried(build_idx, probe_idx)
        profiles = self.own.profiles(build_idx), probe.profiles(probe_idx)
        is_candidate = passes_bigram_filter(*profiles, self._edits[build_idx])
        if is_candidate.any():
            distinct, inverse = np.unique(probe_idx[is_candidate], return_inverse=True)
            texts = np.array(probe.lines(distinct), object)[inverse]
            distances = profile_distance(*(side[is_candidate] for side in profiles))
            self._waiting.append((build_idx[is_candidate], distances, texts))
            self._waiting_chars += self.own.chars[build_idx[is_candidate]].sum()
        if self._waiting_chars >= _STEP_CHARS:
            self._verify()

    def _verify(self) -> None:
        """Verify each line's buffered candidates in growing batches, most similar first."""
        if not self._waiting:
            return
        build_idx, distances, texts = map(np.concatenate, zip(*self._waiting))
        self._waiting, self._waiting_chars = [], 0
        pending = np.lexsort((distances, build_idx))
        rank = np.arange(len(pending)) - np.searchsorted(
            build_idx[pending], build_idx[pending]
        )
        rank_limit = 1
        while len(pending):
            selected = pending[rank < rank_limit]
            for pairs in _batch_by_chars(selected, self.own.chars[build_idx[selected]]):
                lines = build_idx[pairs]
                pair_idx = np.arange(len(pairs))
                packed = PackedLines([*self.own.lines(lines), *texts[pairs]])
                is_match = packed.are_within(
                    pair_idx, len(pairs) + pair_idx, self._edits[lines]
                )
                self._found[lines[is_match]] = True
            unresolved = (rank >= rank_limit) & ~self._found[build_idx[pending]]
            pending = pending[unresolved]
            rank = rank[unresolved]
            rank_limit = 8 * rank_limit

    def _untried(
        self, build_idx: np.ndarray, probe_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct uncached pairs and cache them. Evicted pairs are just rechecked."""
        pairs = (self._lines_met + probe_idx.astype(np.int64)) * len(
            self._found
        ) + build_idx
        pairs = np.unique(pairs[self._tried[pairs % _CHECKED_PAIR_SLOTS] != pairs])
        self._tried[pairs % _CHECKED_PAIR_SLOTS] = pairs
        probe_idx, build_idx = np.divmod(pairs, len(self._found))
        return build_idx, probe_idx - self._lines_met


def _last_bytes(lines: pa.Array) -> np.ndarray:
    """Return the last UTF-8 byte of every character in ``lines``."""
    size = pc.sum(pc.binary_length(lines)).as_py()
    text = np.frombuffer(pa.concat_arrays([lines]).buffers()[2], np.uint8, size)
    return text[np.append(text[1:] & 0xC0 != 0x80, True)]


def _batch_by_chars(items: np.ndarray, chars: np.ndarray) -> list[np.ndarray]:
    """Split ``items`` into batches of at most ``_STEP_CHARS`` characters plus one item."""
    starts = np.flatnonzero(np.diff(np.cumsum(chars) // _STEP_CHARS, prepend=-1))
    return np.split(items, starts)[1:]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]``, as two parallel arrays."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]
