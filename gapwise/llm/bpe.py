"""Byte-level BPE encoding and decoding with a given table of ranks.

A task splits a chunk of texts into pieces and encodes each distinct piece once. Pieces of similar
length share a padded matrix. In each step every row merges its leftmost pair of least rank, the
matrix loses a column, and finished rows leave it. Ranks of pairs come from a hash table in arrays.
Nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gapwise.llm.execution import map_chunks

# How the public byte-level vocabularies cut a text into pieces before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A row takes as many steps as it has bytes, so its cost grows with the square of its width.
MAX_MATRIX_WIDTH = 1_024

_PADDING = -1
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = np.iinfo(np.int64).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_PACKED_DTYPE = np.dtype("<u4")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file. A token's rank is also its id."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}


def encode(
    docs: DataFrame,
    codec: Codec,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """The columns in ``keep``, ``n_tokens`` and the ``token_ids`` of each whole ``text``.

    A null or empty text has no tokens. No string is treated as a special token.

    Args:
        packed: give the ids as little-endian unsigned 32-bit integers in one binary value, as
            training shards hold them, and not as an array.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [
            pc.list_value_length(ids).cast(pa.int64()),
            _pack(ids) if packed else ids,
        ]

    adds = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return map_chunks(docs, col("text"), keep, adds, lambda: kernel)


def decode(
    encoded: DataFrame, codec: Codec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The columns in ``keep`` and the bytes ``decoded`` from ``token_ids``, packed or not.

    Null stands for no tokens. An id outside the vocabulary is an error.
    """
    tokens = codec.tokens

    def kernel(ids: pa.Array) -> list[pa.Array]:
        return [
            _decode_ids(_unpack(ids) if pa.types.is_binary(ids.type) else ids, tokens)
        ]

    return map_chunks(encoded, col("token_ids"), keep, "decoded binary", lambda: kernel)


def encode_and_verify(
    docs: DataFrame, codec: Codec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Like :func:`encode`, with ``round_trip``: whether the ids decode to the bytes of the text."""

    def kernel(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        intact = pc.equal(
            _decode_ids(ids, codec.tokens), texts.fill_null("").cast(pa.binary())
        )
        return [pc.list_value_length(ids).cast(pa.int64()), ids, intact]

    adds = "n_tokens bigint, token_ids array<int>, round_trip boolean"
    return map_chunks(docs, col("text"), keep, adds, lambda: kernel)


class Codec:
    """A vocabulary in the form in which tasks use it; a few megabytes for 50,000 tokens."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        by_id = {rank: token for token, rank in ranks.items()}
        self.pattern = pattern
        self.tokens = pa.array(map(by_id.get, range(max(by_id) + 1)), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRankTable(ranks)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text."""
        split = regex.compile(self.pattern).findall
        pieces = [split(text or "") for text in texts.to_pylist()]
        coded = pa.array(
            list(chain.from_iterable(pieces)), pa.string()
        ).dictionary_encode()
        ids = self._encode_pieces(coded.dictionary.cast(pa.binary())).take(
            coded.indices
        )
        first_pieces = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(ids.offsets.take(first_pieces), ids.values)

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """A piece that is a token stands for itself; all others are merged from their bytes."""
        whole = pc.index_in(pieces, self.tokens).fill_null(_PADDING).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        widths = np.where(
            whole == _PADDING, 2 ** np.ceil(np.log2(lengths.clip(2))), 0
        ).astype(int)
        order = np.argsort(widths, kind="stable")
        known = whole[whole != _PADDING]
        parts = [_build_list_array(np.ones(len(known), int), pa.array(known))]
        for width in np.unique(widths[widths > 0]):
            bucket = pieces.filter(widths == width).to_pylist()
            if width <= MAX_MATRIX_WIDTH:
                merged = self._merge_rows(self._matrix(bucket, width))
                filled = merged != _PADDING
                parts.append(
                    _build_list_array(filled.sum(axis=1), pa.array(merged[filled]))
                )
            else:
                ranks = {
                    token: rank for rank, token in enumerate(self.tokens.to_pylist())
                }
                parts.append(
                    pa.array([_merge_long(p, ranks) for p in bucket], parts[0].type)
                )
        return pa.concat_arrays(parts).take(np.argsort(order))

    def _matrix(self, pieces: list[bytes], width: int) -> np.ndarray:
        ids = np.full((len(pieces), width), _PADDING, np.int32)
        filled = np.arange(width) < np.array([len(piece) for piece in pieces])[:, None]
        ids[filled] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        return ids

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Merge until no row has a pair with a rank; ``ranks[r, c]`` is that of columns c, c+1."""
        result = np.full_like(ids, _PADDING)
        origin = np.arange(len(ids))
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_PADDING)
        ranks = self._pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
            len(ids), -1
        )
        while len(ids):
            place = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), place]
            active = merged != _NO_RANK
            result[origin[~active], : ids.shape[1] - 2] = ids[~active, 1:-1]
            ids = ids[active]
            ranks = ranks[active]
            origin = origin[active]
            place = place[active]
            merged = merged[active]
            row = np.arange(len(ids))
            ids = _delete_per_row(ids, place)
            ranks = _delete_per_row(ranks, place)
            ids[row, place] = merged
            ranks[row, place - 1] = self._pairs.find(ids[row, place - 1], merged)
            ranks[row, place] = self._pairs.find(merged, ids[row, place + 1])
        return result


class _PairRankTable:
    """The rank of the token that two ids spell together, in a table with linear probing."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        merges = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (3 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            free = self._keys[slots] == _EMPTY_SLOT
            self._keys[slots[free]] = keys[free]
            won = self._keys[slots] == keys
            self._ranks[slots[won]] = merged[won]
            keys = keys[~won]
            merged = merged[~won]
            slots = (slots[~won] + 1) % len(self._keys)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, or ``_NO_RANK``."""
        keys, slots = self._locate(left, right)
        probing = np.arange(len(keys))
        while len(probing):
            held = self._keys[slots[probing]]
            probing = probing[(held != keys[probing]) & (held != _EMPTY_SLOT)]
            slots[probing] = (slots[probing] + 1) % len(self._keys)
        return self._ranks[slots]

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        slots = keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        return keys, slots.view(np.int64)


def _delete_per_row(matrix: np.ndarray, column: np.ndarray) -> np.ndarray:
    """Remove one cell from each row and close the gap."""
    before = np.arange(matrix.shape[1] - 1) < column[:, None]
    return np.where(before, matrix[:, :-1], matrix[:, 1:])


def _merge_long(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """The same merges in the same order for a piece too wide for a matrix, using a heap."""
    size = len(piece)
    end_of = {start: start + 1 for start in range(size)}
    start_of = {start + 1: start for start in range(size)}
    heap: list[tuple[int, int, int]] = []

    def offer(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and piece[start:end] in ranks:
            heapq.heappush(heap, (ranks[piece[start:end]], start, end))

    for start in range(size - 1):
        offer(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_of.get(start)
        if end_of.get(middle) == end:
            del end_of[middle], start_of[middle]
            end_of[start], start_of[end] = end, start
            offer(start_of.get(start), end)
            offer(start, end_of.get(end))
    return [ranks[piece[start:end]] for start, end in end_of.items()]


def _build_list_array(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _decode_ids(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    return pc.binary_join(_build_list_array(counts, tokens.take(ids.flatten())), b"")


def _pack(ids: pa.ListArray) -> pa.Array:
    flat = ids.values.to_numpy().astype(_PACKED_DTYPE)
    offsets = ids.offsets.to_numpy()
    return pa.array(
        [part.tobytes() for part in np.split(flat, offsets[1:-1])], pa.binary()
    )


def _unpack(packed: pa.Array) -> pa.ListArray:
    packed = packed.fill_null(b"")
    flat = np.frombuffer(b"".join(packed.to_pylist()), _PACKED_DTYPE)
    return _build_list_array(
        pc.binary_length(packed).to_numpy() // _PACKED_DTYPE.itemsize, pa.array(flat)
    )
