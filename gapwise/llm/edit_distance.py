"""Find candidate lines that are within a given edit distance of an earlier line."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Limits the number of pairs or characters compared in one batch.
_CELLS_PER_BATCH = 2**18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BIGRAM_CHANGES_PER_EDIT = 4
_PROFILE_BITS = 8
PROFILE_CELLS = 1 << _PROFILE_BITS
_NARROW_BAND = 256
# Resolved pairs are dropped after each batch of columns. A batch's count must fit in one byte.
_FEWEST_COLUMNS, _MOST_COLUMNS = 24, 255
_SENTINEL_CODE_POINT = 2**32 - 1


class PackedLines:
    """Lines packed into a single array of code points and addressed by line index."""

    def __init__(self, lines: Sequence[str]) -> None:
        joined = "\n" + "\n".join(lines) + "\n"
        self._points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        self._lengths = np.array([len(line) for line in lines])
        self._starts = np.cumsum(self._lengths + 1) - self._lengths
        self._padded: np.ndarray | None = None

    def with_earlier_neighbour(
        self, groups: np.ndarray, queries: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return the ``queries`` that have an earlier, non-identical line within ``max_edits``.

        Only lines in the same group are compared, and groups must be contiguous. Each query scans
        growing batches of candidates and stops at the first batch with a match, so near-duplicates
        take linear time. Pairs whose sketches differ too much are pruned before verification.
        """
        sketches = self._sketches()
        found = np.zeros(len(groups), bool)
        is_group_start = np.append(True, groups[1:] != groups[:-1])
        group_start = np.maximum.accumulate(
            np.where(is_group_start, np.arange(len(groups)), 0)
        )
        offset = 0
        while (
            active := (group_start[queries] + offset < queries) & ~found[queries]
        ).any():
            queries = queries[active]
            batch_size = max(1, min(offset, _CELLS_PER_BATCH // len(queries)))
            candidates = group_start[queries, None] + offset + np.arange(batch_size)
            row, column = np.nonzero(candidates < queries[:, None])
            left = queries[row]
            right = candidates[row, column]
            hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right])
            may_match = hamming_distances <= _MAX_BIGRAM_CHANGES_PER_EDIT * max_edits
            distances = self.distances(left[may_match], right[may_match], max_edits)
            found[left[may_match][(distances > 0) & (distances <= max_edits)]] = True
            offset += batch_size
        return np.flatnonzero(found)

    def distances(
        self, left: np.ndarray, right: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Return the Levenshtein distance of each pair, capped at ``max_edits + 1``.

        For each pair, one machine word holds the deltas between the cells of a column within a
        band of ``2 * max_edits + 1`` diagonals. ``vp``/``vn`` and ``hp``/``hn`` mark the positive
        and negative vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas. See
        Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003).
        """
        long_starts, short_starts, n_cols, length_diff = self._differing_parts(
            left, right
        )
        bits = np.arange(2 * max_edits + 1)
        band_mask = (1 << len(bits)) - 1
        distance = np.minimum(length_diff, max_edits + 1)
        pairs = np.flatnonzero((n_cols > 0) & (length_diff <= max_edits))
        vp = np.full(len(pairs), band_mask >> max_edits << max_edits)
        vn = np.zeros_like(pairs)
        column = 0
        while len(pairs):
            rows = column - max_edits + bits
            row_chars = self._points.take(long_starts[pairs, None] + rows, mode="clip")
            match = (row_chars == self._points[short_starts[pairs, None] + column]) @ (
                (rows >= 0) << bits
            )
            d0 = (((match & vp) + vp ^ vp) | match | vn) & band_mask
            distance[pairs] += ~d0 >> max_edits + length_diff[pairs] & 1
            hp, hn = vn | ~(d0 | vp), d0 & vp
            vn = d0 >> 1 & hp
            vp = (hn | ~(d0 >> 1 | hp)) & band_mask
            column += 1
            active = (column < n_cols[pairs]) & (distance[pairs] <= max_edits)
            pairs = pairs[active]
            vp = vp[active]
            vn = vn[active]
        return distance

    def are_within(
        self, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair is within its own ``max_edits``, which has no upper limit."""
        _, _, n_cols, length_diff = parts = self._differing_parts(left, right)
        is_within, bound = n_cols + length_diff <= max_edits, np.zeros_like(max_edits)
        pending = np.flatnonzero(~is_within & (length_diff <= max_edits))
        while len(pending):
            # Try a narrow band first: it is cheaper and resolves pairs well below their threshold.
            bound = np.minimum(
                np.maximum(8 * bound, length_diff + _NARROW_BAND), max_edits
            )
            batch_size = max(
                1, _CELLS_PER_BATCH // (bound[pending].max() + _FEWEST_COLUMNS)
            )
            for pairs in np.split(pending, range(batch_size, len(pending), batch_size)):
                is_within[pairs] = self._within_bands(
                    *(part[pairs] for part in (*parts, bound))
                )
            pending = pending[~is_within[pending] & (bound < max_edits)[pending]]
        return is_within

    def piece_hashes(self, width: int) -> np.ndarray:
        """Hash the character n-gram of length ``width`` starting at each position."""
        hashes, hashed_width = self._points, 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            factor = np.uint32(pow(int(_HASH_MULTIPLIER), hashed_width, 2**32))
            hashes = hashes[:-step] * factor + hashes[step:]
            hashed_width = hashed_width + step
        return hashes * _HASH_MULTIPLIER

    def profiles(self) -> np.ndarray:
        """Return each line's histogram of hashed character bigrams, with counts modulo 256."""
        line_offsets = np.repeat(
            np.arange(len(self._lengths)) << _PROFILE_BITS, self._lengths + 1
        )
        bins = line_offsets + (self.piece_hashes(2) >> 32 - _PROFILE_BITS)
        counts = np.bincount(bins, minlength=len(self._lengths) << _PROFILE_BITS)
        return counts.astype(np.uint8).reshape(len(self._lengths), -1)

    def _differing_parts(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Trim the common prefix and suffix of each pair.

        Returns:
            The start offsets of the longer and shorter remainders, the shorter remainder's length,
            and the length difference.
        """
        swap = self._lengths[left] < self._lengths[right]
        longer = np.where(swap, right, left)
        shorter = np.where(swap, left, right)
        long_starts = self._starts[longer]
        short_starts = self._starts[shorter]
        n_cols = self._lengths[shorter]
        length_diff = self._lengths[longer] - n_cols
        prefix_len = self._agreement(long_starts, short_starts, n_cols, 1)
        long_starts = long_starts + prefix_len
        short_starts = short_starts + prefix_len
        n_cols = n_cols - prefix_len
        n_cols -= self._agreement(
            long_starts + length_diff + n_cols - 1,
            short_starts + n_cols - 1,
            n_cols,
            -1,
        )
        return long_starts, short_starts, n_cols, length_diff

    def _within_bands(
        self,
        long_starts: np.ndarray,
        short_starts: np.ndarray,
        n_cols: np.ndarray,
        length_diff: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        """Check ``max_edits`` with the :meth:`distances` algorithm, packing all bands into one int.

        The top bit of each band stays clear to prevent carries into the next band.
        """
        band_bytes = int(max_edits.max()) // 8 + 2
        band_margin = (max_edits - length_diff) // 2
        bits = np.arange(8 * band_bytes)
        target_bit = band_margin + length_diff
        in_band = np.broadcast_to(bits < bits[-1], (len(max_edits), len(bits)))
        flags = (
            in_band,
            bits == target_bit[:, None],
            in_band & (bits >= band_margin[:, None]),
            in_band & False,
        )
        state = np.packbits(np.array(flags), axis=2, bitorder="little")
        distance = length_diff.copy()
        pairs = np.arange(len(max_edits))
        offset = 0
        while len(pairs):
            batch_cols = min(
                max(_CELLS_PER_BATCH // (len(pairs) * len(bits)), _FEWEST_COLUMNS),
                _MOST_COLUMNS,
            )
            first_row = offset - band_margin[pairs]
            n_rows = batch_cols + len(bits) - 1
            row_chars = self._runs(long_starts[pairs] + first_row, n_rows)
            row_chars[np.arange(n_rows) < -first_row[:, None]] = _SENTINEL_CODE_POINT
            col_chars = self._runs(short_starts[pairs] + offset, batch_cols)[:, :, None]
            is_match = sliding_window_view(row_chars, len(bits), axis=1) == col_chars
            matches = np.packbits(is_match, bitorder="little").reshape(
                len(pairs), batch_cols, band_bytes
            )
            matches[offset + np.arange(batch_cols) >= n_cols[pairs, None]] = 0xFF
            counters = _advance_bands(state, matches.swapaxes(0, 1)).ravel()
            byte_index = np.arange(len(pairs)) * band_bytes + target_bit[pairs] // 8
            shifted_counts = counters[byte_index] + 256 * counters[
                byte_index + 1
            ].astype(np.int64)
            distance[pairs] += batch_cols - (shifted_counts >> target_bit[pairs] % 8)
            offset += batch_cols
            active = (offset < n_cols[pairs]) & (distance[pairs] <= max_edits[pairs])
            pairs, state = pairs[active], state[:, active]
        return distance <= max_edits

    def _agreement(
        self,
        left_pos: np.ndarray,
        right_pos: np.ndarray,
        max_len: np.ndarray,
        direction: int,
    ) -> np.ndarray:
        """Count consecutive matching characters from each pair of positions, up to ``max_len``."""
        match_len = np.zeros_like(max_len)
        pairs = np.flatnonzero(max_len)
        offset = 0
        while len(pairs):
            width = max(
                1,
                min(
                    3 * offset + 4,
                    _CELLS_PER_BATCH // len(pairs),
                    max_len[pairs].max() - offset,
                ),
            )
            step = offset if direction > 0 else 1 - offset - width
            mismatches = self._runs(left_pos[pairs] + step, width) != self._runs(
                right_pos[pairs] + step, width
            )
            has_mismatch = mismatches.any(axis=1)
            match_len[pairs] += width
            match_len[pairs[has_mismatch]] = offset + mismatches[
                has_mismatch, ::direction
            ].argmax(axis=1)
            offset += width
            pairs = pairs[~has_mismatch & (offset < max_len[pairs])]
        return np.minimum(match_len, max_len)

    def _runs(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a window of ``width`` code points at each start; it may extend beyond the line."""
        if self._padded is None:
            self._padded = np.pad(self._points, self._lengths.max() + 2 * _MOST_COLUMNS)
        pad_width = (len(self._padded) - len(self._points)) // 2
        return sliding_window_view(self._padded, width)[starts + pad_width]

    def _sketches(self) -> np.ndarray:
        """Return a 64-bit sketch per line, in which each character bigram toggles one bit."""
        bits = (
            self._points[:-1] * _HASH_MULTIPLIER ^ self._points[1:]
        ) * _HASH_MULTIPLIER >> np.uint32(26)
        return np.bitwise_xor.reduceat(np.uint64(1) << bits, self._starts - 1)


def profile_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the bigram distance, given two :meth:`PackedLines.profiles`."""
    return np.minimum(left - right, right - left).sum(axis=1, dtype=np.int32)


def passes_bigram_filter(
    left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return False where two :meth:`PackedLines.profiles` differ more than ``max_edits`` allows."""
    return profile_distance(left, right) <= _MAX_BIGRAM_CHANGES_PER_EDIT * max_edits


def _advance_bands(state: np.ndarray, matches: np.ndarray) -> np.ndarray:
    """Advance the bands through the match columns, counting zero-cost steps on target diagonals.

    Args:
        state: packed band masks, target diagonal masks, and positive and negative vertical
            deltas; updated in place.
    """

    def to_byte_array(bands: int) -> np.ndarray:
        flat = np.frombuffer(bands.to_bytes(state[0].size, "little"), np.uint8)
        return flat.reshape(state[0].shape)

    band_mask, target_mask, vp, vn = (
        int.from_bytes(part.tobytes(), "little") for part in state
    )
    counters = 0
    for column in np.ascontiguousarray(matches):
        match = int.from_bytes(column.tobytes(), "little")
        d0 = (((match & vp) + vp ^ vp) | match | vn) & band_mask
        counters += d0 & target_mask
        hp, hn = vn | band_mask ^ (d0 | vp), d0 & vp
        d0_shifted = d0 >> 1 & band_mask
        vn = d0_shifted & hp
        vp = hn | band_mask ^ (d0_shifted | hp)
    state[2], state[3] = to_byte_array(vp), to_byte_array(vn)
    return to_byte_array(counters)
