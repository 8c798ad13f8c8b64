"""Run-length Burrows-Wheeler transform (BWT) index and matching statistics for one task's block of byte strings.

The BWT of repetitive text has few runs, and the index stores a few integers per run and nothing
per byte. See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018).
"""

from collections.abc import Iterator, Sequence

import numpy as np


class RunLengthBwtIndex:
    """Run-length encoded BWT of a collection of strings, sampled at both ends of each run.

    A *row* is a suffix's rank in sorted order. Each string has a unique terminator, so matches never
    cross string boundaries, and the empty suffix of string ``n`` is at row ``n``.
    """

    def __init__(self, strings: Sequence[bytes]):
        self._lengths = np.array([len(string) for string in strings], np.int64)
        text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
            np.uint32
        ) + np.uint32(len(strings))
        text[np.cumsum(self._lengths + 1) - 1] = np.arange(len(strings))
        suffix_array, levels = _build_suffix_array(text)
        bwt = text[suffix_array - 1]

        first_rows = np.flatnonzero(np.concatenate([[True], bwt[1:] != bwt[:-1]]))
        last_rows = np.append(first_rows[1:], len(text)) - 1
        # A run's rows stay adjacent under LF mapping (moving one byte left). Only its two ends get new
        # neighbours, so sample the suffix array there for the longest common prefix (LCP) with each.
        samples = (suffix_array[first_rows] - 1) % len(text)
        lf_rows = levels[-1][1][samples].astype(np.int64)
        lcp = np.zeros(len(text) + 1, np.int32)
        has_previous = lf_rows > 0
        lcp[lf_rows[has_previous]] = _common_prefix_lengths(
            samples[has_previous], suffix_array[lf_rows[has_previous] - 1], levels
        )
        lf_offsets = lf_rows - first_rows
        first_lcp = lcp[lf_rows]
        last_lcp = lcp[last_rows + lf_offsets + 1]
        self._runs = np.stack(
            [first_rows, last_rows, lf_offsets, first_lcp, last_lcp],
            axis=1,
            dtype=np.int32,
        )

    @property
    def runs(self) -> int:
        """The number of BWT runs. The index size is proportional to this."""
        return len(self._runs)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute matching statistics by scanning all strings backwards together, one byte per step.

        Each step yields the indices of the strings still being scanned, the current offset in each, and
        the length of the longest substring starting there that also occurs elsewhere in the block.
        """
        string_ids = np.argsort(-self._lengths, kind="stable")
        lengths = self._lengths[string_ids]
        rows = string_ids
        lcp_prev = np.zeros(len(string_ids), np.int32)
        lcp_next = np.zeros(len(string_ids), np.int32)
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        # A temporary row-to-run lookup table avoids searching for each row's run during the scan.
        row_to_run = np.repeat(
            np.arange(self.runs, dtype=np.int32),
            self._runs[:, 1] - self._runs[:, 0] + 1,
        )
        for step, num_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:num_active]
            first_row, last_row, lf_offset, first_lcp, last_lcp = self._runs.take(
                row_to_run.take(rows), axis=0
            ).T
            lcp_prev = np.where(rows == first_row, first_lcp, lcp_prev[:num_active] + 1)
            lcp_next = np.where(rows == last_row, last_lcp, lcp_next[:num_active] + 1)
            rows = rows + lf_offset
            yield string_ids[:num_active], lengths[:num_active] - step, np.maximum(
                lcp_prev, lcp_next
            )

    def long_matches(
        self, min_length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string indices, starts and ends of ranges covering all matches of at least ``min_length``."""
        is_match_start = np.zeros(
            (len(self._lengths), self._lengths.max(initial=0) + 2), bool
        )
        for string_ids, offsets, match_lengths in self.matching_statistics():
            is_long_match = match_lengths >= min_length
            is_match_start[string_ids[is_long_match], offsets[is_long_match] + 1] = True
        string_ids, boundaries = np.nonzero(
            is_match_start[:, 1:] != is_match_start[:, :-1]
        )
        return string_ids[::2], boundaries[::2], boundaries[1::2] - 1 + min_length


def _build_suffix_array(
    text: np.ndarray,
) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Build the suffix array by prefix doubling, also returning each pass's prefix length and suffix ranks.

    Each pass packs the position and as many ranks as fit into a uint64, since plain integers sort fastest.
    """
    position_bits = len(text).bit_length()
    positions = np.arange(len(text), dtype=np.uint64)
    levels = [(1, text)]
    while True:
        prefix_length, ranks = levels[-1]
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks.astype(np.uint64)
        for offset in range(
            prefix_length, prefix_length * max(ranks_per_key, 2), prefix_length
        ):
            keys <<= np.uint64(rank_bits)
            keys[:-offset] |= ranks[offset:]
        if ranks_per_key >= 2:
            keys = np.sort(keys << np.uint64(position_bits) | positions)
            order = (keys & np.uint64((1 << position_bits) - 1)).view(np.int64)
            keys >>= np.uint64(position_bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        ranks = np.zeros(len(text), np.uint32)
        ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)
        levels.append((prefix_length * max(ranks_per_key, 2), ranks))
        if ranks[order[-1]] == len(text) - 1:
            return order, levels


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, levels: list[tuple[int, np.ndarray]]
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, comparing ranks from longest prefix to shortest."""
    left_pos, right = left.copy(), right.copy()
    for prefix_length, ranks in reversed(levels[:-1]):
        matching = np.flatnonzero(ranks[left_pos] == ranks[right])
        while len(matching):
            left_pos[matching] += prefix_length
            right[matching] += prefix_length
            matching = matching[ranks[left_pos[matching]] == ranks[right[matching]]]
    return left_pos - left
