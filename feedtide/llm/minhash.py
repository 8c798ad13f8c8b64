"""Executor-side routines for the Jaccard join: shingling, MinHash, Bayesian pruning and exact similarity."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

# Number of MinHash values compared between posterior checks.
_HASHES_PER_ROUND = 40

# Batch size limits for shingles, signature pairs and matrix columns.
_SHINGLES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 1 << 15
_COLUMNS_PER_BATCH = 2048

_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. Texts are lowercased and split on ASCII whitespace.

    A pair becomes a candidate if it matches on any of ``bands`` LSH bands of ``band_values`` MinHash values,
    and is pruned once its posterior probability of reaching the threshold falls below ``tolerance``. With
    the defaults, the false negative rate is under one in a million at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_values: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and the sizes must be positive."
            )
        if (1 - self.threshold**self.band_values) ** self.bands > 10 * self.tolerance:
            raise ValueError(
                "These bands would miss too many pairs at this threshold; use more or shorter ones."
            )

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a text. Short texts are padded to one shingle."""
        words = text.lower().encode().split()
        words += [b""] * (self.shingle_words - len(words))
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.zeros(len(words) - self.shingle_words + 1, np.uint64)
        for offset in range(self.shingle_words):
            shingles = (
                shingles + hashes[offset : offset + len(shingles)]
            ) * _GOLDEN_RATIO_64
            shingles ^= shingles >> np.uint64(32)
        shingles.sort()
        return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, keeping the low 16 bits of each value. Collisions only add candidates."""
        hashes = shingles.astype(np.uint32)
        batch_starts = range(0, len(hashes), _SHINGLES_PER_BATCH)
        batch_minima = [
            (
                hashes[start : start + _SHINGLES_PER_BATCH, None] * self._permutations
            ).min(axis=0)
            for start in batch_starts
        ]
        return np.minimum.reduce(batch_minima).astype("<u2")

    def survivors(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (left, right) row indices for the signature pairs that pass Bayesian pruning.

        Follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012). Hashes are
        compared in rounds, and a signature is skipped once all of its pairs have been pruned.
        """
        left = np.ascontiguousarray(left.T)
        right = np.ascontiguousarray(right.T)
        batch_size = _PAIRS_PER_BATCH // right.shape[1] + 1
        for start in range(0, left.shape[1], batch_size):
            rows = np.arange(start, min(start + batch_size, left.shape[1]))
            columns = np.arange(right.shape[1])
            match_counts = np.zeros((len(rows), len(columns)), np.int16)
            is_candidate = np.ones(match_counts.shape, bool)
            for hash_slice, min_matches in self.looks:
                is_match = (
                    left[hash_slice].take(rows, axis=1)[:, :, None]
                    == right[hash_slice].take(columns, axis=1)[:, None, :]
                )
                match_counts += is_match.view(np.uint8).sum(axis=0, dtype=np.uint8)
                is_candidate &= match_counts >= min_matches
                active_rows, active_columns = is_candidate.any(
                    axis=1
                ), is_candidate.any(axis=0)
                rows = rows[active_rows]
                columns = columns[active_columns]
                match_counts, is_candidate = (
                    matrix[active_rows].compress(active_columns, axis=1)
                    for matrix in (match_counts, is_candidate)
                )
            candidate_rows, candidate_columns = np.nonzero(is_candidate)
            yield rows[candidate_rows], columns[candidate_columns]

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The pruning schedule: each round's signature slice and the minimum cumulative matches to keep a pair."""
        num_hashes = self.bands * self.band_values
        rounds = []
        for start in range(0, num_hashes, _HASHES_PER_ROUND):
            num_compared = min(start + _HASHES_PER_ROUND, num_hashes)
            min_matches = sum(
                posterior < self.tolerance
                for posterior in compute_threshold_posteriors(
                    self.threshold, num_compared
                )
            )
            rounds.append((slice(start, num_compared), min(min_matches, num_compared)))
        return rounds

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Odd multipliers, each of which permutes the 32-bit integers."""
        seeds = range(self.bands * self.band_values)
        return np.array(
            [xxh3_64_intdigest(b"permutation", seed) >> 32 | 1 for seed in seeds],
            np.uint32,
        )


def compute_threshold_posteriors(threshold: float, num_compared: int) -> list[float]:
    """Return the posterior P(similarity >= ``threshold``) for each match count from 0 to ``num_compared``.

    A uniform prior gives a beta posterior, whose upper tail is a binomial sum.
    """
    if threshold == 1:
        return [0.0] * (num_compared + 1)
    trials = num_compared + 1
    log_match = math.log(threshold)
    log_miss = math.log1p(-threshold)
    log_terms = (
        math.log(math.comb(trials, m)) + m * log_match + (trials - m) * log_miss
        for m in range(trials)
    )
    return list(accumulate(map(math.exp, log_terms)))


def exact_jaccard(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute pairwise Jaccard similarity between the ``left`` and ``right`` shingle sets.

    Without ``right``, the ``left`` sets are compared with each other and the diagonal is zero.

    Intersection sizes are products of incidence matrices over the shingles found in multiple sets. Shingles
    are ordered by the first set containing them, so a column batch touches few sets unless many overlap.
    """
    shingle_sets = [*left, *(right or [])]
    right_offset = len(left) if right else 0
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    set_ids = np.repeat(np.arange(len(shingle_sets), dtype=np.int32), sizes)
    _, first_idx, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), True, True, True
    )
    is_shared = counts[shingle_ids] > 1
    _, columns = np.unique(first_idx[shingle_ids[is_shared]], return_inverse=True)
    sort_order = np.argsort(columns, kind="stable")
    set_ids = set_ids[is_shared][sort_order]
    columns = columns[sort_order]

    intersections = np.zeros((len(left), len(shingle_sets) - right_offset), np.int32)
    split_points = np.flatnonzero(np.diff(columns // _COLUMNS_PER_BATCH)) + 1
    for batch_set_ids, batch_columns in zip(
        np.split(set_ids, split_points),
        np.split(columns % _COLUMNS_PER_BATCH, split_points),
    ):
        unique_set_ids, rows = np.unique(batch_set_ids, return_inverse=True)
        incidence = np.zeros(
            (len(unique_set_ids), batch_columns.max(initial=0) + 1), np.float32
        )
        incidence[rows, batch_columns] = 1
        is_left = unique_set_ids < len(left)
        is_right = unique_set_ids >= right_offset
        product = incidence[is_left] @ incidence[is_right].T
        intersections[
            np.ix_(unique_set_ids[is_left], unique_set_ids[is_right] - right_offset)
        ] += product.astype(np.int32)
    if not right:
        np.fill_diagonal(intersections, 0)
    return intersections / (
        sizes[: len(left), None] + sizes[right_offset:] - intersections
    )
