"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8 codes.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile of bounded
size. Within a tile, a product of int8 codes estimates every similarity with a proven error bound. Only
pairs whose upper bound reaches the k-th largest lower bound are rescored in double precision, so no true
neighbour is pruned. A heap then merges the per-tile results for each query.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from feedtide.llm.batches import to_list_array
from feedtide.session import materialize_with_metrics, spread_by

# Maximum matrix entries a task holds in memory, and the allowance for rounding error in the cosine bounds.
_ENTRIES_PER_BATCH = 1 << 21
_ROUNDING_TOLERANCE = 1e-9

_TILE_KEYS = ["dimension", "query_block", "candidate_block"]


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as int8 ``codes`` times ``scale``; ``error`` is the L2 norm of the residual."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_values: int = 1 << 19
) -> DataFrame:
    """Return the top ``k`` candidates for each query by cosine similarity.

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``. Candidates with the query's own id are excluded, ties are broken by the
    smaller id, and a query with fewer than ``k`` candidates gets fewer rows. A block holds about
    ``block_values`` vector components; each side is shuffled once per block of the other.

    Rows are dropped if the id is null, or the vector is null, empty, zero, or contains a null or
    non-finite component. Vectors of different dimensions are not compared. Ids are deduplicated by
    keeping the lexicographically smallest vector. Other columns are ignored, and the result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    left, num_query_blocks = _assign_blocks(queries, "query_block", block_values)
    right, num_candidate_blocks = _assign_blocks(
        candidates, "candidate_block", block_values
    )
    left = left.withColumn(
        "candidate_block", explode(sequence(lit(0), lit(num_candidate_blocks - 1)))
    )
    right = right.withColumn(
        "query_block", explode(sequence(lit(0), lit(num_query_blocks - 1)))
    )
    tile_results = (
        spread_by(left, *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
        .cogroup(spread_by(right, *_TILE_KEYS).groupBy(*_TILE_KEYS))
        .applyInArrow(
            lambda a, b: _search_tile(a, b, k),
            "query_id long, vec_ids array<long>, scores array<double>",
        )
    )
    return (
        tile_results.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k=k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise non-zero vectors to unit length and quantise them to int8."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
    return QuantisedVectors(
        codes, scale, np.linalg.norm(unit_vectors - codes * scale[:, None], axis=1)
    )


def cosine_bounds(
    left: QuantisedVectors, right: QuantisedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on pairwise cosine similarity, using the Cauchy-Schwarz inequality."""
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    dtype = np.float32 if 127 * 127 * left.codes.shape[1] < 1 << 24 else np.float64
    estimate = (left.codes.astype(dtype) @ right.codes.astype(dtype).T) * np.outer(
        left.scale, right.scale
    )
    margin = np.outer(1 + left.error, 1 + right.error) - (1 - _ROUNDING_TOLERANCE)
    return estimate - margin, estimate + margin


def _assign_blocks(
    vectors: DataFrame, name: str, block_values: int
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated vectors with a block id in column ``name``, and the number of blocks."""
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < math.inf).eqNullSafe(True)
    )
    valid_vectors, metrics = materialize_with_metrics(
        vectors.filter(
            col("vec_id").isNotNull()
            & is_finite
            & exists("embedding", lambda value: value != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding")),
        "vectors",
        "nvl(sum(size(embedding)), 1) AS components",
    )
    num_blocks = math.ceil(metrics["components"] / block_values)
    block_id = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    return (
        valid_vectors.withColumns({"dimension": size("embedding"), name: block_id}),
        num_blocks,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return one row per query with its ``k`` nearest candidates in the tile."""
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        left = _to_scaled_matrix(queries)
        right = _to_scaled_matrix(candidates)
        right_quantised = quantise(right)
        batch_size = _ENTRIES_PER_BATCH // len(right) + 1
        for start in range(0, len(left), batch_size):
            lower, upper = cosine_bounds(
                quantise(left[start : start + batch_size]), right_quantised
            )
            non_self_mask = query_ids[start : start + batch_size, None] != candidate_ids
            kth = max(len(right) - k, 0)
            threshold = np.partition(
                np.where(non_self_mask, lower, -np.inf), kth, axis=1
            )[:, kth]
            rows, columns = np.nonzero(non_self_mask & (upper >= threshold[:, None]))
            rows += start
            results.append(
                _top_k_per_row(
                    rows,
                    candidate_ids[columns],
                    _compute_pair_cosines(left, rows, right, columns),
                    k,
                )
            )
    rows, ids, scores = map(np.concatenate, zip(*results))
    counts = np.bincount(rows, minlength=len(queries))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_ids": to_list_array(ids, counts),
            "scores": to_list_array(scores, counts),
        }
    )


def _to_scaled_matrix(vectors: pa.Table) -> np.ndarray:
    """Convert to a float64 matrix. Scaling each row by a power of two preserves cosines and prevents overflow."""
    values = (
        vectors["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_pair_cosines(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute each pair's cosine without a matrix product, so equal vectors get bit-identical scores in any tile."""
    scores = np.empty(len(rows))
    batch_size = _ENTRIES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        a = left[rows[start : start + batch_size]]
        b = right[columns[start : start + batch_size]]
        scores[start : start + batch_size] = (a * b).sum(axis=1) / (
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
        )
    return scores


def _top_k_per_row(
    rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` highest-scoring pairs for each row. The input must be sorted by row."""
    top_indices = np.lexsort((ids, -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return rows[top_indices], ids[top_indices], scores[top_indices]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's per-tile results by streaming them through a heap of size ``k``."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    tile_results = chain.from_iterable(batch.to_pylist() for batch in batches)
    merged = []
    for query_id, rows in groupby(tile_results, itemgetter("query_id")):
        entries = (
            (-score, vec_id)
            for row in rows
            for score, vec_id in zip(row["scores"], row["vec_ids"])
        )
        for rank, (neg_score, vec_id) in enumerate(heapq.nsmallest(k, entries), 1):
            merged.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -neg_score,
                }
            )
        if len(merged) >= 10_000:
            yield pa.RecordBatch.from_pylist(merged, schema)
            merged = []
    yield pa.RecordBatch.from_pylist(merged, schema)
