"""Pack token ids into training sequences with best-fit decreasing, avoiding unnecessary document splits.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Spark hash-partitions the
documents into pools of bounded size; each task tokenizes and packs one pool at a time.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, octet_length, pmod, xxhash64

from feedtide.llm.batches import to_list_array, rebatch_by_key, rebatch_by_size
from feedtide.llm.corpus import doc_key, text_or_empty
from feedtide.llm.salting import salt_hot_keys
from feedtide.llm.tokenizing import Tokenizer
from feedtide.session import spread_by

SEQUENCE_SCHEMA = (
    "pool long, sequence long, n_tokens int, input_ids array<int>, position_ids array<int>, cu_seqlens array<int>,"
    " segments array<struct<doc_id:long,document:long,offset:long>>"
)


class CapacityTree:
    """Segment tree that indexes open sequences by remaining capacity for best-fit lookup in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence_id: int, remaining: int) -> None:
        """Insert a sequence with its remaining capacity."""
        self._open[remaining].append(sequence_id)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its id and remaining capacity, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        remaining = node - self._leaves
        sequence_id = self._open[remaining].pop()
        self._refresh(remaining)
        return sequence_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._most_room[node] = remaining if self._open[remaining] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    context: int = 2048,
    pool_bytes: int = 4 << 20,
) -> DataFrame:
    """Pack documents into one `SEQUENCE_SCHEMA` row per sequence, keyed by ``pool`` and ``sequence``.

    Each document ends with the tokenizer's end id. Documents longer than ``context`` are split into
    full-length segments and a remainder; no tokens are dropped. ``input_ids`` holds ``n_tokens`` tokens,
    right-padded to exactly ``context`` entries. ``cu_seqlens`` holds the cumulative segment lengths from
    0 to ``n_tokens``, and ``position_ids`` resets to 0 for each segment (and is 0 for padding).
    ``segments`` records each segment's ``doc_id``, ``document`` index within the pool, and token
    ``offset`` within the document.

    Every row is packed, including duplicates, and null text is treated as empty. Null ids are preserved.
    Other columns are ignored, and empty input produces no sequences. Segments of equal length are
    ordered by ``doc_id``, so the result does not depend on how the input is partitioned.
    """
    if context < 1:
        raise ValueError("A sequence must hold at least one token.")
    pooled_docs = _assign_pools(docs, pool_bytes)
    pack_partition = partial(
        _pack_pools, tokenizer=tokenizer, context=context, pool_bytes=pool_bytes
    )
    return (
        spread_by(pooled_docs, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(pack_partition, SEQUENCE_SCHEMA)
    )


def write_packed(
    sequences: DataFrame, path: str, sequences_per_file: int = 65_536
) -> None:
    """Write packed sequences to a new Parquet directory. Each id array column stacks into a dense matrix."""
    sequences.write.option("maxRecordsPerFile", sequences_per_file).parquet(path)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items, longest first, into the tightest-fitting sequence and return each sequence's item indices."""
    sequences: list[list[int]] = []
    tree = CapacityTree(capacity)
    for item_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence_id, remaining = tree.take(lengths[item_idx]) or (
            len(sequences),
            capacity,
        )
        if sequence_id == len(sequences):
            sequences.append([])
        sequences[sequence_id].append(item_idx)
        if remaining > lengths[item_idx]:
            tree.put(sequence_id, remaining - lengths[item_idx])
    return sequences


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Return ``pool``, ``doc_id`` and ``text`` for each row, salting duplicates that would overflow a single pool."""
    keyed_docs = docs.select(
        doc_key(docs).alias("doc"), text_or_empty().alias("text"), lit(0).alias("salt")
    )
    doc_stats = keyed_docs.groupBy("doc").agg(
        F.count("*").alias("repeats"), F.sum(octet_length("text") + 1).alias("bytes")
    )
    is_hot_key = (col("repeats") > 1) & (col("bytes") > pool_bytes)
    total_bytes, has_hot_keys = doc_stats.agg(
        F.sum("bytes"), bool_or(is_hot_key)
    ).first()
    if has_hot_keys:
        keyed_docs = salt_hot_keys(
            keyed_docs, doc_stats.filter(is_hot_key).select("doc")
        )
    num_pools = lit(math.ceil((total_bytes or 1) / pool_bytes))
    pool_id = (pmod(xxhash64("doc"), num_pools) + col("salt")) % num_pools
    return keyed_docs.select(pool_id.alias("pool"), "doc.doc_id", "text")


def _pack_pools(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    context: int,
    pool_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack each pool. Pools that are oversized because of very long texts are packed in chunks."""
    chunks = rebatch_by_key(
        rebatch_by_size(batches, "text", pool_bytes), "pool", max_bytes=4 * pool_bytes
    )
    for pool_id, tables in groupby(chunks, lambda table: table["pool"][0].as_py()):
        doc_offset = sequence_offset = 0
        for table in tables:
            token_ids = tokenizer.encode(
                table["text"].cast(pa.large_binary()).to_pylist()
            )
            packed = _pack_sequences(
                token_ids,
                table["doc_id"].combine_chunks(),
                doc_offset,
                context,
                tokenizer.end_id,
            )
            count = len(packed["n_tokens"])
            yield pa.record_batch(
                {
                    "pool": np.full(count, pool_id),
                    "sequence": sequence_offset + np.arange(count),
                    **packed,
                }
            )
            doc_offset = doc_offset + len(table)
            sequence_offset = sequence_offset + count


def _pack_sequences(
    token_ids: list[np.ndarray],
    doc_ids: pa.Array,
    doc_offset: int,
    context: int,
    pad_id: int,
) -> dict:
    segments = [
        (doc_idx, offset)
        for doc_idx, tokens in enumerate(token_ids)
        for offset in range(0, len(tokens), context)
    ]
    segment_tokens = [
        token_ids[doc_idx][offset : offset + context] for doc_idx, offset in segments
    ]
    sequences = best_fit_decreasing(
        [len(segment) for segment in segment_tokens], context
    )

    input_ids = np.full((len(sequences), context), pad_id, np.int32)
    position_ids = np.zeros_like(input_ids)
    cu_seqlens = []
    for row, sequence in enumerate(sequences):
        cu_seqlens.append([0])
        for segment_idx in sequence:
            start = cu_seqlens[-1][-1]
            length = len(segment_tokens[segment_idx])
            input_ids[row, start : start + length] = segment_tokens[segment_idx]
            position_ids[row, start : start + length] = np.arange(length)
            cu_seqlens[-1].append(start + length)

    doc_indices, offsets = np.array(
        [segments[segment_idx] for sequence in sequences for segment_idx in sequence]
    ).T
    segment_fields = [
        doc_ids.take(doc_indices),
        pa.array(doc_offset + doc_indices),
        pa.array(offsets),
    ]
    padded_lengths = np.full(len(sequences), context)
    return {
        "n_tokens": pa.array([boundaries[-1] for boundaries in cu_seqlens], pa.int32()),
        "input_ids": to_list_array(input_ids.ravel(), padded_lengths),
        "position_ids": to_list_array(position_ids.ravel(), padded_lengths),
        "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
        "segments": to_list_array(
            pa.StructArray.from_arrays(
                segment_fields, ["doc_id", "document", "offset"]
            ),
            np.array(list(map(len, sequences))),
        ),
    }
