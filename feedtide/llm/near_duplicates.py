"""A Jaccard self-join on word shingles, with Bayesian pruning between MinHash banding and exact verification.

No stage emits individual pairs. Near duplicates are compared with matrix operations, thousands at a time:

1. Texts with identical shingle sets are deduplicated into one *node*.
2. Nodes that match on an LSH band share a bucket, where only their signatures are compared.
3. Each node is assigned to one *block*, a size-bounded subset of its largest bucket. After pruning,
   each node records the blocks of its remaining candidates.
4. The candidate texts for a pair of blocks are verified together. Each such *tile* returns edge counts
   and a spanning forest, whose connected components are the clusters.

Buckets too large for one task are split into parts, and each pair of parts is processed separately.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from feedtide.llm.batches import to_list_array, rebatch_by_key, rebatch_by_size
from feedtide.llm.corpus import doc_key, build_lookup_table
from feedtide.llm.minhash import SimilarityConfig, exact_jaccard
from feedtide.operators.graphs import connected_components
from feedtide.session import materialize, spread_by

# A block holds about `block_texts` texts of up to this many shingles, or fewer if they are longer.
_SHINGLES_PER_TEXT = 512
# Signatures are small, so each bucket part holds this many blocks' worth of nodes.
_BLOCKS_PER_PART = 4

_REQUEST_SCHEMA = pa.schema(
    {"node": pa.int64(), "block": pa.int64(), "meets": pa.list_(pa.int64())}
)
_FOREST_SCHEMA = pa.schema(
    {"node": pa.int64(), "root": pa.int64(), "links": pa.int64()}
)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 2048,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` per input row.

    Two rows are linked if their full texts are exact duplicates, or near duplicates under ``similarity``.
    ``n_links`` is the number of other rows a row is linked to. Each cluster is a connected component,
    identified by its minimum ``doc_id``. ``block_texts`` bounds task memory without affecting results.

    Null texts are never linked. Texts shorter than one shingle, including blank ones, are linked if
    their words match. Repeated rows count as exact duplicates. A cluster whose IDs are all null has
    a null ID. Other columns are ignored, and empty input gives empty output.
    """
    doc_digests, members = _build_clusters(docs, similarity, block_texts)
    return doc_digests.join(members, "digest", "left").select(
        "doc.doc_id",
        coalesce("keeper.doc_id", "doc.doc_id").alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_texts: int = 2048,
) -> DataFrame:
    """Keep one unmodified row per `cluster_near_duplicates` cluster: the one with the minimum ``doc_id``."""
    doc_digests, members = _build_clusters(docs, similarity, block_texts)
    # Remove all cluster members except canonical docs that occur once, then restore one row per repeated canonical doc.
    duplicate_keys = build_lookup_table(
        doc_digests.join(members, "digest")
        .groupBy("doc", (col("doc") == col("keeper")).alias("keep"))
        .count()
        .where("count > 1 OR NOT keep"),
        "duplicates",
    )
    join_condition = doc_key(docs) == duplicate_keys["doc"]
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    if duplicate_keys.where("keep").isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(
            duplicate_keys, join_condition & duplicate_keys["keep"], "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _build_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` and ``digest``, and a cluster lookup for digests with exact or near duplicates.

    The lookup holds ``keeper`` (the canonical document), ``class_size`` and ``n_links``.
    """
    texts = docs.select(doc_key(docs).alias("doc"), col("text").cast("string"))
    sketch_schema = f"doc {texts.schema['doc'].dataType.simpleString()}, digest binary, size long, signature binary"
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity), sketch_schema
        ),
        "signatures",
    )
    nodes = materialize(
        sketches.where("digest IS NOT NULL")
        .groupBy("digest", "size", "signature")
        .agg(_canonical_doc().alias("doc"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        "distinct-texts",
    )
    candidates = _prune_candidates(
        _assign_lsh_buckets(nodes, similarity, block_texts), similarity
    )
    forest = materialize(
        _verify_candidates(texts, nodes, candidates, similarity), "link-forest"
    )

    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(forest.select("node", "root")).join(
        link_counts, "node"
    )
    duplicate_nodes = materialize(
        nodes.join(components, "node", "left")
        .where("copies > 1 OR links > 0")
        .selectExpr(
            "digest",
            "doc",
            "copies",
            "nvl(component, node) AS component",
            "copies - 1 + nvl(links, 0) AS n_links",
        ),
        "linked-texts",
    )
    clusters = duplicate_nodes.groupBy("component").agg(
        _canonical_doc().alias("keeper"), F.sum("copies").alias("class_size")
    )
    members = duplicate_nodes.join(build_lookup_table(clusters, "classes"), "component")
    return sketches.select("doc", "digest"), build_lookup_table(
        members.drop("doc", "copies", "component"), "members"
    )


def _canonical_doc() -> Column:
    return F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]


def _assign_lsh_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_texts: int
) -> DataFrame:
    """Return the nodes of each non-singleton bucket with their ``block``, ``part`` and the part count (``parts``)."""
    band_bytes = 2 * similarity.band_values
    band_hashes = [
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(similarity.bands)
    ]
    node_hash = xxhash64("digest")
    bucket_entries = nodes.select(
        "node",
        "size",
        node_hash.alias("tag"),
        explode(array(*band_hashes)).alias("bucket"),
    )
    # Near duplicates match on many bands, so deduplicate buckets with identical members.
    buckets = build_lookup_table(
        bucket_entries.groupBy("bucket")
        .agg(
            count("*").alias("members"),
            F.sum(greatest("size", lit(_SHINGLES_PER_TEXT))).alias("weight"),
            bit_xor("tag").alias("membership"),
        )
        .where("members > 1")
        .groupBy("members", "weight", "membership")
        .agg(F.min("bucket").alias("bucket")),
        "buckets",
    )
    node_buckets = (
        bucket_entries.join(buckets, "bucket")
        .groupBy("node")
        .agg(collect_list(struct("members", "bucket", "weight")).alias("buckets"))
    )
    largest_bucket = array_max("buckets")
    block_id = xxhash64(
        largest_bucket["bucket"],
        pmod(
            node_hash,
            ceil(largest_bucket["weight"] / (block_texts * _SHINGLES_PER_TEXT)),
        ),
    )
    num_parts = ceil(col("members") / (block_texts * _BLOCKS_PER_PART))
    return (
        nodes.join(node_buckets, "node")
        .select(
            "node", "digest", "signature", block_id.alias("block"), inline("buckets")
        )
        .select(
            "node",
            "signature",
            "block",
            "bucket",
            num_parts.alias("parts"),
            pmod(node_hash, num_parts).alias("part"),
        )
    )


def _prune_candidates(
    bucket_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``node`` with candidates left after pruning, its ``block`` and its candidates' blocks (``partners``)."""
    tiles = bucket_members.select(
        "*", explode(sequence(lit(0), col("parts") - 1)).alias("other")
    ).select(
        xxhash64("bucket", least("part", "other"), greatest("part", "other")).alias(
            "tile"
        ),
        _tile_side(col("part"), col("other")),
        "node",
        "block",
        "signature",
    )
    candidates = _map_tiles(
        tiles, partial(_prune_tile, similarity=similarity), _REQUEST_SCHEMA
    )
    return candidates.groupBy("node", "block").agg(
        array_distinct(flatten(collect_set("meets"))).alias("partners")
    )


def _verify_candidates(
    texts: DataFrame,
    nodes: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify with exact Jaccard; return each linked ``node``'s matching row count (``links``) and ``root`` per tile."""
    candidate_lookup = build_lookup_table(
        candidates.join(nodes.select("node", "doc", "copies"), "node"),
        "verification",
        "64 + 8 * size(partners)",
    )
    tiles = (
        texts.join(candidate_lookup, "doc")
        .dropDuplicates(["doc"])
        .select("*", explode("partners").alias("other"))
        .select(
            xxhash64(least("block", "other"), greatest("block", "other")).alias("tile"),
            _tile_side(col("block"), col("other")),
            "node",
            "copies",
            "text",
        )
    )
    return _map_tiles(
        tiles, partial(_verify_tile, similarity=similarity), _FOREST_SCHEMA
    )


def _tile_side(group_id: Column, other_group_id: Column) -> Column:
    """Return -1 for a tile's left side, 1 for its right side, or 0 for a self-join tile."""
    return (
        (group_id > other_group_id).cast("int")
        - (group_id < other_group_id).cast("int")
    ).alias("side")


def _map_tiles(
    tiles: DataFrame, tile_func: Callable[..., tuple], schema: pa.Schema
) -> DataFrame:
    """Call ``tile_func`` with each tile's table and left and right row indices; it must return the ``schema`` columns."""

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_key(batches, "tile"):
            side = tile["side"].to_numpy()
            left = np.flatnonzero(side <= 0)
            right = np.flatnonzero(side >= 0)
            if len(left) and len(right):
                yield pa.record_batch(list(tile_func(tile, left, right)), schema=schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.concat_batches, batched(process_tiles(batches), 256))

    return (
        spread_by(tiles, "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(process_partition, from_arrow_schema(schema))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def compute_sketch(text: str | None) -> tuple:
        if text is None:
            return None, None, None
        shingles = similarity.shingles(text)
        return (
            xxh3_128_digest(shingles),
            len(shingles),
            similarity.signature(shingles).tobytes(),
        )

    for batch in rebatch_by_size(batches, "text", 4 << 20):
        columns = zip(*map(compute_sketch, batch["text"].to_pylist()))
        sketches = map(pa.array, columns, (pa.binary(), pa.int64(), pa.binary()))
        yield pa.record_batch(
            [batch["doc"], *sketches], ["doc", "digest", "size", "signature"]
        )


def _prune_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> tuple:
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    blocks, block_idx = np.unique(tile["block"].to_numpy(), return_inverse=True)
    candidate_mask = np.zeros((len(tile), len(blocks)), bool)
    for rows, columns in similarity.survivors(signatures[left], signatures[right]):
        a, b = left[rows], right[columns]
        a, b = a[a != b], b[a != b]
        candidate_mask[a, block_idx[b]] = candidate_mask[b, block_idx[a]] = True
    has_candidates = candidate_mask.any(axis=1)
    candidate_blocks = to_list_array(
        blocks[np.nonzero(candidate_mask)[1]],
        candidate_mask[has_candidates].sum(axis=1),
    )
    return (
        tile["node"].to_numpy()[has_candidates],
        blocks[block_idx[has_candidates]],
        candidate_blocks,
    )


def _verify_tile(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
) -> tuple:
    shingle_sets = [similarity.shingles(text) for text in tile["text"].to_pylist()]
    jaccard = exact_jaccard(
        [shingle_sets[i] for i in left],
        [shingle_sets[i] for i in right] if len(left) < len(tile) else None,
    )
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = jaccard >= similarity.threshold
    adjacency |= adjacency.T
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    linked_idx = np.flatnonzero(adjacency.any(axis=1))
    return (
        nodes[linked_idx],
        nodes[_find_component_roots(adjacency)[linked_idx]],
        [copy_counts[adjacency[i]].sum() for i in linked_idx],
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start_node in range(len(adjacency)):
        frontier = [start_node] if roots[start_node] < 0 else []
        while len(frontier):
            roots[frontier] = start_node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
