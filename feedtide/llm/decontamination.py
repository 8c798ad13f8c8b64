"""Detect benchmark contamination with size-partitioned MinHash containment search, using only SQL functions.

A short benchmark item has near-zero Jaccard similarity with a long document that quotes it, so
fixed-length sketches miss it. Here a sketch holds all of a text's shingle hashes up to a cutoff, so it
grows with the text. Items are partitioned by size in powers of two, and each partition uses the lowest
cutoff at which every item's sketch is larger than the number of missing shingles allowed in a match.
Small items need a high cutoff; partitioning lets large items use a lower one.

A document is a candidate for an item if its sketch is missing at most that many hashes from the item's
sketch. This filter has no false negatives, and candidates are then verified against all shingles.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    when,
    xxhash64,
)

from feedtide.llm.corpus import doc_key, build_lookup_table
from feedtide.session import materialize, materialize_with_metrics

# Case, punctuation and spacing often change when an item is quoted, so match only letters and digits.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Find document-item pairs where the document contains at least ``threshold`` of the item's distinct shingles.

    ``items`` must have ``item_id`` and ``text``. Returns ``doc`` (the `doc_key`), ``doc_id``, ``item_id``,
    ``shared``, ``item_shingles`` and ``containment``. Shingles are compared by their 64-bit hashes.

    Texts with fewer than ``shingle_words`` words, including null and empty texts, have no shingles and
    never match. Null IDs are preserved. Duplicate rows in either table count once, and extra columns
    are ignored. The result is empty if either table is empty.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    item_key = doc_key(
        item_docs := items.select(col("item_id").alias("doc_id"), "text")
    )
    item_shingles = materialize(
        _rank_item_shingles(
            _explode_shingles(item_docs, item_key, shingle_words), threshold
        ),
        "item-shingles",
    )
    item_sketches, max_cutoff = _sketch_items(item_shingles)

    doc_sketches = _explode_shingles(docs, doc_key(docs), shingle_words).filter(
        col("shingle") <= max_cutoff
    )
    candidates = materialize(
        _find_overlaps(doc_sketches, item_sketches).select("doc", "item"),
        "leak-candidates",
    )

    candidate_keys = build_lookup_table(
        candidates.select("doc").distinct(), "leak-suspects"
    )
    candidate_docs = docs.join(
        candidate_keys, doc_key(docs) == candidate_keys["doc"], "left_semi"
    )
    item_index = build_lookup_table(
        item_shingles.select("shingle", "item", "size", "may_lack"), "item-index"
    )
    return (
        _find_overlaps(
            _explode_shingles(candidate_docs, doc_key(candidate_docs), shingle_words),
            item_index,
        )
        .join(candidates, ["doc", "item"], "left_semi")
        .select(
            "doc",
            "doc.doc_id",
            col("item.doc_id").alias("item_id"),
            "shared",
            col("size").alias("item_shingles"),
            (col("shared") / col("size")).alias("containment"),
        )
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, leaving the remaining rows unchanged."""
    contaminated_keys = build_lookup_table(
        find_leaks(docs, items, threshold, shingle_words).select("doc"), "leaked"
    )
    return docs.join(
        contaminated_keys, doc_key(docs) == contaminated_keys["doc"], "left_anti"
    )


def _explode_shingles(docs: DataFrame, key: Column, shingle_words: int) -> DataFrame:
    """Emit one (``doc``, ``shingle``) row per position. Rows are pipelined through codegen, not materialized."""
    last_start = F.size("words") - shingle_words
    word_cols = (col("words")[col("start") + offset] for offset in range(shingle_words))
    return (
        docs.select(
            key.alias("doc"),
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
        )
        .select(
            "*",
            explode(when(last_start >= 0, sequence(lit(0), last_start))).alias("start"),
        )
        .select("doc", xxhash64(*word_cols).alias("shingle"))
    )


def _rank_item_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Rank each item's distinct shingles by hash, adding their count (``size``) and allowed misses (``may_lack``)."""
    item_window = Window.partitionBy("item")
    size = count("*").over(item_window)
    return (
        shingles.toDF("item", "shingle")
        .repartition("item")
        .distinct()
        .select(
            "*",
            row_number().over(item_window.orderBy("shingle")).alias("rank"),
            size.alias("size"),
            (size - ceil(size * lit(threshold).cast("decimal(16,15)")))
            .cast("long")
            .alias("may_lack"),
            floor(log2(size)).alias("partition"),
        )
    )


def _sketch_items(item_shingles: DataFrame) -> tuple[DataFrame, int]:
    """Return the item sketches, with ``size`` set to the sketch size, and the maximum cutoff across partitions."""
    cutoffs, metrics = materialize_with_metrics(
        item_shingles.filter("rank = may_lack + 1")
        .groupBy("partition")
        .agg(F.max("shingle").alias("cutoff")),
        "sketch-cutoffs",
        "nvl(max(cutoff), 0) AS highest",
    )
    # There is only one cutoff per power of two, so the table is small enough to broadcast.
    sketches = (
        item_shingles.join(broadcast(cutoffs), "partition")
        .filter("shingle <= cutoff")
        .select(
            "shingle",
            "item",
            count("*").over(Window.partitionBy("item")).alias("size"),
            "may_lack",
        )
    )
    return build_lookup_table(sketches, "item-sketches"), metrics["highest"]


def _find_overlaps(doc_shingles: DataFrame, item_shingles: DataFrame) -> DataFrame:
    """Count ``shared`` shingles per document-item pair, keeping pairs missing at most ``may_lack`` item shingles."""
    return (
        doc_shingles.join(item_shingles, "shingle")
        .groupBy("doc", "item", "size", "may_lack")
        .agg(count_distinct("shingle").alias("shared"))
        .filter("shared >= size - may_lack")
    )
