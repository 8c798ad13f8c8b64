"""Queries that run each corpus operator with production settings on a data directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet`` (item_id, text)
and ``embeddings.parquet`` (vec_id, embedding). `queries_sql` provides exact reference queries for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from feedtide.llm.corpus import doc_key, in_fold, text_or_empty
from feedtide.llm.decontamination import find_leaks
from feedtide.llm.language_id import identify_languages, train_language_profiles
from feedtide.llm.mixing import assign_cyclic_weights, plan_mix
from feedtide.llm.near_duplicates import cluster_near_duplicates
from feedtide.llm.neighbours import find_nearest_neighbours
from feedtide.llm.packing import pack_documents
from feedtide.llm.pii import find_pii
from feedtide.llm.repeats import find_shared_passages, remove_duplicate_substrings
from feedtide.llm.scoring import score_documents
from feedtide.llm.sharding import assign_shards, stored_size
from feedtide.llm.tokenizing import Tokenizer
from feedtide.session import ensure_min_partitions
from feedtide.sources.tables import table_path

SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# PII kinds that are detected by format alone, in report order.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def shard_dimensions() -> list[Column | str]:
    """Return the clustering columns that shard readers filter on: source, language and size."""
    return ["source", "lang", stored_size()]


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, along a Hilbert curve over source, language and size."""
    docs = read_corpus_table(spark, data_dir).withColumns(
        {"size": stored_size(), "text_crc32": crc32(text_or_empty())}
    )
    return assign_shards(docs, SHARDS, shard_dimensions()).select(
        col("doc_id").cast("long"),
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, with segment boundaries and position ids."""
    return pack_documents(
        read_corpus_table(spark, data_dir), Tokenizer.from_file(vocabulary)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least 80% of a benchmark item's five-word shingles, one row per pair."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).drop("doc")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size, capped at two epochs per source."""
    docs = read_corpus_table(spark, data_dir)
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    ).select(
        col("doc_id").cast("long"),
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans in `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_pii(read_corpus_table(spark, data_dir)).select(
        col("doc_id").cast("long"),
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii")).alias("spans"),
        array_max("pii.score").alias("top_score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on the corpus, with one seventh held out."""
    return score_documents(
        ensure_min_partitions(read_corpus_table(spark, data_dir)),
        held_out=in_fold(2, 7),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (Jaccard threshold 0.8 on five-word shingles)."""
    return cluster_near_duplicates(
        ensure_min_partitions(read_corpus_table(spark, data_dir))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicated 400-byte substrings, with a digest of the remaining text.

    ``n_shared_words`` counts the words in passages of over 50 words that also occur in another document,
    whether or not those passages reach the 400-byte removal threshold.
    """
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir))
    shared_word_counts = find_shared_passages(docs).select("doc", "n_shared_words")
    deduplicated_docs = remove_duplicate_substrings(docs)
    num_bytes = octet_length(text_or_empty()).cast("long")
    doc_stats = deduplicated_docs.select(
        doc_key(deduplicated_docs).alias("doc"),
        col("doc_id").cast("long"),
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    return (
        doc_stats.join(shared_word_counts, "doc", "left")
        .drop("doc")
        .fillna(0, "n_shared_words")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest cosine neighbours of each vector whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mixture, training on labels from 75% of the corpus."""
    docs = ensure_min_partitions(read_corpus_table(spark, data_dir))
    held_out = in_fold(2, 4)
    return identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    ).select(
        col("doc_id").cast("long"),
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        to_json("language.mixture").alias("mixture"),
    )
