"""From raw documents to training shards: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the output of the previous stage, and the input data directory.
Every stage except the last preserves the document schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.llm.decontamination import drop_leaks
from feedtide.llm.language_id import filter_by_language_score, train_language_profiles
from feedtide.llm.mixing import assign_cyclic_weights, sample_mix
from feedtide.llm.near_duplicates import drop_near_duplicates
from feedtide.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus_table,
    shard_dimensions,
)
from feedtide.llm.sharding import assign_shards, write_shards
from feedtide.session import (
    build_session,
    materialize,
    remove_scratch,
    ensure_min_partitions,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or in which no corpus language has a majority."""
    docs = ensure_min_partitions(docs)
    return filter_by_language_score(docs, train_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    return sample_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's ``curve`` index, ``shard`` and ``slot``."""
    return assign_shards(docs, SHARDS, shard_dimensions())


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one directory of Parquet files per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder holding documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    write_shards(run(spark, args.data), args.output)
    remove_scratch(spark)


if __name__ == "__main__":
    main()
