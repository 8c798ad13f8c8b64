"""Tests for Hilbert-curve sharding."""

import itertools
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, shiftright

from feedtide.llm.queries import hilbert_shards, read_corpus_table
from feedtide.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_no_python_udfs_or_cross_joins,
    documents,
    with_conflicting_columns,
)
from tests.support import data_dir, sort_records, rows


def sizes_by_shard(assignments):
    """Group sizes by shard from (shard, slot, size) tuples, asserting each shard's slots are consecutive from 0."""
    shards = defaultdict(list)
    for shard, slot, size in sorted(assignments):
        assert slot == len(shards[shard])
        shards[shard].append(size)
    return shards


@pytest.mark.parametrize(("axes", "bits"), [(1, 3), (2, 1), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [shiftright("id", axis * bits) % (1 << bits) for axis in range(axes)]
    points = rows(
        spark.range(1 << axes * bits).select(
            hilbert_index(coordinates, bits), *coordinates
        )
    )
    assert [point[0] for point in points] == list(range(1 << axes * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1:], curr[1:])) == 1
        for prev, curr in itertools.pairwise(points)
    )


def test_corpus_is_split_into_forty_size_balanced_shards(spark, capsys):
    result = hilbert_shards(spark, data_dir("sf0.01"))
    assert_no_python_udfs_or_cross_joins(result, capsys)
    assignments = rows(result, "doc_id", "text_crc32", "shard", "slot", "size")
    texts = [
        (n, text.encode())
        for n, text in rows(
            read_corpus_table(spark, data_dir("sf0.01")), "doc_id", "text"
        )
    ]
    assert [(*row[:2], row[4]) for row in assignments] == [
        (n, zlib.crc32(text), len(text) + 16) for n, text in texts
    ]
    shards = sizes_by_shard(row[2:] for row in assignments)
    sizes = [row[4] for row in assignments]
    assert sorted(shards) == list(range(40))
    assert all(
        abs(sum(sizes_in_shard) - sum(sizes) / 40) < max(sizes)
        for sizes_in_shard in shards.values()
    )


def test_shard_bounds_allow_file_skipping_on_any_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id", "'x' AS text", "id % 32 AS a", "chr(65 + id div 32) AS b"
    )
    sharded_df = assign_shards(grid_df, 16, ["a", "b"])
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/shard_part=0/*.parquet"))) == 16
    bounds_df = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["a", "b"]
    )
    assert (
        rows(bounds_df, "rows", "max_a - min_a", "ascii(max_b) - ascii(min_b)")
        == [(64, 7, 7)] * 16
    )


def test_sharding_of_edge_case_rows_and_skewed_cell_is_independent_of_partitioning(
    spark,
):
    records = [
        (None, None),
        (1, ""),
        (2, "é" * 200_000, "aa"),
        *[(3, "same", "aa", "s")] * 30,
        (None, "x", None, ""),
    ]
    records += [(n, "hot", "aa", "s") for n in range(10, 70)]
    docs = with_conflicting_columns(documents(spark, records))
    first_df, second_df = (
        assign_shards(df, 7, ["source", "lang"], lit(1))
        for df in (docs, docs.repartition(5))
    )
    assert len(first_df.columns) == 4 + len(CONFLICTING_COLUMNS)
    assignments = rows(first_df, "doc_id", "text", "shard", "slot", "size", "`a.b`")
    assert assignments == rows(
        second_df, "doc_id", "text", "shard", "slot", "size", "`a.b`"
    )
    assert [row[:2] for row in assignments] == sort_records(
        record[:2] for record in records
    )
    assert {row[4:] for row in assignments} == {("given", "given")}
    assert (
        sorted(map(len, sizes_by_shard(row[2:5] for row in assignments).values()))
        == [13] * 4 + [14] * 3
    )


def test_duplicate_rows_are_split_across_partitions_without_changing_assignments(spark):
    docs = documents(
        spark, [(None, None)] * 900 + [(n, "x" * n, "aa", "s") for n in range(100)]
    )
    unsplit_df, split_df = (
        assign_shards(docs, 5, ["source"], max_repeats=limit) for limit in (1000, 10)
    )
    assert rows(split_df) == rows(unsplit_df)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(
            partition_id
            for partition_id, _ in rows(split_df, "spark_partition_id()", "slot")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 450


def test_large_shard_is_written_as_files_of_consecutive_slots(spark, tmp_path):
    write_shards(
        spark.range(50).selectExpr("int(id % 2) AS shard", "24 - id div 2 AS slot"),
        f"{tmp_path}/out",
        10,
    )
    files = sorted(tmp_path.glob("out/shard=*/shard_part=*/*.parquet"))
    slot_ranges = [list(range(start, min(start + 10, 25))) for start in (0, 10, 20)]
    assert [
        pq.ParquetFile(file).read()["slot"].to_pylist() for file in files
    ] == slot_ranges * 2


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(documents(spark, []), 3, ["source"]).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 3, ["source"] * 8)
