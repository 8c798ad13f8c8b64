"""Tests for shared corpus helpers: prefix sums, lookup tables and rebatching."""

import random

import pyarrow as pa
from pyspark.sql.functions import count_if, expr, spark_partition_id

from feedtide.llm import corpus
from feedtide.llm.batches import rebatch_by_key, rebatch_by_size
from feedtide.llm.prefix_sums import PrefixSums
from tests.support import sort_records, physical_plan, rows, table


def test_prefix_sums_match_reference_with_null_keys_and_ties(spark):
    rng = random.Random(1)
    names = [None, "", "a", "é", "\U0001f642", "￮", 'q"\\']
    records = [
        (rng.choice([None, "hot", "hot", "x"]), rng.choice(names), rng.randrange(40))
        for _ in range(900)
    ]
    df = table(spark, "group STRING, name STRING, amount BIGINT", records)
    prefix_sums = PrefixSums(
        df, {"before": "amount"}, order=["name", "amount"], within=["group"]
    )
    expected, totals = [], {}
    for group, name, amount in sort_records(records):
        expected.append((group, name, amount, totals.get(group, 0)))
        totals[group] = totals.get(group, 0) + amount
    assert rows(prefix_sums.add_to(df)) == expected


def test_hot_key_is_split_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(20_000).selectExpr("'hot' AS group", "id")
    result = PrefixSums(df, {"before": "id"}, order=["id"], within=["group"]).add_to(df)
    counts_df = result.groupBy(spark_partition_id()).agg(
        count_if(expr("before = id * (id - 1) / 2")).alias("n")
    )
    partition_sizes = [n for (n,) in rows(counts_df, "n")]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6_000


def test_lookup_table_is_broadcast_only_within_size_limit(spark, monkeypatch, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 640)
    for row_count, expect_broadcast in [(10, True), (11, False)]:
        joined_df = session.range(100).join(
            corpus.build_lookup_table(session.range(row_count), "ids"), "id"
        )
        assert (
            "BroadcastHashJoin" in physical_plan(joined_df, capsys)
        ) == expect_broadcast


def test_rebatching_by_key_and_size_preserves_rows():
    batches = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["aaaa", None, "b", "cc", "dddddd", ""]}
    ).to_batches(2)
    assert [group["key"].to_pylist() for group in rebatch_by_key(batches, "key")] == [
        [1, 1, 1],
        [2],
        [3, 3],
    ]
    assert [len(group) for group in rebatch_by_key(batches, "key", max_bytes=1)] == [
        2,
        1,
        1,
        2,
    ]
    assert [len(batch) for batch in rebatch_by_size(batches, "text", 4)] == [
        1,
        1,
        2,
        1,
        1,
    ]
