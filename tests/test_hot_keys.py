"""The methods for keys too large for one task give the same results as the plain ones."""

import random
from collections import Counter

import pytest

from feedtide.functions.times import MINUTE
from feedtide.operators.ordered import (
    has_hot_key,
    sessionize_intervals,
    number_rows,
    with_preceding,
)
from feedtide.operators.reverts import find_reverted_edits
from tests.support import REVERT_COMMENT, edit, sort_records, rows, table

SCHEMA = "key STRING, position BIGINT, value BIGINT"


def make_skewed_rows():
    chance = random.Random(7)
    values = [None, *range(50)]
    return [
        (chance.choice("aaabcdefg"), chance.randrange(-60, 60), chance.choice(values))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("combine", "block_span"), [(max, 7), (sum, 1), (min, 1000), (sum, None)]
)
def test_prefix_scan(spark, combine, block_span):
    records = make_skewed_rows()
    scanned = with_preceding(
        table(spark, SCHEMA, records),
        "before",
        combine.__name__,
        "value",
        keys=["key"],
        position="position",
        block_span=block_span,
    )

    def before(key, position):
        values = [
            v for k, p, v in records if k == key and p < position and v is not None
        ]
        return combine(values) if values else None

    assert rows(scanned) == sort_records(
        (*record, before(*record[:2])) for record in records
    )


@pytest.mark.parametrize(
    ("keys", "max_group_rows"), [(["key"], 10), (["key"], 10_000), ([], 10)]
)
def test_rows_are_numbered_in_order_even_among_many_copies(spark, keys, max_group_rows):
    records = make_skewed_rows() + [("a", 0, 0)] * 200
    order = ["key", "position", "value"][len(keys) :]
    numbered = number_rows(
        table(spark, SCHEMA, records),
        "n",
        keys=keys,
        order=order,
        max_group_rows=max_group_rows,
    )
    seen, expected = Counter(), []
    for record in sort_records(records):
        seen[record[: len(keys)]] += 1
        expected.append((*record, seen[record[: len(keys)]]))
    assert rows(numbered) == expected


def test_a_hot_key_is_told_from_many_small_ones(spark):
    assert has_hot_key(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key"), ["key"], 1000
    )
    assert not has_hot_key(
        spark.range(90_000).selectExpr("id div 10 AS key"), ["key"], 1000
    )


def test_a_long_interval_bridges_those_inside_it(spark):
    intervals = table(
        spark,
        "a BIGINT, b BIGINT",
        [(0, 100), (0, 1), (10, 11), (50, 51), (105, 106), (112, 113)],
    )
    labelled = sessionize_intervals(intervals, keys=[], start="a", end="b", max_gap=5)
    assert rows(labelled, "run_start") == [(0,)] * 5 + [(112,)]


@pytest.mark.parametrize("max_page_rows", [5, 10_000])
def test_reverts_find_their_target_on_a_hot_page(spark, max_page_rows):
    chance = random.Random(11)
    names = [None, "a", "b"]
    edits = [
        edit(
            chance.randrange(40) * 25 * MINUTE,
            chance.choice(["hot"] * 5 + list("pqrstuvwxy")),
            chance.choice(names),
            chance.choice([REVERT_COMMENT, "fix", None]),
            chance.choice(names),
        )
        for _ in range(300)
    ]

    def target(page, ms):
        earlier = sort_records(
            (e[5], e[2], e[3])
            for e in edits
            if e[1] == page and e[5] < ms and e[4] != REVERT_COMMENT
        )
        return (
            (*earlier[-1][1:], ms - earlier[-1][0]) if earlier else (None, None, None)
        )

    reverted = find_reverted_edits(table(spark, "edits", edits), max_page_rows)
    assert rows(
        reverted,
        "page",
        "unix_millis(timestamp)",
        "reverted_diff",
        "reverted_username",
        "delay_ms",
    ) == (
        sort_records(
            (e[1], e[5], *target(e[1], e[5])) for e in edits if e[4] == REVERT_COMMENT
        )
    )
