"""Tests for detecting and removing benchmark contamination in documents."""

import random
import re
from fractions import Fraction

import pytest

from feedtide.llm import corpus
from feedtide.llm.decontamination import drop_leaks, find_leaks
from feedtide.llm.queries import benchmark_leaks
from feedtide.llm.queries_sql import BENCHMARK_LEAKS_SQL
from tests.llm.support import (
    assert_equals_sql,
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, rows, table


def benchmark(spark, records):
    return with_conflicting_columns(
        table(spark, "item_id BIGINT, text STRING", records)
    )


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def test_benchmark_leaks_match_reference_sql(spark, capsys):
    result = benchmark_leaks(spark, data_dir("sf0.01"))
    assert_no_python_udfs_or_cross_joins(result, capsys)
    assert_equals_sql(result, BENCHMARK_LEAKS_SQL, data_dir("sf0.01"))


@pytest.mark.parametrize(
    ("threshold", "broadcast_bytes"), [("0.8", 1 << 20), ("0.55", -1), ("1", 1 << 20)]
)
def test_partial_overlaps_match_brute_force(
    spark, monkeypatch, threshold, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    items = [
        generate_text(num_words, num_words)
        for num_words in (5, 6, 9, 14, 24, 25, 44, 104, 404)
    ]
    texts = []
    for doc_id in range(400):
        words = rng.choice(items).split()
        excerpt = words[: round(len(words) * rng.uniform(0.5, 1.1))]
        excerpt.insert(rng.randrange(3 * len(excerpt)), "edited")
        texts.append(
            f"{generate_text(rng.choice([0, 10, 500]), 1000 + doc_id)} {' '.join(excerpt)}"
        )
    item_shingles = [shingles(item) for item in items]
    overlaps = [
        (doc_id, item_id, len(doc & item))
        for doc_id, doc in enumerate(map(shingles, texts))
        for item_id, item in enumerate(item_shingles)
    ]
    expected = [
        (doc_id, item_id, shared)
        for doc_id, item_id, shared in overlaps
        if shared >= Fraction(threshold) * len(item_shingles[item_id])
    ]
    leaks = find_leaks(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        float(threshold),
    )
    assert rows(leaks, "doc_id", "item_id", "shared") == expected
    assert 30 < len(expected) < 370


def test_edge_case_rows_are_matched_by_text_not_id(spark):
    item = generate_text(12, 1)
    reformatted = item.upper().replace(" ", ",\n")
    contaminated = [
        (1, reformatted),
        (None, item),
        *[(2, f"{generate_text(60_000, 2)} {item}")] * 2,
        (3, f"{item} " * 500),
    ]
    clean = [
        (None, None),
        (None, "other"),
        (1, "same id, other text"),
        (4, ""),
        *[(5, "too short")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, contaminated + clean))
    items = benchmark(
        spark,
        [(7, item), (7, item), (None, item), (8, None), (9, ""), (10, "too short")],
    )
    expected = [
        (doc_id, item_id, 1.0) for doc_id in (None, 1, 2, 3) for item_id in (None, 7)
    ]
    assert rows(find_leaks(docs, items), "doc_id", "item_id", "containment") == expected
    decontaminated = drop_leaks(docs, items)
    assert (
        decontaminated.columns == docs.columns
        and rows(decontaminated, "doc_id", "text") == clean
    )


def test_drop_leaks_handles_empty_inputs(spark):
    assert (
        drop_leaks(
            documents(spark, []), benchmark(spark, [(1, generate_text(9, 1))])
        ).collect()
        == []
    )
    assert (
        drop_leaks(
            documents(spark, [(1, generate_text(9, 1))]), benchmark(spark, [])
        ).count()
        == 1
    )
