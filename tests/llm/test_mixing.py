"""Tests for mixing sources according to target weights."""

import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from feedtide.llm.corpus import WORD
from feedtide.llm.mixing import (
    assign_cyclic_weights,
    sample_mix,
    plan_mix,
    text_quality,
)
from feedtide.llm.queries import read_corpus_table, source_mix
from tests.llm.support import (
    assert_no_python_udfs_or_cross_joins,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, rows, table

PLAN_COLUMNS = ("source", "size", "source_size", "target", "copies")


def reference_targets(sizes, weights, budget, max_epochs):
    """Compute per-source targets by capping and redistributing the budget until no source exceeds its cap."""
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        size_per_weight = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = [
            source
            for source in uncapped
            if size_per_weight * weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return capped


def assert_meets_targets(plan, weight_cycle, budget, max_epochs):
    by_source = defaultdict(list)
    for source, *rest in plan:
        by_source[source].append(rest)
    sizes = {
        source: sum(row[0] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle(weight_cycle),
        )
    )
    for source, target in reference_targets(sizes, weights, budget, max_epochs).items():
        source_rows = by_source[source]
        assert all(
            row[1:3] == [sizes[source], pytest.approx(target)] for row in source_rows
        )
        assert (
            abs(sum(row[0] * row[3] for row in source_rows) - target)
            <= max(row[0] for row in source_rows) / 2 + 1e-6
        )
        epochs = target // max(sizes[source], 1)
        assert {row[3] for row in source_rows if row[0]} <= {
            epochs,
            min(epochs + 1, max_epochs),
        }


def test_source_mix_meets_targets_within_tolerance(spark, capsys):
    result = source_mix(spark, data_dir("sf0.01"))
    assert_no_python_udfs_or_cross_joins(result, capsys)
    plan = rows(result, "doc_id", "taken", *PLAN_COLUMNS)
    texts = rows(read_corpus_table(spark, data_dir("sf0.01")), "doc_id", "text")
    assert [(row[0], row[3]) for row in plan] == [
        (doc_id, len(re.findall(WORD, text))) for doc_id, text in texts
    ]
    assert all(row[1] == row[3] * row[6] for row in plan)
    assert_meets_targets([row[2:] for row in plan], (3, 1, 2), 1.5, 2)


@pytest.mark.parametrize(("budget", "max_epochs"), [(0.3, 1), (2.5, 4), (9, 2)])
def test_plan_meets_targets_with_edge_case_rows(spark, budget, max_epochs):
    sources = [None, "", "B", "a", "￮", "\U0001f642"]
    records = [
        (n, generate_text(1 + n % 6 * n % 50, n), None, sources[n % 6])
        for n in range(200)
    ]
    records += [
        (None, None, None, "blank"),
        (1, " \t\n", None, "blank"),
        (None, "w " * 3000, None, "a"),
    ]
    records += [(7, generate_text(100, 0), None, "repeated")] * 60
    docs = with_conflicting_columns(documents(spark, records))
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 1, 2)), budget, max_epochs)
    assert_meets_targets(rows(plan, *PLAN_COLUMNS), (5, 1, 2), budget, max_epochs)


def test_sampling_depends_on_quality_and_seed_but_not_partitioning(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "'word' AS text", "'s' AS source", "'given' AS size"
    )
    weights = table(spark, "source STRING, weight BIGINT", [("s", 1)])
    quality = when(col("doc_id") % 2 == 0, 0.9).otherwise(0.3)
    sample, repartitioned_sample, reseeded_sample = (
        rows(sample_mix(df, weights, 0.1, quality=quality, seed=seed))
        for df, seed in [(docs, 0), (docs.repartition(3), 0), (docs, 1)]
    )
    assert sample == repartitioned_sample != reseeded_sample
    assert len(sample) == 800 and sample[0][1:] == ("word", "s", "given")
    assert 0.69 < sum(row[0] % 2 == 0 for row in sample) / 800 < 0.79


def test_samples_full_epochs_first_without_shuffling_text(spark, capsys):
    docs = documents(
        spark,
        [
            (doc_id, "a b", None, source)
            for doc_id, source in enumerate(["s"] * 10 + ["zero", "unnamed"])
        ],
    )
    weights = table(spark, "source STRING, weight BIGINT", [("s", 1), ("zero", 0)])
    mix = sample_mix(docs, weights, 2, max_epochs=3, quality=lit(None))
    mix.explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["BroadcastExchange"]
    copies_by_doc = Counter(doc_id for (doc_id,) in rows(mix, "doc_id"))
    assert (
        sorted(copies_by_doc) == list(range(10))
        and sorted(copies_by_doc.values()) == [2] * 6 + [3] * 4
    )


def test_sample_matches_plan_when_cutoff_falls_among_duplicate_rows(spark):
    docs = spark.range(3000).selectExpr(
        "if(id < 2000, NULL, id) AS doc_id",
        "if(id % 100 = 0, ' ', 'two words') AS text",
        "'s' AS source",
        "if(id < 2000, id % 3, 2) AS grade",
    )
    weights = table(spark, "source STRING, weight BIGINT", [("s", 1)])
    quality = lit([float("nan"), 1e9, 0.5])[col("grade").cast("int")]
    plan = rows(plan_mix(docs, weights, 1.1, quality=quality), *docs.columns, "copies")
    sample_counts = Counter(rows(sample_mix(docs, weights, 1.1, quality=quality)))
    assert sample_counts == Counter(row[:-1] for row in plan for _ in range(row[-1]))
    assert (
        sample_counts.total() == 2970 + 297
        and sample_counts[None, "two words", "s", 1] == 660 + 297
    )


def test_text_quality_penalizes_repeated_lines_and_symbols(spark):
    docs = documents(spark, enumerate(["plain words", "a\na\na\nb", "ab12", None]))
    assert rows(docs.select("doc_id", text_quality())) == [
        (0, 1.0),
        (1, 0.5),
        (2, 0.5),
        (3, 1.0),
    ]


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
