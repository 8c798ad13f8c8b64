"""Tests for the Jaccard similarity join with Bayesian pruning."""

import random

import numpy as np
import pytest

from feedtide.llm import corpus
from feedtide.llm.minhash import (
    SimilarityConfig,
    compute_threshold_posteriors,
    exact_jaccard,
)
from feedtide.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from feedtide.llm.queries import duplicate_classes
from feedtide.llm.queries_sql import DUPLICATE_CLASSES_SQL
from tests.llm.support import (
    assert_equals_sql,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, sort_records, rows


def brute_force_clusters(texts):
    shingle_sets = [set(zip(*(text.split()[n:] for n in range(5)))) for text in texts]
    adjacency = [
        {m for m, b in enumerate(shingle_sets) if 5 * len(a & b) >= 4 * len(a | b)}
        for a in shingle_sets
    ]
    for n in range(len(texts)):
        members = {n}
        while (expanded := set().union(*(adjacency[m] for m in members))) != members:
            members = expanded
        yield n, min(members), len(members), len(adjacency[n]) - 1


def edited(text, rng):
    words = text.split()
    words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_duplicate_classes_match_sql(spark):
    assert_equals_sql(
        duplicate_classes(spark, data_dir("sf0.01")),
        DUPLICATE_CLASSES_SQL,
        data_dir("sf0.01"),
    )


def test_posterior_matches_beta_tail_probability():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (20, 32, 40):
        density = grid**matches * (1 - grid) ** (40 - matches)
        assert compute_threshold_posteriors(0.8, 40)[matches] == pytest.approx(
            density[80_000:].sum() / density.sum()
        )
    with pytest.raises(ValueError, match="miss too many"):
        SimilarityConfig(threshold=0.5)


@pytest.mark.parametrize(("shared", "survive"), [(80, 300), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survive):
    config = SimilarityConfig()
    n_unique = (100 - shared) // 2
    unions = np.random.default_rng(shared).integers(0, 2**64, (300, 100), np.uint64)
    left, right = (
        np.array(list(map(config.signature, part)))
        for part in (unions[:, n_unique:], unions[:, :-n_unique])
    )
    assert (left == right).mean() == pytest.approx(shared / 100, abs=0.01)
    candidate_pairs = [
        pair for batch in config.survivors(left, right) for pair in zip(*batch)
    ]
    assert sorted(candidate_pairs) == [(n, n) for n in range(survive)]


def test_exact_jaccard_matches_set_based_reference():
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(start, start + 6000), rng.randint(1, 4000)))
        for start in range(0, 12_000, 1000)
    ]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    expected = np.array(
        [[len(a & b) / len(a | b) * (a is not b) for b in sets] for a in sets]
    )
    assert (exact_jaccard(arrays) == expected).all()
    assert (exact_jaccard(arrays[:5], arrays[5:]) == expected[:5, 5:]).all()


@pytest.mark.parametrize(("block_texts", "broadcast_bytes"), [(2048, 1 << 20), (6, -1)])
def test_dense_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, block_texts, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    texts = [edited(generate_text(90, 1), rng) for _ in range(90)] + [
        generate_text(90, 1)
    ] * 20
    texts += [
        f"{generate_text(60, 2)} {generate_text(rng.randrange(30), 100 + n)}"
        for n in range(80)
    ]
    texts += [
        generate_text(44, 3),
        generate_text(54, 3),
        generate_text(43, 4),
        generate_text(54, 4),
        generate_text(70, 5),
    ]
    for _ in range(25):
        texts.append(edited(texts[-1], rng))
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), block_texts=block_texts
    )
    assert rows(clusters_df) == list(brute_force_clusters(texts))


def test_edge_case_rows_are_clustered_and_deduplicated(spark):
    long_text = generate_text(50_000, 7)
    retained = [(1, None), (2, None), (3, ""), (5, "Two words"), (7, long_text)]
    retained += [(9, "thrice"), (9, "reused id"), (None, "x")]
    duplicates = [
        (4, " \n"),
        (6, "two\tWORDS"),
        (None, "two words"),
        (8, f"{long_text} more"),
        *[(9, "thrice")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, retained + duplicates))
    pairs = [(3, 3, 2, 1), (4, 3, 2, 1), (7, 7, 2, 1), (8, 7, 2, 1)]
    triples = [(5, 5, 3, 2), (6, 5, 3, 2), (None, 5, 3, 2), *[(9, 9, 3, 2)] * 3]
    assert rows(cluster_near_duplicates(docs)) == sort_records(
        [(n, n, 1, 0) for n in (1, 2, 9, None)] + pairs + triples
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and rows(
        deduplicated_df, "doc_id", "text"
    ) == sort_records(retained)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
