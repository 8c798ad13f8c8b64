"""Tests for duplicate substring removal and the underlying run-length BWT index."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from feedtide.llm import corpus
from feedtide.llm.queries import read_corpus_table, repeated_passages
from feedtide.llm.repeats import find_shared_passages, remove_duplicate_substrings
from feedtide.llm.run_index import RunLengthBwtIndex
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import data_dir, sort_records, rows


def brute_force_removals(records, length):
    """Yield (doc_id, removed spans, retained bytes) for each record by counting every byte window."""
    texts = [(text or "").encode() for _, text in records]
    counts = Counter(
        hash(text[n : n + length])
        for text in texts
        for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(records, texts):
        removed_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if counts[hash(text[n : n + length])] > 1:
                removed_mask[n : n + length] = b"x" * length
        yield doc_id, [run.span() for run in re.finditer(b"x+", removed_mask)], bytes(
            b for b, x in zip(text, removed_mask) if not x
        )


def brute_force_shared_spans(records, length):
    """Yield (doc_id, shared word spans, shared word count) for each record using n-gram document frequencies."""
    texts = [tuple(re.findall(corpus.WORD, text or "")) for _, text in records]
    ngrams_by_doc = [
        [hash(words[n : n + length]) for n in range(len(words) - length + 1)]
        for words in texts
    ]
    doc_frequencies = Counter(
        ngram for ngrams in ngrams_by_doc for ngram in set(ngrams)
    )
    for (doc_id, _), words, ngrams in zip(records, texts, ngrams_by_doc):
        shared_mask = bytearray(len(words))
        for n, ngram in enumerate(ngrams):
            if doc_frequencies[ngram] > 1:
                shared_mask[n : n + length] = b"x" * length
        yield doc_id, [
            run.span() for run in re.finditer(b"x+", shared_mask)
        ], shared_mask.count(b"x")


def collect_removals(df):
    return sort_records(
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_equal_longest_matches_at_other_positions(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\0\xffa"[: 1 + seed % 3], k=rng.randrange(30)))
        for _ in range(1 + seed % 5)
    ]
    suffixes = {
        (n, start): string[start:]
        for n, string in enumerate(strings)
        for start in range(len(string))
    }
    expected = {
        pos: max(
            length
            for length in range(len(suffix) + 1)
            if not length
            or any(
                other.startswith(suffix[:length])
                for other_pos, other in suffixes.items()
                if other_pos != pos
            )
        )
        for pos, suffix in suffixes.items()
    }
    steps = RunLengthBwtIndex(strings).matching_statistics()
    assert {
        (n, offset): length for step in steps for n, offset, length in zip(*step)
    } == expected


def test_duplicate_texts_add_few_bwt_runs():
    text = generate_text(300, 1).encode()
    assert RunLengthBwtIndex([text] * 50).runs < RunLengthBwtIndex([text]).runs + 50


def test_indexes_block_too_large_for_packed_sort():
    random_bytes = np.random.default_rng(0).bytes(2_400_000)
    strings = [
        random_bytes[start : start + 600] for start in range(0, len(random_bytes), 600)
    ] + [random_bytes[700:1000]]
    assert list(zip(*RunLengthBwtIndex(strings).long_matches(50))) == [
        (1, 100, 400),
        (4000, 0, 300),
    ]


def test_corpus_removals_match_brute_force(spark):
    records = rows(read_corpus_table(spark, data_dir("sf0.001")), "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained) in zip(
            records, brute_force_removals(records, 400)
        )
    ]
    expected = [
        (*row, n_shared)
        for row, (*_, n_shared) in zip(
            expected, brute_force_shared_spans(records, 51), strict=True
        )
    ]
    assert rows(repeated_passages(spark, data_dir("sf0.001"))) == expected
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)


@pytest.mark.parametrize(
    ("length", "max_segments", "broadcast_bytes"),
    [(40, 1024, 1 << 24), (24, 2, -1), (1, 2, -1)],
)
def test_edge_case_rows_and_skewed_anchors_match_brute_force(
    spark, monkeypatch, length, max_segments, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(length)
    passage = generate_text(30, 1, "bb")
    excerpts = [passage[rng.randrange(50) : rng.randrange(40, 200)] for _ in range(60)]
    texts = [
        f"{generate_text(n % 9, n)}{excerpt}{generate_text(3, -n)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += ["".join(rng.choices(["xy" * 4, "x", "é" * 5], k=25)) for _ in range(20)]
    texts += [
        None,
        "",
        "q" * length,
        "r" * (length + 1),
        "st" * 500,
        "aé" + "1" * length,
        "a©" + "1" * (length - 1),
    ]
    long_text = generate_text(300 * length, 99)
    texts += [
        long_text,
        long_text[65_500:65_600],
        generate_text(20, 98)[:30],
        generate_text(20, 98)[30:60],
        generate_text(20, 98),
    ]
    records = [
        *enumerate(texts),
        *[(None, generate_text(20, 97))] * 3,
        (1, generate_text(20, 96)),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    deduplicated_df = remove_duplicate_substrings(
        docs, length, block_bytes=3000, max_segments=max_segments
    )
    assert collect_removals(deduplicated_df) == sort_records(
        brute_force_removals(records, length)
    )


def test_removes_nothing_from_empty_or_duplicate_free_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert collect_removals(
        remove_duplicate_substrings(documents(spark, [(1, generate_text(200, 1))]))
    ) == [(1, [], generate_text(200, 1).encode())]


def test_reports_shared_passage_over_50_words_even_if_too_short_to_remove(
    spark, tmp_path
):
    over_limit, at_limit, unshared = (
        " ".join(f"{c}{n}" for n in range(size))
        for c, size in [("a", 51), ("b", 50), ("c", 60)]
    )
    texts = [
        f"one {over_limit} two",
        f"{over_limit} three",
        f"four {at_limit} five",
        f"six {at_limit}",
        f"{unshared} and {unshared}",
        None,
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = repeated_passages(spark, str(tmp_path))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "n_shared_words",
    ]
    assert rows(result, "doc_id", "n_removed", "n_shared_words") == [
        (n, 0, 51 if n < 2 else 0) for n in range(6)
    ]


@pytest.mark.parametrize(
    ("length", "broadcast_bytes"), [(51, 1 << 24), (8, -1), (1, -1)]
)
def test_shared_passages_in_edge_case_rows_match_brute_force(
    spark, monkeypatch, length, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    # Synthetic texts with unusual whitespace.
    rng = random.Random(length)
    passage = generate_text(4 * length, 1, "bb").split()
    long_text = generate_text(70_000, 99)
    excerpts = [
        passage[rng.randrange(2 * length) : rng.randrange(length, 4 * length)]
        for _ in range(60)
    ]
    excerpts = [
        rng.choice([" ", " ", "\r\n", "\t\v\f", "\xa0", "\x1c"]).join(excerpt)
        for excerpt in excerpts
    ]
    texts = [
        f"{generate_text(n % 9, n)} {excerpt} {generate_text(3, 100 + n)}"
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        "".join(rng.choices(["x y " * 9, "x ", "é " * 20], k=12)) for _ in range(20)
    ]
    texts += [
        None,
        "",
        " " * 200,
        "q " * length,
        "q " * (length - 1),
        "r " * length,
        "r " * 300,
        "s t " * 500,
    ]
    texts += [
        long_text,
        long_text[65_000:66_000],
        " ".join(long_text.split()[65_510:65_570]),
    ]
    records = [
        *enumerate(texts),
        (1, generate_text(80, 96)),
        (1, generate_text(70, 96)),
        *[(None, generate_text(60, 97, "cc"))] * 2,
    ]
    result_rows = find_shared_passages(
        with_conflicting_columns(documents(spark, records)), length
    ).collect()
    *expected, _ = brute_force_shared_spans(records, length)
    actual = [
        (row.doc_id, list(map(tuple, row.passages)), row.n_shared_words)
        for row in result_rows
    ]
    assert sort_records(actual) == sort_records(row for row in expected if row[2])


def test_no_shared_passages_for_empty_input_or_short_texts(spark):
    assert find_shared_passages(documents(spark, [])).collect() == []
    assert (
        find_shared_passages(
            documents(spark, [(1, generate_text(50, 1)), (2, generate_text(50, 1))])
        ).collect()
        == []
    )
