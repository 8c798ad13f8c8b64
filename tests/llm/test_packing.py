"""Tests for best-fit-decreasing packing of token ids."""

import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece

from feedtide.llm.packing import best_fit_decreasing, pack_documents, write_packed
from feedtide.llm.queries import packed_sequences, read_corpus_table
from feedtide.llm.tokenizing import Tokenizer
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import data_dir, sort_records, rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file()


def unpack_sequences(sequences, tokenizer, context, decode=None):
    """Validate the layout of packed sequences and decode them into sorted (doc_id, text) pairs."""
    segments = defaultdict(dict)
    for row in sequences:
        bounds, n_tokens = list(pairwise(row["cu_seqlens"])), row["n_tokens"]
        assert (bounds[0][0], bounds[-1][1]) == (0, n_tokens)
        assert row["input_ids"][n_tokens:] == [tokenizer.end_id] * (context - n_tokens)
        assert row["position_ids"] == [
            n for start, end in bounds for n in range(end - start)
        ] + [0] * (context - n_tokens)
        for (start, end), segment in zip(bounds, row["segments"], strict=True):
            segments[segment["doc_id"], row["pool"], segment["document"]][
                segment["offset"]
            ] = row["input_ids"][start:end]
    assert len({(row["pool"], row["sequence"]) for row in sequences}) == len(sequences)
    texts = []
    for (doc_id, *_), chunks in segments.items():
        *ids, end = [token for offset in sorted(chunks) for token in chunks[offset]]
        assert end == tokenizer.end_id and sorted(chunks) == list(
            range(0, len(ids) + 1, context)
        )
        texts.append((doc_id, (decode or tokenizer.encoding.decode)(ids)))
    return sort_records(texts)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_decreasing_matches_linear_search(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=500)
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    sequences = best_fit_decreasing(lengths, capacity)
    assert sorted(n for indices in sequences for n in indices) == list(range(500))
    assert sorted(
        capacity - sum(lengths[n] for n in indices) for indices in sequences
    ) == sorted(remaining_capacities)


def test_packed_corpus_round_trips_with_little_padding(spark, tokenizer, tmp_path):
    write_packed(
        packed_sequences(spark, data_dir("sf0.01")),
        str(tmp_path / "packed"),
        sequences_per_file=200,
    )
    packed_table = pq.read_table(tmp_path / "packed")
    assert np.stack(packed_table["input_ids"].to_numpy()).shape == (
        len(packed_table),
        2048,
    )
    assert packed_table["n_tokens"].to_numpy().mean() > 0.99 * 2048
    expected = rows(read_corpus_table(spark, data_dir("sf0.01")), "doc_id", "text")
    assert unpack_sequences(packed_table.to_pylist(), tokenizer, 2048) == expected


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    fragments = [
        "word",
        "it's",
        " ",
        " ",
        "  ",
        "\n",
        "\xa0",
        "\x1c",
        "\x85",
        " ",
        "é",
        "12",
        "!",
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 50 * (n % 7)))
        for n in range(400)
    ]
    for batch in (texts, [""], ["one"]):
        encoded = [
            ids.tolist() for ids in tokenizer.encode([text.encode() for text in batch])
        ]
        assert encoded == [
            [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_id]
            for text in batch
        ]


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "\x00\U0001f642" * 50,
        "a" * 30_000,
        " " * 20_000,
        generate_text(5000, 1),
        " a" * 31,
    ]
    records = [
        *enumerate(texts),
        (None, "no id"),
        (2, "reused id"),
        *[(9, generate_text(40, 2))] * 300,
    ]
    docs = with_conflicting_columns(documents(spark, records))
    packed = (
        pack_documents(docs, Tokenizer.from_file(), context=32, pool_bytes=5000)
        .toArrow()
        .to_pylist()
    )
    assert unpack_sequences(packed, tokenizer, 32) == sort_records(
        (doc_id, text or "") for doc_id, text in records
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_other_vocabulary_formats_round_trip(spark, tokenizer, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    decoder = (
        tokenizer.encoding
        if name.endswith(".json")
        else sentencepiece.SentencePieceProcessor(model_file=path)
    )
    alt_tokenizer = Tokenizer.from_file(path)
    records = [
        *enumerate(
            [
                None,
                "",
                "a <|endoftext|> b </s>",
                "\U0001f642 é\n" * 50,
                generate_text(5000, 1, "cc"),
            ]
        )
    ]
    assert alt_tokenizer.encode([b""])[0].tolist() == [alt_tokenizer.end_id]
    packed = (
        pack_documents(documents(spark, records), alt_tokenizer, context=32)
        .toArrow()
        .to_pylist()
    )
    assert unpack_sequences(packed, alt_tokenizer, 32, decoder.decode) == [
        (doc_id, text or "") for doc_id, text in records
    ]
    assert sum(
        row["input_ids"][: row["n_tokens"]].count(alt_tokenizer.end_id)
        for row in packed
    ) == len(records)


def test_unknown_vocabulary_format_raises():
    with pytest.raises(ValueError):
        Tokenizer.from_file("words.txt")


def test_duplicate_rows_are_balanced_across_pools_regardless_of_partitioning(spark):
    docs = documents(spark, [(7, "x" * 49)] * 600)
    first_df, second_df = (
        pack_documents(df, Tokenizer.from_file(), 64, 3000)
        for df in (docs, docs.repartition(3))
    )
    assert rows(first_df) == rows(second_df)
    assert rows(
        first_df.selectExpr("pool", "inline(segments)").groupBy("pool").count()
    ) == [(n, 60) for n in range(10)]


def test_packing_is_independent_of_partitioning_and_handles_empty_input(spark):
    docs = documents(spark, [(n, generate_text(n % 9, n)) for n in range(300)])
    first_df, second_df = (
        pack_documents(df, Tokenizer.from_file(), 64, 2000)
        for df in (docs, docs.repartition(3))
    )
    assert rows(first_df) == rows(second_df)
    assert pack_documents(documents(spark, []), Tokenizer.from_file()).collect() == []
