"""Document likelihood scoring with a neural language model trained on the corpus itself.

The vocabulary contains every word in the training documents, so it grows with them and stays a DataFrame.
The model is therefore class-factored: a `LogBilinear` network predicts a word's *symbol* (word class) from
the preceding symbols, and add-one smoothed counts give the word's probability within its symbol. The most
frequent words each have their own symbol, other common words are binned by frequency, and all rare and
out-of-vocabulary words share one symbol.

Only the bounded list of common words is sent to the tasks. Rare words are looked up with a join, which
therefore has no hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    size,
    xxhash64,
    zeroifnull,
)

from feedtide.llm.batches import (
    to_list_array,
    rebatch_by_key,
    rebatch_by_size,
    byte_lengths,
)
from feedtide.llm.corpus import doc_key, text_or_empty
from feedtide.llm.log_bilinear import LogBilinear
from feedtide.session import materialize, materialize_with_metrics, spread_by

_CHUNK_BYTES = 4 << 20
_MAX_COMMON_WORD_BYTES = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model size and training hyperparameters.

    Training documents are hash-partitioned into ``passes``, and each pass into shards of about
    ``shard_tokens`` tokens. Each shard trains a model replica for ``steps`` batches, and the weights are
    averaged before the next pass. Every training token is therefore used once, regardless of corpus size.
    """

    common_words: int = 1 << 17
    symbols: int = 512
    context: int = 2
    dimension: int = 16
    passes: int = 3
    shard_tokens: int = 1 << 20
    steps: int = 256

    def __post_init__(self):
        if (
            not 4 <= self.symbols < 1 << 16
            or (self.symbols + 1) ** self.context >= 1 << 63
        ):
            raise ValueError(
                "There must be 4 to 65,535 symbols, and a history must fit in 63 bits."
            )


class _CommonVocabulary(NamedTuple):
    """Common words with their counts and symbols, plus each symbol's add-one smoothed relative frequency."""

    words: pa.Array
    counts: np.ndarray
    symbols: np.ndarray
    frequencies: np.ndarray


def score_documents(
    docs: DataFrame, held_out: Column, shape: ModelConfig = ModelConfig()
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and return one row of scores per row of ``docs``.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` and ``score`` (log10 probability under the add-one unigram model and the neural model,
    respectively), and the neural model's ``perplexity``. All unseen words share one vocabulary entry.

    Null text is treated as empty, so its only token is EOS. A null ``held_out`` is treated as false. Every
    copy of a duplicate row is trained on and scored. With no training rows, every score is 0. Other columns
    are ignored, and empty input returns an empty result. Partitioning affects only floating-point rounding.
    """
    input_df = docs.select(
        col("doc_id").cast("long"),
        xxhash64(doc_key(docs)).alias("draw"),
        held_out.eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    partial_counts = (
        input_df.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_words, "word string, count long")
    )
    vocabulary, metrics = materialize_with_metrics(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        "vocabulary",
        "nvl(sum(count), 0) AS tokens",
        "count(*) AS words",
    )
    smoothed_total = metrics["tokens"] + metrics["words"] + 1
    common = _select_common_words(vocabulary, smoothed_total, shape)
    encoded_docs = materialize(
        input_df.mapInArrow(
            partial(_encode_texts, common=common),
            "doc_id long, draw long, held_out boolean, symbols binary, common_score double, rare array<string>",
        ).withColumn("row", monotonically_increasing_id()),
        "encoded-texts",
    )
    model = _train_model(
        encoded_docs.filter("NOT held_out"),
        common.frequencies,
        metrics["tokens"],
        shape,
    )

    rare_word_scores = (
        encoded_docs.select("row", explode("rare").alias("word"))
        .join(vocabulary, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_score"),
        )
    )
    context_scores = encoded_docs.select(
        "row",
        "doc_id",
        "held_out",
        "common_score",
        size("rare").alias("n_rare"),
        "symbols",
    ).mapInArrow(
        partial(_apply_model, model=model),
        "row long, doc_id long, held_out boolean, common_score double, n_rare int, n_tokens long, gain double",
    )
    base_score = (
        col("common_score")
        + zeroifnull("rare_score")
        - col("n_tokens") * math.log10(smoothed_total)
    )
    score = base_score + col("gain")
    return context_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - col("n_rare") + zeroifnull("rare_known")).alias("n_known"),
        lit(metrics["tokens"]).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / col("n_tokens")).alias("perplexity"),
    )


def _select_common_words(
    vocabulary: DataFrame, smoothed_total: int, shape: ModelConfig
) -> _CommonVocabulary:
    """Select up to ``shape.common_words`` of the most frequent short words. Ties are all kept or all dropped."""
    short_words = vocabulary.filter(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    # N tokens yield fewer than sqrt(2N) distinct counts, so this unpartitioned window stays small.
    cumulative_words = F.sum("words").over(Window.orderBy(desc("count")))
    cumulative_histogram = (
        short_words.groupBy("count")
        .agg(count("*").alias("words"))
        .withColumn("words", cumulative_words)
    )
    min_count = (
        cumulative_histogram.filter(col("words") <= shape.common_words)
        .agg(F.min("count"))
        .first()[0]
    )
    table = short_words.filter(col("count") >= lit(min_count)).toArrow()
    table = table.sort_by([("count", "descending"), ("word", "ascending")])
    counts = table["count"].to_numpy()

    num_unbinned = shape.symbols // 2
    binned_counts = counts[num_unbinned:]
    bins = (
        (np.cumsum(binned_counts) - binned_counts)
        / max(binned_counts.sum(), 1)
        * (shape.symbols - num_unbinned - 1)
    )
    _, symbols = np.unique(
        np.append(
            np.arange(len(counts))[:num_unbinned], num_unbinned + bins.astype(int)
        ),
        return_inverse=True,
    )
    symbol_counts = np.append(
        np.bincount(symbols, counts + 1), smoothed_total - (counts + 1).sum()
    )
    return _CommonVocabulary(
        table["word"].combine_chunks(), counts, symbols, symbol_counts / smoothed_total
    )


def _train_model(
    encoded_docs: DataFrame,
    frequencies: np.ndarray,
    num_tokens: int,
    shape: ModelConfig,
) -> LogBilinear:
    model = LogBilinear(frequencies, shape.context, shape.dimension)
    shards_per_pass = num_tokens // (shape.passes * shape.shard_tokens) + 1
    sharded_docs = encoded_docs.select(
        pmod("draw", lit(shards_per_pass * shape.passes)).alias("shard"),
        "draw",
        "symbols",
    )
    for pass_idx in range(shape.passes):
        averaged_weights = (
            spread_by(
                sharded_docs.filter(col("shard") % shape.passes == pass_idx), "shard"
            )
            .sortWithinPartitions("shard", "draw")
            .mapInArrow(
                partial(_train_shards, model=model, shape=shape),
                "tokens long, weights array<float>",
            )
            .select("tokens", posexplode("weights").alias("index", "weight"))
            .groupBy("index")
            .agg(
                (
                    F.sum(col("weight").cast("double") * col("tokens"))
                    / F.sum("tokens")
                ).alias("weight")
            )
            .toArrow()
        )
        if len(averaged_weights):
            model = model.with_weights(
                averaged_weights.sort_by("index")["weight"].to_numpy()
            )
    return model


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the index of each token's source text. The empty string is the EOS token."""
    space = pa.scalar(" ", texts.type)
    empty_string = pa.scalar("", texts.type)
    # A trailing space produces one empty token at the end. Blank text produces only that token.
    terminated_texts = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty_string, space)
    )
    token_lists = pc.ascii_split_whitespace(terminated_texts)
    return token_lists.flatten(), pc.list_parent_indices(token_lists).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        yield pa.record_batch(
            pc.value_counts(_tokenize(batch["text"])[0]).flatten(), ["word", "count"]
        )


def _encode_texts(
    batches: Iterator[pa.RecordBatch], common: _CommonVocabulary
) -> Iterator[pa.RecordBatch]:
    """Replace each text with its symbols, the sum of log10(count + 1) over its common words, and its rare words."""
    word_to_symbol = np.append(common.symbols, len(common.frequencies) - 1).astype(
        "<u2"
    )
    word_to_score = np.append(np.log10(common.counts + 1), 0)
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        tokens, row_indices = _tokenize(batch["text"])
        word_ids = (
            pc.index_in(tokens, common.words).fill_null(len(common.words)).to_numpy()
        )
        is_rare = word_ids == len(common.words)
        symbols = np.split(
            word_to_symbol[word_ids], np.cumsum(np.bincount(row_indices))[:-1]
        )
        yield (
            batch.drop_columns("text")
            .append_column(
                "symbols", pa.array([doc_symbols.tobytes() for doc_symbols in symbols])
            )
            .append_column(
                "common_score",
                pa.array(np.bincount(row_indices, word_to_score[word_ids])),
            )
            .append_column(
                "rare",
                to_list_array(
                    tokens.filter(is_rare),
                    np.bincount(row_indices[is_rare], minlength=len(batch)),
                ),
            )
        )


def _decode_symbols(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(symbols.to_pylist()), "<u2"),
        byte_lengths(symbols) // 2,
    )


def _train_shards(
    batches: Iterator[pa.RecordBatch], model: LogBilinear, shape: ModelConfig
) -> Iterator[pa.RecordBatch]:
    """Train one model replica per shard, or several if a heavily duplicated row makes the shard oversized."""
    shard_bytes = 2 * shape.shard_tokens
    for shard in rebatch_by_key(
        rebatch_by_size(batches, "symbols", shard_bytes),
        "shard",
        max_bytes=16 * shard_bytes,
    ):
        symbols, lengths = _decode_symbols(shard["symbols"])
        replica = model.trained(
            model.histories(symbols, lengths),
            symbols,
            shape.steps,
            [shard["shard"][0].as_py()],
        )
        yield pa.record_batch(
            {
                "tokens": [len(symbols)],
                "weights": to_list_array(replica.weights, [len(replica.weights)]),
            }
        )


def _apply_model(
    batches: Iterator[pa.RecordBatch], model: LogBilinear
) -> Iterator[pa.RecordBatch]:
    """Replace each text's symbols with its token count and log10 likelihood ratio against the unigram baseline."""
    for batch in rebatch_by_size(batches, "symbols", _CHUNK_BYTES // 2):
        symbols, lengths = _decode_symbols(batch["symbols"])
        token_gains = (
            model.log_probabilities(model.histories(symbols, lengths), symbols)
            - np.log(model.frequencies)[symbols]
        )
        doc_gains = np.add.reduceat(
            token_gains, np.cumsum(lengths) - lengths
        ) / math.log(10)
        scored = batch.drop_columns("symbols").append_column(
            "n_tokens", pa.array(lengths)
        )
        yield scored.append_column("gain", pa.array(doc_gains))
