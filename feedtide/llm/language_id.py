"""Language identification that models each document as a mixture of languages.

Each language is a distribution over hashed byte n-grams, estimated from labelled documents. Texts are
split into short spans, each assumed to be monolingual. Expectation-maximisation (EM) fits the mixture
proportions, and forward selection adds languages for as long as the penalised likelihood improves.
A uniform background component absorbs text that matches no trained language.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from feedtide.llm.batches import (
    to_list_array,
    rebatch_by_size,
    byte_lengths,
    slice_by_size,
)
from feedtide.llm.corpus import text_or_empty

UNDETERMINED = "und"
PREDICTION_TYPE = (
    "lang string, score double, mixture array<struct<lang:string,share:double>>"
)

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SPAN_BYTES = 32
_SPANS_PER_BATCH = 1024
_CHUNK_BYTES = 1 << 20

# Uniform smoothing weight for each language, and the lower bound on a span's relative likelihood.
_SMOOTHING = 0.05
_SPAN_LIKELIHOOD_FLOOR = 1e-6
_TOLERANCE = 1e-4

# This byte never occurs in UTF-8, so it is safe for padding the last span of a text.
_PADDING_BYTE = 0xFF
_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageProfiles(NamedTuple):
    """Trained ``languages`` and n-gram bucket log-probabilities for each language and the uniform component."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_profiles(
    docs: DataFrame, max_languages: int = 256
) -> LanguageProfiles:
    """Train n-gram profiles on the full ``text`` of rows with a non-null ``lang``, including duplicate rows.

    The model has a fixed size per language, so ``max_languages`` bounds its total size; more labels
    raise a ValueError. Labels whose texts contain no letters are skipped.
    """
    labelled_docs = docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    ).filter("lang IS NOT NULL")
    labels = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"The documents are labelled with more than {max_languages} languages."
        )
    totals = (
        labelled_docs.mapInArrow(
            partial(_count_ngrams, labels=labels), "cell long, count long"
        )
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), _NUM_BUCKETS + 1))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts = counts[:, :_NUM_BUCKETS]
    trained_idx = np.flatnonzero(counts.any(axis=1))
    frequencies = counts[trained_idx] / counts[trained_idx].sum(axis=1, keepdims=True)
    smoothed = np.vstack(
        [
            (1 - _SMOOTHING) * frequencies + _SMOOTHING / _NUM_BUCKETS,
            np.full(_NUM_BUCKETS, 1 / _NUM_BUCKETS),
        ]
    )
    # N-grams that overlap padding map to an extra bucket, which adds zero to every component's score.
    log_probs = np.vstack([np.log(smoothed).T, np.zeros(len(smoothed))])
    return LanguageProfiles(
        [labels[i] for i in trained_idx], np.ascontiguousarray(log_probs, np.float32)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 2.0
) -> DataFrame:
    """Add a ``language`` struct column of `PREDICTION_TYPE`, computed only from the full ``text``.

    ``mixture`` lists the selected languages by descending share. Each one after the first must improve
    the log-likelihood by ``penalty`` times the log of the span count. ``lang`` is the language with the
    largest share, with ties broken by ascending name. ``score`` is that share times the language's
    probability relative to the unselected components; it is 0 if the text matches no trained language.

    Null texts and texts without letters are `UNDETERMINED` with score 0, as are all texts if no
    language was trained. Rows are scored independently, without a shuffle, so duplicates are preserved
    and empty input gives empty output. An existing ``language`` column is overwritten.
    """
    return docs.withColumn("language", _build_prediction_column(profiles, penalty))


def filter_by_language_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.5,
    penalty: float = 2.0,
) -> DataFrame:
    """Return the unmodified rows of ``docs`` whose `identify_languages` score exceeds ``min_score``.

    If no language was trained, texts cannot be scored and only those without letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    return docs.filter(_build_prediction_column(profiles, penalty)["score"] > min_score)


def fit_proportions(
    likelihoods: np.ndarray, span_counts: np.ndarray, component_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the components in ``component_mask``; return each document's proportions and log-likelihood.

    ``likelihoods`` has shape (spans, components), and ``span_counts`` gives the rows per document.
    Convergence is checked per document, so results don't depend on other documents in the batch.
    """
    proportions = component_mask / component_mask.sum(axis=1, keepdims=True)
    active_idx = np.arange(len(span_counts))
    active_likelihoods = likelihoods
    while len(active_idx):
        active_counts = span_counts[active_idx]
        responsibility = active_likelihoods * np.repeat(
            proportions[active_idx], active_counts, axis=0
        )
        responsibility /= responsibility.sum(axis=1, keepdims=True)
        updated = (
            _sum_per_document(responsibility, active_counts) / active_counts[:, None]
        )
        not_converged = (
            np.abs(updated - proportions[active_idx]).max(axis=1) > _TOLERANCE
        )
        proportions[active_idx] = updated
        active_idx = active_idx[not_converged]
        active_likelihoods = active_likelihoods[np.repeat(not_converged, active_counts)]
    mixture_likelihoods = (
        likelihoods * np.repeat(proportions, span_counts, axis=0)
    ).sum(axis=1)
    return proportions, _sum_per_document(np.log(mixture_likelihoods), span_counts)


def select_mixture(
    likelihoods: np.ndarray, span_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each document's mixture proportions after forward selection on penalised likelihood.

    Components are added in descending order of their share in the unrestricted mixture.
    """
    num_components = likelihoods.shape[1]
    unrestricted, _ = fit_proportions(
        likelihoods, span_counts, np.ones((len(span_counts), num_components))
    )
    ranks = np.argsort(np.argsort(-unrestricted, axis=1, kind="stable"), axis=1)
    best_proportions = np.zeros_like(unrestricted)
    best_scores = np.full(len(span_counts), -np.inf)
    active_idx = np.arange(len(span_counts))
    for mixture_size in range(1, num_components + 1):
        active_counts = span_counts[active_idx]
        proportions, scores = fit_proportions(
            likelihoods, active_counts, ranks[active_idx] < mixture_size
        )
        scores -= mixture_size * penalty * np.log1p(active_counts)
        improved = scores > best_scores[active_idx]
        active_idx = active_idx[improved]
        likelihoods = likelihoods[np.repeat(improved, active_counts)]
        best_proportions[active_idx], best_scores[active_idx] = (
            proportions[improved],
            scores[improved],
        )
        if not len(active_idx):
            break
    return best_proportions


def _build_prediction_column(profiles: LanguageProfiles, penalty: float) -> Column:
    @arrow_udf(PREDICTION_TYPE)
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts), _CHUNK_BYTES)
        return pa.concat_arrays(
            [_predict_batch(texts[chunk], profiles, penalty) for chunk in chunks]
        )

    return predict_language(text_or_empty())


def _predict_batch(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    data, span_counts = _normalise_and_pad(texts)
    log_likelihoods = np.concatenate(
        [
            profiles.log_probabilities.take(buckets, axis=0).sum(axis=0)
            for _, buckets in _iter_ngram_buckets(data)
        ]
    ).astype(np.float64)
    # Each byte is counted once per n-gram order, so divide by the number of orders.
    log_likelihoods = np.maximum(
        (log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        / len(_NGRAM_ORDERS),
        np.log(_SPAN_LIKELIHOOD_FLOOR),
    )
    shares = select_mixture(np.exp(log_likelihoods), span_counts, penalty)
    doc_log_likelihoods = _sum_per_document(log_likelihoods, span_counts)

    background_idx = len(profiles.languages)
    is_scorable = _has_letter(texts) & (background_idx > 0)
    lang_shares = (
        shares * (np.arange(background_idx + 1) < background_idx) * is_scorable[:, None]
    )
    fallback_idx = np.where(
        np.arange(background_idx + 1) < background_idx, doc_log_likelihoods, -np.inf
    ).argmax(axis=1)
    predicted_idx = np.where(
        is_scorable,
        np.where(lang_shares.any(axis=1), lang_shares.argmax(axis=1), fallback_idx),
        background_idx,
    )
    predicted_cells = (np.arange(len(texts)), predicted_idx)
    log_odds_against = (
        np.logaddexp.reduce(np.where(shares > 0, -np.inf, doc_log_likelihoods), axis=1)
        - doc_log_likelihoods[predicted_cells]
    )
    score = lang_shares[predicted_cells] * np.exp(-np.logaddexp(0, log_odds_against))

    labels = pa.array([*profiles.languages, UNDETERMINED])
    sort_order = np.argsort(-lang_shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(lang_shares, sort_order, axis=1)
    is_selected = sorted_shares > 0
    mixture_entries = pa.StructArray.from_arrays(
        [labels.take(sort_order[is_selected]), pa.array(sorted_shares[is_selected])],
        ["lang", "share"],
    )
    columns = [
        labels.take(predicted_idx),
        pa.array(np.minimum(score, 1)),
        to_list_array(mixture_entries, is_selected.sum(axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang", "score", "mixture"])


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], labels: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's non-zero n-gram counts, keyed by flattened (label, bucket) index."""
    counts = np.zeros(len(labels) * (_NUM_BUCKETS + 1), np.int64)
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        batch = batch.filter(_has_letter(batch["text"]))
        data, span_counts = _normalise_and_pad(batch["text"])
        label_idx = pc.index_in(
            batch["lang"], pa.array(labels, batch["lang"].type)
        ).to_numpy()
        label_offsets = np.repeat(
            label_idx.astype(np.int64) * (_NUM_BUCKETS + 1), span_counts
        )
        for span_slice, buckets in _iter_ngram_buckets(data):
            np.add.at(counts, (buckets + label_offsets[span_slice]).ravel(), 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _normalise_and_pad(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Normalise texts to lowercase, single-spaced words padded to whole spans; return the bytes and span counts."""
    pad_byte = bytes([_PADDING_BYTE])
    min_padding = max(_NGRAM_ORDERS) - 1
    padded = []
    for text in pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist():
        normalised = b" %b " % b" ".join(text.translate(_NON_LETTERS_TO_SPACES).split())
        padded.append(
            normalised
            + pad_byte * (min_padding + -(len(normalised) + min_padding) % _SPAN_BYTES)
        )
    return b"".join([*padded, pad_byte * min_padding]), np.array(
        [len(text) // _SPAN_BYTES for text in padded], np.int64
    )


def _iter_ngram_buckets(data: bytes) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (span slice, bucket matrix) batches; each column holds the buckets of the n-grams starting in one span."""
    num_spans = len(data) // _SPAN_BYTES
    byte_windows = np.ndarray(
        (_SPAN_BYTES, num_spans), "<u4", data, strides=(1, _SPAN_BYTES)
    )
    for start in range(0, num_spans, _SPANS_PER_BATCH):
        span_slice = slice(start, start + _SPANS_PER_BATCH)
        batch_windows = np.ascontiguousarray(byte_windows[:, span_slice])
        starts_in_text = batch_windows & 0xFF != _PADDING_BYTE
        buckets = []
        for order in _NGRAM_ORDERS:
            ngram = batch_windows & np.uint32((1 << 8 * order) - 1)
            within_text = starts_in_text & (ngram >> 8 * (order - 1) != _PADDING_BYTE)
            buckets.append(
                np.where(
                    within_text,
                    ngram * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS,
                    _NUM_BUCKETS,
                )
            )
        yield span_slice, np.concatenate(buckets)


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _sum_per_document(span_values: np.ndarray, span_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(span_values, np.cumsum(span_counts) - span_counts)
