"""Exact substring deduplication of a corpus, using run-length BWT indexes built in parallel.

An index of the whole corpus would not fit on one machine, so Spark co-locates only candidate matches.
Every window of the minimum length has an *anchor* (a minimizer): the minimum hash of its substrings of
a shorter length. Equal windows have equal anchors. Consecutive windows with the same anchor form a
*segment*. All segments of an anchor that occurs at least twice are shuffled to the same block, which is
therefore highly repetitive, and a `RunLengthBwtIndex` of the block finds their long matches. Hashes are
only used for routing; the index compares the actual bytes.

Each segment is reduced to at most two copies before the shuffle. A hot anchor with many distinct
segments, such as one at the boundary of a common passage, is split by recursing with longer anchors.
Every table here grows with the corpus, so no broadcast is forced. The smaller side of each join is
materialized first, which lets adaptive query execution (AQE) split skewed keys on the other side.

A passage of many short words can fall below the byte threshold. `find_shared_passages` detects these
as well, using word-level anchors and segments.
"""

import math
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    arrays_zip,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from feedtide.llm.batches import to_list_array, rebatch_by_size, byte_lengths
from feedtide.llm.corpus import (
    doc_key,
    let,
    build_lookup_table,
    restore_columns,
    stash_columns,
    text_or_empty,
)
from feedtide.llm.run_index import RunLengthBwtIndex
from feedtide.session import materialize, materialize_with_metrics, spread_by

SPANS_TYPE = "array<struct<start:long,end:long>>"

_WINDOWS_PER_BATCH = 1 << 16
_WORD_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)

# Adjacent segments overlap by almost a full window. For anchors with only a few segments, those in the same
# offset range (a few windows long) are assigned to the same block and indexed as a single string.
_SMALL_GROUP_SEGMENTS = 8
_WINDOWS_PER_RANGE = 4

_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    block_bytes: int = 1 << 19,
    max_segments: int = 1024,
) -> DataFrame:
    """Deduplicate substrings of ``text``, read as UTF-8 bytes, adding ``removed`` and ``kept`` columns.

    A byte is removed if it is part of a ``min_length``-byte substring that also occurs elsewhere in the
    input, in the same document or another. All occurrences are removed. ``removed`` lists the maximal
    removed ranges as `SPANS_TYPE`, end-exclusive. ``kept`` holds the remaining bytes. A range boundary
    can split a multi-byte character, so use ``make_valid_utf8`` to convert it back to text.

    Null text is treated as empty, and text shorter than ``min_length`` is left intact. Duplicate rows
    match each other regardless of their IDs. Existing ``removed`` and ``kept`` columns are overwritten,
    and empty input returns an empty result. ``block_bytes`` (the size of each index) and ``max_segments``
    (the threshold above which an anchor is split) do not affect the result.
    """
    if min_length < 1:
        raise ValueError("A repeat must be at least one byte long.")
    data = text_or_empty().cast("binary")
    strings = docs.select(doc_key(docs).alias("key"), data.alias("data"))
    anchor_lengths = sorted(
        {math.ceil(min_length * fraction) for fraction in (1 / 4, 7 / 8, 1)}
    )
    duplicate_spans = _find_duplicate_spans(
        strings, min_length, anchor_lengths, block_bytes, max_segments
    )
    with_spans = stash_columns(docs, key=doc_key(docs)).join(
        duplicate_spans, "key", "left"
    )
    with_spans = with_spans.withColumn(
        "removed", coalesce("spans", array().cast(SPANS_TYPE))
    )
    remaining_bytes = let(
        data, lambda text_bytes: _remove_spans(text_bytes, col("removed"))
    )
    return restore_columns(with_spans, docs.columns, ["removed"]).withColumn(
        "kept", remaining_bytes
    )


def find_shared_passages(docs: DataFrame, min_words: int = 51) -> DataFrame:
    """Return one row per document that shares ``min_words`` consecutive words with another row.

    ``doc`` is the document's `doc_key`. ``passages`` lists the maximal shared ranges as `SPANS_TYPE`, in
    zero-based, end-exclusive word offsets, and ``n_shared_words`` is their total length.

    Words are split on ASCII whitespace, and word sequences are compared by 64-bit hash. Repetition within a
    single document is ignored. Duplicate rows match each other and produce a single output row.
    Null text is treated as empty, and empty input returns an empty result.
    """
    if min_words < 1:
        raise ValueError("A passage must be at least one word long.")
    strings = docs.select(
        doc_key(docs).alias("key"), text_or_empty().cast("binary").alias("data")
    )
    occurrences = _find_candidate_segments(
        strings, min_words, math.ceil(min_words / 4), _hash_words
    )
    # Duplicate rows have the same key, so they show up as a repeated offset.
    is_shared = (F.min("key") != F.max("key")) | (count("*") > count_distinct("offset"))
    segments = materialize(
        occurrences.groupBy("anchor", "digest")
        .agg(
            is_shared.alias("shared"),
            F.min(struct("key", "offset", "size")).alias("place"),
        )
        .select(
            "anchor",
            "digest",
            "shared",
            "place.*",
            xxhash64("place.key").alias("origin"),
        ),
        "word-segments",
    )
    full_overlaps = segments.filter("shared").select(
        "anchor", "digest", lit(0).alias("start"), col("size").alias("end")
    )
    return _merge_spans_by_key(
        occurrences,
        full_overlaps.unionByName(_find_partial_overlaps(strings, segments, min_words)),
    ).select(
        col("key").alias("doc"),
        "key.doc_id",
        col("spans").alias("passages"),
        aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_shared_words"),
    )


def _find_partial_overlaps(
    strings: DataFrame, segments: DataFrame, min_words: int
) -> DataFrame:
    """Return the shared word range (``start``, ``end``) of each segment that is only partially shared.

    An anchor is exploded into individual windows only if it occurs in multiple rows and has a segment not
    flagged ``shared``. All windows of a segment overlap, so the shared ones form a single range.
    """
    in_multiple_rows = bool_or("shared") | (F.min("origin") != F.max("origin"))
    anchors = (
        segments.groupBy("anchor")
        .agg((in_multiple_rows & ~bool_and("shared")).alias("open"))
        .filter("open")
    )
    slices_by_key = materialize(
        segments.join(materialize(anchors, "open-anchors"), "anchor", "left_semi")
        .groupBy("key")
        .agg(
            collect_list(
                struct("offset", "size", "anchor", "digest", "shared", "origin")
            ).alias("cuts")
        ),
        "word-cuts",
    )
    texts = strings.join(
        build_lookup_table(slices_by_key.select("key"), "cut-keys"), "key", "left_semi"
    )
    hashed_segments = texts.join(slices_by_key, "key").mapInArrow(
        partial(_hash_windows, min_words=min_words),
        "offset long, size long, anchor long, digest long, shared boolean, origin long, windows array<long>",
    )
    windows = materialize(hashed_segments, "word-windows").select(
        "*", posexplode("windows").alias("start", "window")
    )
    shared_windows = (
        windows.groupBy("anchor", "window")
        .agg(in_multiple_rows.alias("common"))
        .filter("common")
    )
    return (
        windows.filter("NOT shared")
        .join(
            materialize(shared_windows, "common-windows"),
            ["anchor", "window"],
            "left_semi",
        )
        .groupBy("anchor", "digest")
        .agg(F.min("start").alias("start"), (F.max("start") + min_words).alias("end"))
    )


def _find_duplicate_spans(
    strings: DataFrame,
    min_length: int,
    anchor_lengths: Sequence[int],
    block_bytes: int,
    max_segments: int,
) -> DataFrame:
    """Return the duplicate ``spans`` for each ``key`` whose ``data`` contains a duplicate substring."""
    anchor_length, *remaining_lengths = anchor_lengths
    occurrences = _find_candidate_segments(strings, min_length, anchor_length)
    segments, metrics = materialize_with_metrics(
        _deduplicate_segments(
            strings,
            occurrences,
            min_length,
            max_segments if remaining_lengths else math.inf,
        ),
        "segments",
        "nvl(sum(length(data) * copies), 1) AS bytes",
        "count_if(crowded) AS crowded",
    )
    block_id = pmod("home", lit(math.ceil(metrics["bytes"] / block_bytes)))
    ranges = (
        spread_by(segments.filter("NOT crowded").withColumn("block", block_id), "block")
        .dropDuplicates(["block", "anchor", "digest"])
        .groupBy("block")
        .applyInArrow(
            lambda table: _find_block_duplicates(table, min_length),
            "anchor long, digest long, start long, end long",
        )
    )
    if metrics["crowded"]:
        skewed_segments = segments.filter("crowded").select(
            struct("anchor", "digest").alias("key"),
            explode(array_repeat("data", "copies")).alias("data"),
        )
        skewed_spans = _find_duplicate_spans(
            skewed_segments, min_length, remaining_lengths, block_bytes, max_segments
        )
        ranges = ranges.union(
            skewed_spans.select("key.anchor", "key.digest", inline("spans"))
        )
    return _merge_spans_by_key(occurrences, ranges)


def _merge_spans_by_key(occurrences: DataFrame, ranges: DataFrame) -> DataFrame:
    """Shift segment-relative ranges by each occurrence's offset and merge them into ``spans`` per ``key``."""
    absolute_ranges = occurrences.join(
        materialize(ranges, "segment-ranges"), ["anchor", "digest"]
    ).select(
        "key",
        struct(
            *((col("offset") + col(bound)).alias(bound) for bound in ("start", "end"))
        ).alias("range"),
    )
    merged = (
        absolute_ranges.groupBy("key")
        .agg(collect_set("range").alias("ranges"))
        .select("key", _merge_ranges("ranges"))
    )
    return materialize(merged, "repeated-spans")


def _find_candidate_segments(
    strings: DataFrame, min_length: int, anchor_length: int, units: Callable = bytes
) -> DataFrame:
    """Return ``key``, ``offset``, ``size``, ``anchor`` and ``digest`` for segments whose anchor occurs at least twice.

    Lengths and offsets are measured in ``units``: bytes by default, or words with `_hash_words`.
    """
    key_type = strings.schema["key"].dataType.simpleString()
    occurrences = materialize(
        strings.filter(length("data") >= min_length).mapInArrow(
            partial(
                _segment_batches,
                min_length=min_length,
                anchor_length=anchor_length,
                units=units,
            ),
            f"key {key_type}, offset long, size long, anchor long, digest long, sightings long",
        ),
        "segment-places",
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("sightings").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    candidates = occurrences.join(
        materialize(shared_anchors, "shared-anchors"), "anchor", "left_semi"
    )
    return materialize(candidates.drop("sightings"), "shared-places")


def _deduplicate_segments(
    strings: DataFrame, occurrences: DataFrame, min_length: int, max_segments: float
) -> DataFrame:
    """Extract each segment's ``data`` from its first occurrence (``origin``, ``offset``), capping ``copies`` at 2.

    Segments with the same anchor have the same skew flag (``crowded``) and block partitioning key (``home``).
    """
    distinct_segments = materialize(
        occurrences.groupBy("anchor", "digest").agg(
            least(count("*"), lit(2)).cast("int").alias("copies"),
            F.min(struct("key", "offset", "size")).alias("place"),
        ),
        "distinct-segments",
    )
    locality_key = F.min(
        struct(
            "place.key", floor(col("place.offset") / (_WINDOWS_PER_RANGE * min_length))
        )
    )
    anchors = distinct_segments.groupBy("anchor").agg(
        (count("*") > max_segments).alias("crowded"),
        when(count("*") <= _SMALL_GROUP_SEGMENTS, xxhash64(locality_key))
        .otherwise(xxhash64("anchor"))
        .alias("home"),
    )
    slice_struct = struct(
        "place.offset", "place.size", "anchor", "digest", "copies", "crowded", "home"
    )
    slices_by_key = materialize(
        distinct_segments.join(materialize(anchors, "anchors"), "anchor")
        .groupBy("place.key")
        .agg(sort_array(collect_list(slice_struct)).alias("cuts")),
        "segment-cuts",
    )

    def extract_segments(data: Column) -> Column:
        return transform(
            "cuts",
            lambda seg: seg.withField(
                "data", substring(data, seg["offset"] + 1, seg["size"])
            ),
        )

    return strings.join(slices_by_key, "key").select(
        xxhash64("key").alias("origin"), inline(let(col("data"), extract_segments))
    )


def _merge_ranges(ranges_col: str) -> Column:
    """Merge overlapping or adjacent ranges by sorting starts and ends independently and finding the gaps."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    bounds = struct(
        sort_array(f"{ranges_col}.start").alias("starts"),
        sort_array(f"{ranges_col}.end").alias("ends"),
    )
    return let(bounds, merge).alias("spans")


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted spans from ``data``. Parts are cast to string, unvalidated, as ``array_join`` requires strings."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data).cast("long"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _find_block_duplicates(segments: pa.Table, min_length: int) -> pa.Table:
    """Find the duplicate ranges in a block. Windows are numbered consecutively to map matches back to segments."""
    segments = segments.sort_by([("origin", "ascending"), ("offset", "ascending")])
    origin, offset, copies = (
        segments[name].to_numpy() for name in ("origin", "offset", "copies")
    )
    data = segments["data"].to_pylist()
    window_counts = byte_lengths(segments["data"]) - min_length + 1
    first_window = np.cumsum(window_counts) - window_counts
    group_keys = np.array(
        [
            origin,
            offset - first_window,
            offset // (_WINDOWS_PER_RANGE * min_length),
            copies,
        ]
    )
    group_starts = np.flatnonzero(
        np.append(True, (group_keys[:, 1:] != group_keys[:, :-1]).any(axis=0))
    )
    merged_strings = [
        b"".join(
            [
                data[group_start],
                *(
                    next_segment[min_length - 1 :]
                    for next_segment in data[group_start + 1 : group_end]
                ),
            ]
        )
        for group_start, group_end in pairwise([*group_starts, len(data)])
    ]
    duplicates = [
        string
        for string, group_start in zip(merged_strings, group_starts)
        if copies[group_start] > 1
    ]

    matches = np.array(
        RunLengthBwtIndex(merged_strings + duplicates).long_matches(min_length)
    )
    string_ids, starts, ends = matches[:, matches[0] < len(merged_strings)]
    window_start, window_end = first_window[group_starts[string_ids]] + [
        starts,
        ends - min_length + 1,
    ]
    first_segment = first_window.searchsorted(window_start, "right") - 1
    stop_segment = first_window.searchsorted(window_end)
    match_idx = np.repeat(np.arange(len(window_start)), stop_segment - first_segment)
    segment_idx = (
        first_segment[match_idx]
        + np.arange(len(match_idx))
        - match_idx.searchsorted(match_idx)
    )
    start = np.maximum(window_start[match_idx] - first_window[segment_idx], 0)
    end = (
        np.minimum(
            window_end[match_idx] - first_window[segment_idx],
            window_counts[segment_idx],
        )
        + min_length
        - 1
    )
    matched_segments = segments.select(["anchor", "digest"]).take(segment_idx)
    return matched_segments.append_column("start", pa.array(start)).append_column(
        "end", pa.array(end)
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "data", 4 << 20):
        windows = []
        for data, slices in zip(batch["data"].to_pylist(), batch["cuts"]):
            hashes = _compute_rolling_hashes(_hash_words(data), min_words)
            offsets, sizes = (
                slices.values.field(name).to_numpy() for name in ("offset", "size")
            )
            windows += [
                hashes[start:stop]
                for start, stop in zip(offsets, offsets + sizes - min_words + 1)
            ]
        windows_array = to_list_array(
            np.concatenate(windows), np.array(list(map(len, windows)))
        )
        yield pa.RecordBatch.from_struct_array(batch["cuts"].flatten()).append_column(
            "windows", windows_array
        )


def _segment_batches(
    batches: Iterator[pa.RecordBatch],
    min_length: int,
    anchor_length: int,
    units: Callable,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "data", 4 << 20):
        row_indices, segment_chunks = [], []
        for row_idx, data in enumerate(map(units, batch["data"].to_pylist())):
            for start in range(0, len(data) - min_length + 1, _WINDOWS_PER_BATCH):
                segment_chunks.append(
                    _compute_segments(
                        data[start : start + _WINDOWS_PER_BATCH + min_length - 1],
                        min_length,
                        anchor_length,
                    )
                )
                segment_chunks[-1][0] += start
                row_indices.append(row_idx)
        if not segment_chunks:
            continue
        keys = batch["key"].take(
            np.repeat(row_indices, [chunk.shape[1] for chunk in segment_chunks])
        )
        yield pa.record_batch(
            [keys, *np.hstack(segment_chunks)],
            ["key", "offset", "size", "anchor", "digest", "sightings"],
        )


def _compute_segments(
    data: bytes | np.ndarray, min_length: int, anchor_length: int
) -> np.ndarray:
    """Return an array with one column per segment: offset, size, anchor, digest and anchor count in ``data``.

    The count detects repeats within a single segment, as in periodic text. Segments are at most two windows long.
    """
    unit_hashes = (
        _BYTE_HASHES.take(np.frombuffer(data, np.uint8))
        if isinstance(data, bytes)
        else data
    )
    hashes = _compute_rolling_hashes(unit_hashes, anchor_length)
    minimizers = _slide(
        hashes,
        min_length - anchor_length + 1,
        lambda left, right, _: np.minimum(left, right),
    )
    boundaries = [
        0,
        *(np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist(),
        len(minimizers),
    ]
    starts = [
        start
        for first, stop in zip(boundaries, boundaries[1:])
        for start in range(first, stop, min_length)
    ]
    segments = [
        data[start : stop + min_length - 1]
        for start, stop in zip(starts, [*starts[1:], len(minimizers)])
    ]
    anchors = minimizers[starts]
    candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
    anchor_counts = candidate_hashes.searchsorted(
        anchors, "right"
    ) - candidate_hashes.searchsorted(anchors)
    digests = np.array(list(map(xxh3_64_intdigest, segments)), np.uint64).view(np.int64)
    return np.array(
        [starts, list(map(len, segments)), anchors, digests, anchor_counts], np.int64
    )


def _hash_words(data: bytes) -> np.ndarray:
    """Hash each word. Long text is tokenized in chunks to avoid holding all of its words in memory."""
    words = chain.from_iterable(
        chunk[0].split() for chunk in _WORD_CHUNK_PATTERN.finditer(data)
    )
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64)


def _compute_rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a rolling hash over each window of ``window_size`` consecutive hashes."""

    def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        return left * np.uint64(pow(_HASH_BASE, step, 1 << 64)) + right

    return _slide(hashes, window_size, combine_hashes).view(np.int64)


def _slide(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values by combining sub-windows at doubling offsets."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:], step)
        current_size = current_size + step
    return values
