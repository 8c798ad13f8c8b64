"""Arrow rebatching utilities that keep task memory usage independent of batch and group sizes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each totalling at most ``max_size`` excluding its last item."""
    return _slice_equal_runs((np.cumsum(sizes) - sizes) // max_size)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds roughly ``max_bytes`` of the given string or binary column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch[column]), max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, max_bytes: float = np.inf
) -> Iterator[pa.Table]:
    """Yield one table per run of rows with the same integer ``key``. Runs over ``max_bytes`` may be split.

    On a sorted partition, this replaces ``applyInArrow`` and avoids its per-group round trip.
    """
    buffer, buffered_bytes, current_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for row_slice in _slice_equal_runs(keys):
            if buffer and (
                keys[row_slice.start] != current_key or buffered_bytes > max_bytes
            ):
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            current_key = keys[row_slice.start]
    if buffer:
        yield pa.Table.from_batches(buffer)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, with 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )


def _slice_equal_runs(values: np.ndarray) -> Iterator[slice]:
    boundaries = [
        0,
        *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(),
        len(values),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries) if stop > start)
