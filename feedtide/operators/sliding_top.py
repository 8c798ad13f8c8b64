"""Top-k over sliding window counts at every tick, without materializing a row per item and tick.

Runs of constant count are split into blocks of ticks and sorted by count descending. In that order, a run
is in the top k at each of its ticks covered by fewer than k preceding runs. The only state is one counter
per tick in the block, so groups of any size are processed in constant memory.

An item outside the top k of a subset of its group cannot be in the top k of the whole group. The sweep
therefore runs twice, like a partial and a final aggregate: first within the existing partitions, then on
the remaining candidates after a shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.times import floor_to
from feedtide.operators.ordered import sessionize_intervals
from feedtide.operators.ranking import DEFAULT_TOP_K, top_k
from feedtide.operators.windows import explode_runs_to_ticks
from feedtide.session import spread_by

_TICKS_PER_BLOCK = 360


def top_k_per_tick(
    runs: DataFrame,
    item_col: str,
    slide_ms: int,
    k: int = DEFAULT_TOP_K,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each group's top ``k`` items and their ``rank`` at every ``tick_ms``.

    ``runs`` is the output of `compute_sliding_count_runs`.
    """
    top_counts = explode_runs_to_ticks(
        _trim_runs_to_top_k(runs, item_col, slide_ms, k, within), slide_ms
    )
    return top_k(top_counts, item_col, k, ["tick_ms", *within])


def find_top_k_intervals(
    runs: DataFrame,
    item_col: str,
    slide_ms: int,
    k: int = DEFAULT_TOP_K,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the maximal intervals ``from_ms``..``to_ms`` during which each item is in the top ``k``.

    ``runs`` is the output of `compute_sliding_count_runs`.
    """
    keys = [*within, item_col]
    top_runs = _trim_runs_to_top_k(runs, item_col, slide_ms, k, within)
    return (
        sessionize_intervals(
            top_runs, keys=keys, start="from_ms", end="to_ms", max_gap=slide_ms
        )
        .groupBy(*exprs(*keys, "run_start AS from_ms"))
        .agg(*exprs("max(to_ms) AS to_ms"))
    )


def _trim_runs_to_top_k(
    runs: DataFrame, item_col: str, slide_ms: int, k: int, within: Sequence[str]
) -> DataFrame:
    """Trim each run to the intervals in which its item is in the top ``k`` of its group."""
    block_ms = _TICKS_PER_BLOCK * slide_ms
    group_cols = [*within, "block"]
    segments = runs.selectExpr(
        "*",
        f"explode(sequence({floor_to('from_ms', block_ms)}, to_ms, {block_ms}L)) AS block",
    ).selectExpr(
        *group_cols,
        item_col,
        "count",
        f"CAST(greatest(from_ms - block, 0) div {slide_ms} AS SMALLINT) AS start",
        f"CAST(least((to_ms - block) div {slide_ms} + 1, {_TICKS_PER_BLOCK}) AS SMALLINT) AS stop",
    )

    def sweep_partitions(df: DataFrame) -> DataFrame:
        # Sort by hash first: group order doesn't matter, and hashes compare faster than strings.
        sorted_df = df.sortWithinPartitions(
            *exprs(
                f"xxhash64({', '.join(group_cols)})", *group_cols, "-count", item_col
            )
        )
        return sorted_df.mapInArrow(
            partial(_sweep_top_k, group=group_cols, k=k), segments.schema
        )

    return sweep_partitions(
        spread_by(sweep_partitions(segments), *group_cols)
    ).selectExpr(
        *within,
        item_col,
        "count",
        f"block + start * {slide_ms}L AS from_ms",
        f"block + (stop - 1) * {slide_ms}L AS to_ms",
    )


def _sweep_top_k(
    batches: Iterator[pa.RecordBatch], group: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Trim sorted segments ``[start, stop)`` to the ticks at which they rank in the top ``k``."""
    ticks = np.arange(_TICKS_PER_BLOCK, dtype=np.int16)[:, None]
    last_group_key, last_ranks = None, None
    for batch in batches:
        keys = batch.select(group)
        is_group_start = np.arange(batch.num_rows) == 0
        for column in keys.columns:
            is_group_start[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(
                zero_copy_only=False
            )
        group_starts = np.flatnonzero(is_group_start)

        # Each matrix has one row per tick and one column per segment.
        covers_tick = (ticks >= batch["start"].to_numpy()) & (
            ticks < batch["stop"].to_numpy()
        )
        ranks = covers_tick.cumsum(axis=1, dtype=np.int32)
        rank_offsets = ranks[:, group_starts] - covers_tick[:, group_starts]
        if keys[:1].to_pylist() == last_group_key:
            rank_offsets[:, 0] -= last_ranks
        ranks -= rank_offsets.repeat(
            np.diff(group_starts, append=batch.num_rows), axis=1
        )
        last_group_key = keys[-1:].to_pylist()
        last_ranks = ranks[:, -1]

        in_top_k = covers_tick & (ranks <= k)
        top_segments = np.flatnonzero(in_top_k.any(axis=0))
        segment_indices, boundaries = np.nonzero(
            np.diff(in_top_k[:, top_segments].T, prepend=False, append=False)
        )
        yield (
            batch.drop_columns(["start", "stop"])
            .take(top_segments[segment_indices[::2]])
            .append_column("start", pa.array(boundaries[::2], pa.int16()))
            .append_column("stop", pa.array(boundaries[1::2], pa.int16()))
        )
