"""Counts over sliding windows ``[tick - width, tick)``. Rows with a null key are not counted."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import exprs, over
from feedtide.functions.times import timestamp_literal, tick_after, tick_at_or_after
from feedtide.session import spread_by

_TICKS_PER_TASK = 100_000


def count_in_window(
    df: DataFrame, keys: Sequence[str], as_of_ms: int, width_ms: int
) -> DataFrame:
    """Count rows per key in the window ending at ``as_of_ms``."""
    in_window = f"timestamp >= {timestamp_literal(as_of_ms - width_ms)} AND timestamp < {timestamp_literal(as_of_ms)}"
    return (
        drop_null_keys_and_timestamps(df, keys).filter(in_window).groupBy(*keys).count()
    )


def count_by_pane(df: DataFrame, keys: Sequence[str], step_ms: int) -> DataFrame:
    """Count rows per key in tumbling windows (panes), each identified by its end time ``tick_ms``."""
    bucketed = drop_null_keys_and_timestamps(df, keys).selectExpr(
        f"{tick_after('timestamp', step_ms)} AS tick_ms", *keys
    )
    return bucketed.groupBy("tick_ms", *keys).count()


def sum_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum partial counts per key."""
    return counts.groupBy(*keys).agg(*exprs("sum(count) AS count"))


def explode_panes_to_windows(
    panes: DataFrame, width_ms: int, slide_ms: int
) -> DataFrame:
    """Explode each pane into one row per window containing it, identified by the window's ``tick_ms``.

    Suitable for windows spanning a few panes; for longer windows use `compute_sliding_count_runs`.
    """
    _validate_window_width(width_ms, slide_ms)
    ticks_expr = f"sequence(tick_ms, tick_ms + {width_ms - slide_ms}L, {slide_ms}L)"
    return panes.selectExpr(f"explode({ticks_expr}) AS tick_ms", "* EXCEPT (tick_ms)")


def compute_sliding_count_runs(
    df: DataFrame, keys: Sequence[str], width_ms: int, slide_ms: int
) -> DataFrame:
    """Return each key's sliding window counts as maximal runs ``from_ms``..``to_ms`` of constant ``count`` > 0.

    Spark's built-in sliding window duplicates each row per window: 8,640 times for a one-day window with a
    ten-second slide. Instead, each pane emits one delta on entering the window and one on leaving, and a
    running sum gives the count. Even a hot key contributes at most one pane per tick to that sum.
    """
    _validate_window_width(width_ms, slide_ms)
    deltas = spread_by(count_by_pane(df, keys, slide_ms), *keys).selectExpr(
        *keys,
        f"xxhash64({', '.join(keys)}) AS key_hash",
        f"stack(2, tick_ms, count, tick_ms + {width_ms}L, -count) AS (from_ms, change)",
    )
    # Sort by hash first: key order doesn't matter, and hashes compare faster than strings.
    over_clause = partial(over, ["key_hash", *keys], "from_ms")
    # At most one pane enters and one leaves per tick. The last delta starts a new run, unless the two cancel out.
    is_last_at_tick = f"NOT lead(from_ms) {over_clause()} <=> from_ms"
    cancels_out = f"lag(from_ms) {over_clause()} <=> from_ms AND lag(change) {over_clause()} = -change"
    return (
        deltas.selectExpr(
            "*",
            f"sum(change) {over_clause('ROWS UNBOUNDED PRECEDING')} AS count",
            f"{is_last_at_tick} AND NOT ({cancels_out}) AS starts_run",
        )
        .filter("starts_run")
        .selectExpr(
            *keys,
            "from_ms",
            f"lead(from_ms) {over_clause()} - {slide_ms}L AS to_ms",
            "count",
        )
        .filter("count > 0")
    )


def explode_runs_to_ticks(runs: DataFrame, slide_ms: int) -> DataFrame:
    """Explode each run into one row per ``tick_ms``."""
    ticks_expr = f"explode(sequence(from_ms, to_ms, {slide_ms}L)) AS tick_ms"
    return runs.selectExpr(ticks_expr, "* EXCEPT (from_ms, to_ms)")


def count_at_ticks(
    panes: DataFrame, keys: Sequence[str], width_ms: int, ticks: range
) -> DataFrame:
    """Return each key's positive ``count`` at each of ``ticks``, counting a pane only from its ``known_ms`` onward."""
    active_intervals = panes.selectExpr(
        *keys,
        "count",
        f"greatest(tick_ms, known_ms, {ticks[0]}L) AS enters",
        f"least(tick_ms + {width_ms}L, {ticks[-1] + ticks.step}L) AS leaves",
    ).filter("enters < leaves")
    deltas = active_intervals.selectExpr(
        *keys, "stack(2, enters, count, leaves, -count) AS (from_ms, count)"
    )
    over_clause = over(keys, "from_ms")
    runs = spread_by(sum_counts(deltas, [*keys, "from_ms"]), *keys).selectExpr(
        *keys,
        "from_ms",
        f"lead(from_ms) {over_clause} - {ticks.step}L AS to_ms",
        f"sum(count) {over_clause} AS count",
    )
    return explode_runs_to_ticks(runs.filter("count > 0"), ticks.step)


def create_tick_table(spark: SparkSession, ticks: range) -> DataFrame:
    """Create a DataFrame with the given ticks in a ``tick_ms`` column."""
    return spark.range(
        ticks.start, ticks.stop, ticks.step, len(ticks) // _TICKS_PER_TASK + 1
    ).toDF("tick_ms")


def generate_spanning_ticks(df: DataFrame, step_ms: int) -> DataFrame:
    """Generate every ``tick_ms`` from the first tick after the earliest row through the first after the latest."""
    stride_ms = step_ms * _TICKS_PER_TASK
    return explode_runs_to_ticks(
        df.selectExpr(
            f"{tick_after('min(timestamp)', step_ms)} AS first_ms",
            f"{tick_after('max(timestamp)', step_ms)} AS last_ms",
        )
        .selectExpr(
            f"explode(sequence(first_ms, last_ms, {stride_ms}L)) AS from_ms", "last_ms"
        )
        .selectExpr(
            "from_ms", f"least(from_ms + {stride_ms - step_ms}L, last_ms) AS to_ms"
        )
        .transform(spread_by, "from_ms"),
        step_ms,
    )


def compute_late_corrections(
    df: DataFrame, keys: Sequence[str], width_ms: int, slide_ms: int
) -> DataFrame:
    """Return the windows whose count changed after their tick because of late-arriving rows.

    ``published`` counts the rows that had landed by the tick, ``corrected`` counts all rows, and
    ``settled_ms`` is the latest landing time.
    """
    # Pre-aggregate: rows in a pane that became visible at the same tick affect every window identically.
    visible_tick = tick_at_or_after("landed_at", slide_ms)
    arrivals = (
        drop_null_keys_and_timestamps(df, keys)
        .groupBy(
            *exprs(
                *keys,
                f"{tick_after('timestamp', slide_ms)} AS tick_ms",
                f"{visible_tick} AS visible_ms",
            )
        )
        .agg(*exprs("count(*) AS count", "unix_millis(max(landed_at)) AS landed_ms"))
    )
    return (
        explode_panes_to_windows(arrivals, width_ms, slide_ms)
        .groupBy("tick_ms", *keys)
        .agg(
            *exprs(
                "sum(if(visible_ms <= tick_ms, count, 0)) AS published",
                "sum(count) AS corrected",
                "max(landed_ms) AS settled_ms",
            )
        )
        .filter("published < corrected")
    )


def compute_late_arrival_rates(
    df: DataFrame, keys: Sequence[str], thresholds_ms: Sequence[int]
) -> DataFrame:
    """Return the late-arrival rate per key and lateness threshold ``wait_ms``.

    ``later`` is the number of rows delayed beyond the threshold, and ``share`` is its fraction of ``count``.
    """
    delays = drop_null_keys_and_timestamps(df, keys).selectExpr(
        *keys, "unix_millis(landed_at) - unix_millis(timestamp) AS delay_ms"
    )
    late_counts = ", ".join(
        f"struct({wait_ms}L AS wait_ms, count_if(delay_ms > {wait_ms}) AS later)"
        for wait_ms in thresholds_ms
    )
    return (
        delays.groupBy(*keys)
        .agg(*exprs(f"array({late_counts}) AS waits", "count(*) AS count"))
        .selectExpr(*keys, "inline(waits)", "count")
        .selectExpr("*", "later / count AS share")
    )


def drop_null_keys_and_timestamps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null timestamp or a null in any key column."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in [*keys, "timestamp"])
    )


def _validate_window_width(width_ms: int, slide_ms: int) -> None:
    if slide_ms <= 0 or width_ms <= 0 or width_ms % slide_ms:
        raise ValueError(
            f"The width ({width_ms} ms) must be a multiple of the slide ({slide_ms} ms)."
        )
