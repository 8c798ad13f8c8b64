"""Build each page's hourly edit counts over a day, as a ``counts`` array with the latest hour first.

Bucket ``i`` at ``tick_ms`` covers ``(tick - (i + 1) hours, tick - i hours]``: buckets are end-inclusive
and aligned to the tick rather than to clock hours. Edits are pre-aggregated before the shuffle, so
heavily edited pages do not cause skew.
"""

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.series import count_active_buckets
from feedtide.functions.times import (
    HOUR,
    PROFILE_REFRESH_INTERVAL_MS,
    timestamp_literal,
    floor_to,
    tick_at_or_after,
)
from feedtide.operators.windows import drop_null_keys_and_timestamps
from feedtide.session import spread_by

PAGE_KEYS = ("channel", "page")
WINDOW_HOURS = 24
# A page is active if more than this many hourly buckets contain an edit.
ACTIVE_HOURS_THRESHOLD = 10


def page_panes(
    edits: DataFrame, step_ms: int = PROFILE_REFRESH_INTERVAL_MS
) -> DataFrame:
    """Count edits per page in each pane ``(tick_ms - step_ms, tick_ms]``."""
    tick_expr = f"{tick_at_or_after('timestamp', step_ms)} AS tick_ms"
    return (
        drop_null_keys_and_timestamps(edits, PAGE_KEYS)
        .groupBy(*exprs(*PAGE_KEYS, tick_expr))
        .count()
    )


def hourly_series(
    edits: DataFrame, as_of_ms: int, hours: int = WINDOW_HOURS, weight: str = "1"
) -> DataFrame:
    """Build the hourly series for every page edited in the ``hours`` up to ``as_of_ms``.

    ``weight`` is a SQL expression for the number of edits each row represents.
    """
    in_window = f"timestamp > {timestamp_literal(as_of_ms - hours * HOUR)} AND timestamp <= {timestamp_literal(as_of_ms)}"
    bucket_expr = f"({as_of_ms * 1000}L - unix_micros(timestamp)) div {HOUR * 1000}L"
    return (
        drop_null_keys_and_timestamps(edits, PAGE_KEYS)
        .filter(in_window)
        .selectExpr(*PAGE_KEYS, f"{bucket_expr} AS bucket", f"{weight} AS weight")
        .groupBy(*PAGE_KEYS)
        .agg(*exprs(f"{as_of_ms}L AS tick_ms", _bucket_sums(hours)))
    )


def filter_active_series(
    series: DataFrame, quiet_hours: int = ACTIVE_HOURS_THRESHOLD
) -> DataFrame:
    """Keep series with more than ``quiet_hours`` active hours, enough to compute a baseline."""
    return series.filter(f"{count_active_buckets('counts')} > {quiet_hours}")


def build_active_series_history(
    edits: DataFrame,
    slide_ms: int = PROFILE_REFRESH_INTERVAL_MS,
    hours: int = WINDOW_HOURS,
    quiet_hours: int = ACTIVE_HOURS_THRESHOLD,
) -> DataFrame:
    """Build the active series (see `filter_active_series`) at every multiple of ``slide_ms``.

    Pages with too few panes to ever be active are filtered out first. Ticks are then processed in blocks
    one window long. Each pane contributes to two blocks, so it is replicated twice instead of once per
    tick, and a group holds at most two windows of panes. Ticks a whole number of hours apart share
    buckets, so each series is sliced from one longer series per offset within the hour.
    """
    if HOUR % slide_ms:
        raise ValueError(f"The slide ({slide_ms} ms) must divide an hour.")
    window_ms = hours * HOUR
    panes_per_hour = HOUR // slide_ms
    block_end_expr = f"{floor_to('tick_ms', window_ms)} + {window_ms - slide_ms}L"
    pane_expr = f"struct(CAST((end_ms - tick_ms) div {slide_ms} AS INT) AS age, count)"
    blocks = (
        spread_by(page_panes(edits, slide_ms), *PAGE_KEYS)
        .selectExpr("*", "count(*) OVER (PARTITION BY channel, page) AS panes")
        .filter(f"panes > {quiet_hours}")
        .selectExpr(
            "*",
            f"explode(array({block_end_expr}, {block_end_expr} + {window_ms}L)) AS end_ms",
        )
        .groupBy(*PAGE_KEYS, "end_ms")
        .agg(*exprs(f"sort_array(collect_list({pane_expr})) AS sparse"))
        .filter(f"size(sparse) > {quiet_hours}")
    )
    zero_padding_expr = (
        "array_repeat(0L, pane.age - coalesce(get(sparse, n - 1).age + 1, 0))"
    )
    dense_expr = f"""flatten(transform(sparse, (pane, n) -> {zero_padding_expr} || array(pane.count)))
        || array_repeat(0L, {2 * hours * panes_per_hour} - element_at(sparse, -1).age)"""
    bucket_sum_expr = " + ".join(
        f"dense[age + {offset}]" for offset in range(panes_per_hour)
    )
    counts_expr = f"transform(sequence(phase, phase + {(2 * hours - 2) * panes_per_hour}, {panes_per_hour}), age -> {bucket_sum_expr})"
    extended_series = (
        blocks.selectExpr(*PAGE_KEYS, "end_ms", f"{dense_expr} AS dense")
        .selectExpr(
            "*",
            f"posexplode(transform(sequence(0, {panes_per_hour - 1}), phase -> {counts_expr})) AS (phase, counts)",
        )
        .selectExpr(*PAGE_KEYS, f"end_ms - phase * {slide_ms}L AS end_ms", "counts")
    )
    history = (
        filter_active_series(extended_series, quiet_hours)
        .selectExpr("*", f"explode(sequence(0, {hours - 1})) AS age")
        .selectExpr(
            *PAGE_KEYS,
            f"end_ms - age * {HOUR}L AS tick_ms",
            f"slice(counts, age + 1, {hours}) AS counts",
        )
    )
    return filter_active_series(history, quiet_hours)


def build_active_series_at_ticks(
    panes: DataFrame,
    ticks: range,
    hours: int = WINDOW_HOURS,
    quiet_hours: int = ACTIVE_HOURS_THRESHOLD,
) -> DataFrame:
    """Build the active series at each of ``ticks`` from `page_panes`, counting each pane only from its ``known_ms`` onward.

    Pages with too few panes are filtered out first. The remaining panes are exploded per tick after the
    shuffle and aggregated immediately, so the cost scales with the number of requested ticks.
    """
    first_tick_expr = f"greatest(tick_ms, known_ms, {ticks[0]}L)"
    last_tick_expr = f"least(tick_ms + {hours * HOUR - ticks.step}L, {ticks[-1]}L)"
    series = (
        spread_by(panes.filter(f"{first_tick_expr} <= {last_tick_expr}"), *PAGE_KEYS)
        .selectExpr("*", "count(*) OVER (PARTITION BY channel, page) AS panes")
        .filter(f"panes > {quiet_hours}")
        .selectExpr(
            "*",
            f"explode(sequence({first_tick_expr}, {last_tick_expr}, {ticks.step}L)) AS at_ms",
        )
        .selectExpr(
            *PAGE_KEYS,
            f"(at_ms - tick_ms) div {HOUR} AS bucket",
            "at_ms AS tick_ms",
            "count AS weight",
        )
        .groupBy(*PAGE_KEYS, "tick_ms")
        .agg(*exprs(_bucket_sums(hours)))
    )
    return filter_active_series(series, quiet_hours)


def explode_buckets(series: DataFrame) -> DataFrame:
    """Explode each series into one row per ``bucket``, including empty buckets."""
    return series.selectExpr(
        *PAGE_KEYS, "tick_ms", "posexplode(counts) AS (bucket, count)"
    ).selectExpr(
        *PAGE_KEYS, "bucket", f"tick_ms - bucket * {HOUR}L AS bucket_end_ms", "count"
    )


def _bucket_sums(hours: int) -> str:
    sums = ", ".join(
        f"sum(if(bucket = {bucket}, weight, 0))" for bucket in range(hours)
    )
    return f"array({sums}) AS counts"
