"""Approximate aggregations using Spark's mergeable sketches. Tasks shuffle bounded-size sketches, not raw values."""

import math

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.times import DAY, HOUR, MINUTE, tick_after
from feedtide.operators.ordered import MAX_GROUP_ROWS, has_hot_key, with_preceding
from feedtide.operators.ranking import DEFAULT_TOP_K, top_k
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.windows import (
    explode_panes_to_windows,
    drop_null_keys_and_timestamps,
)
from feedtide.session import spread_by

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_REGISTER_BITS = 13
# Quantiles are looked up in a grid with this many intervals.
_QUANTILE_GRID_SIZE = 1000


def estimate_distinct_editors(
    edits: DataFrame, width_ms: int = HOUR, slide_ms: int = 10 * MINUTE
) -> DataFrame:
    """Return the exact ``count`` and approximate distinct ``editors`` and ``pages`` per channel and sliding window."""

    def hll_expr(column: str) -> str:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"

    panes = edits.groupBy(
        *exprs(f"{tick_after('timestamp', slide_ms)} AS tick_ms", "channel")
    ).agg(
        *exprs(
            "count(*) AS count",
            f"{hll_expr('username')} AS editors",
            f"{hll_expr('page')} AS pages",
        )
    )
    return (
        explode_panes_to_windows(panes, width_ms, slide_ms)
        .groupBy("tick_ms", "channel")
        .agg(
            *exprs(
                "sum(count) AS count",
                "hll_sketch_estimate(hll_union_agg(editors)) AS editors",
                "hll_sketch_estimate(hll_union_agg(pages)) AS pages",
            )
        )
    )


def find_heavy_hitter_pages(
    edits: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return all pages with at least ``min_share`` of their channel's ``total`` edits.

    No page below ``min_share - 2 * error`` is returned. ``estimate`` is within ``error * total`` of the
    true count, regardless of row order.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("The error must be positive and less than half the share.")
    max_pages = math.ceil(1 / (min_share - 2 * error))
    return (
        drop_null_keys_and_timestamps(edits, PAGE_KEYS)
        .groupBy("channel")
        .agg(
            *exprs(
                "count(*) AS total",
                f"approx_top_k(page, {max_pages}, {_required_counters(error)}) AS pages",
            )
        )
        .selectExpr("channel", "inline(pages) AS (page, estimate)", "total")
        .filter(f"estimate >= {min_share - error} * total")
    )


def leaderboard(
    events: DataFrame,
    k: int = DEFAULT_TOP_K,
    error: float = 0.0002,
    width_ms: int = DAY,
    slide_ms: int = HOUR,
) -> DataFrame:
    """Estimate the ``k`` most active users in each sliding window by merging per-pane sketches.

    ``estimate`` is off by at most ``error`` times the window's ``total``. If activity is so uniform that
    the sketch returns fewer than ``k`` users, the result is padded from ``k`` fallback usernames stored
    with each sketch, with an estimate of 1. The sketch is only guaranteed to return users above twice
    its own error bound, so it is sized for ``error / 2``.
    """
    num_counters = _required_counters(error / 2)
    # Each fallback is the minimum username in a hash bucket. Fallbacks are only needed when there are
    # thousands of users, enough to populate every bucket.
    fallback_cols = [f"spare_{bucket}" for bucket in range(k)]
    panes = (
        events.selectExpr(
            "username", "timestamp", f"pmod(xxhash64(username), {k}) AS bucket"
        )
        .groupBy(*exprs(f"{tick_after('timestamp', slide_ms)} AS tick_ms"))
        .agg(
            *exprs(
                "count(*) AS total",
                f"approx_top_k_accumulate(username, {num_counters}) AS summary",
            ),
            *exprs(
                *(
                    f"min(username) FILTER (WHERE bucket = {i}) AS {name}"
                    for i, name in enumerate(fallback_cols)
                )
            ),
        )
    )
    frequent_users = f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_counters})"
    fallback_users = (
        f"array_except(array_compact(array({', '.join(fallback_cols)})), users.item)"
    )
    padded_users = f"users || transform({fallback_users}, name -> struct(name AS item, 1L AS count))"
    counts = (
        spread_by(explode_panes_to_windows(panes, width_ms, slide_ms), "tick_ms")
        .groupBy("tick_ms")
        .agg(
            *exprs(
                "sum(total) AS total",
                f"{frequent_users} AS users",
                *(f"min({name}) AS {name}" for name in fallback_cols),
            )
        )
        .selectExpr("tick_ms", "total", f"inline({padded_users}) AS (username, count)")
    )
    return top_k(counts, "username", k, within=["tick_ms"]).selectExpr(
        "tick_ms", "rank", "username", "count AS estimate", "total"
    )


def compute_edit_gap_quantiles(
    edits: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    max_page_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Return, per channel, the number of ``gaps`` between consecutive page edits and their percentiles ``p<n>_ms``.

    Edits to a page with the same timestamp are aggregated before sorting. Their zero-length gaps are counted
    separately and offset the rank looked up among the nonzero gaps. The rank error is about 0.1%.
    """
    timestamp_counts = (
        drop_null_keys_and_timestamps(edits, PAGE_KEYS)
        .groupBy(*exprs(*PAGE_KEYS, "unix_millis(timestamp) AS time_ms"))
        .count()
    )
    block_span = (
        HOUR
        if has_hot_key(
            drop_null_keys_and_timestamps(edits, PAGE_KEYS), PAGE_KEYS, max_page_rows
        )
        else None
    )
    grid = ", ".join(
        f"{step / _QUANTILE_GRID_SIZE}D" for step in range(_QUANTILE_GRID_SIZE + 1)
    )

    def quantile_expr(percentile: int) -> str:
        rank = f"({percentile / 100}D * gaps - ties)"
        return f"if({rank} <= 0, 0, grid[CAST(round({_QUANTILE_GRID_SIZE} * {rank} / (gaps - ties)) AS INT)]) AS p{percentile}_ms"

    return (
        with_preceding(
            timestamp_counts,
            "previous_ms",
            "max",
            "time_ms",
            keys=PAGE_KEYS,
            position="time_ms",
            block_span=block_span,
        )
        .groupBy("channel")
        .agg(
            *exprs(
                "sum(count - 1) AS ties",
                "sum(count - 1) + count(previous_ms) AS gaps",
                f"approx_percentile(time_ms - previous_ms, array({grid}), {2 * _QUANTILE_GRID_SIZE}) AS grid",
            )
        )
        .filter("gaps > 0")
        .selectExpr("channel", "gaps", *map(quantile_expr, percentiles))
    )


def _required_counters(error: float) -> int:
    """Return the number of counters a frequent-items sketch needs, given error = 3.5 / slots and a 0.75 load factor."""
    return math.ceil(0.75 * 3.5 / error)
