"""Detect bursts: sessions of closely spaced edits on one page.

Panes are as wide as the maximum session gap, so a page's edits within one pane always belong to the
same session. Edits are therefore pre-aggregated by pane before sorting, and editors are tracked per
pane, separately from sessions. Both partial results can be merged in any order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.times import MINUTE, floor_to
from feedtide.operators.ordered import sessionize_intervals
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.windows import drop_null_keys_and_timestamps

MAX_SESSION_GAP_MS = 10 * MINUTE
# A session is a burst if it has more edits than this.
BURST_EDIT_THRESHOLD = 10


def build_partial_sessions(
    edits: DataFrame, max_gap_ms: int = MAX_SESSION_GAP_MS
) -> DataFrame:
    """Aggregate edits into one partial session per page and pane, with ``from_ms``, ``to_ms`` and ``count``."""
    session_aggs = (
        "unix_millis(min(timestamp)) AS from_ms",
        "unix_millis(max(timestamp)) AS to_ms",
        "count(*) AS count",
    )
    return (
        _assign_panes(edits, max_gap_ms)
        .groupBy(*PAGE_KEYS, "pane_ms")
        .agg(*exprs(*session_aggs))
        .drop("pane_ms")
    )


def get_pane_editors(
    edits: DataFrame, max_gap_ms: int = MAX_SESSION_GAP_MS
) -> DataFrame:
    """Return one row per edit with its page, pane start (``pane_ms``) and editor."""
    return _assign_panes(edits, max_gap_ms).select(*PAGE_KEYS, "pane_ms", "username")


def merge_sessions(
    sessions: DataFrame,
    max_gap_ms: int = MAX_SESSION_GAP_MS,
    keys: Sequence[str] = PAGE_KEYS,
    *extra_aggs: str,
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``max_gap_ms`` apart, computing any ``extra_aggs``."""
    return (
        sessionize_intervals(
            sessions, keys=keys, start="from_ms", end="to_ms", max_gap=max_gap_ms
        )
        .groupBy(*exprs(*keys, "run_start AS from_ms"))
        .agg(*exprs("max(to_ms) AS to_ms", "sum(count) AS count", *extra_aggs))
    )


def detect_bursts(
    sessions: DataFrame,
    pane_editors: DataFrame,
    max_gap_ms: int = MAX_SESSION_GAP_MS,
    edit_threshold: int = BURST_EDIT_THRESHOLD,
) -> DataFrame:
    """Return the merged sessions that exceed ``edit_threshold``, with their number of distinct ``editors``."""
    panes_expr = f"explode(sequence({floor_to('from_ms', max_gap_ms)}, to_ms, {max_gap_ms}L)) AS pane_ms"
    return (
        sessions.filter(f"count > {edit_threshold}")
        .selectExpr("*", panes_expr)
        .join(pane_editors, [*PAGE_KEYS, "pane_ms"])
        .groupBy(*PAGE_KEYS, "from_ms", "to_ms", "count")
        .agg(*exprs("count(DISTINCT username) AS editors"))
    )


def _assign_panes(edits: DataFrame, max_gap_ms: int) -> DataFrame:
    return drop_null_keys_and_timestamps(edits, PAGE_KEYS).selectExpr(
        "*", f"{floor_to('unix_millis(timestamp)', max_gap_ms)} AS pane_ms"
    )
