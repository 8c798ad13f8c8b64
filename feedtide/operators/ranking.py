"""Rank items by descending ``count``. Ties are broken by ascending code point order, so ranks are unique."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedtide.functions import exprs, over
from feedtide.operators.ordered import number_rows
from feedtide.session import materialize, materialize_with_metrics

# Number of pages, editors or members in a published ranking.
DEFAULT_TOP_K = 20
# Number of channels shown in the console.
CONSOLE_TOP_K = 10

_RANK_COMPARISON_SHARDS = 16


def rank_all(counts: DataFrame, item_col: str) -> DataFrame:
    """Add ``rank`` to every row."""
    counts, metrics = materialize_with_metrics(counts, "counts", "count(*) AS rows")
    return number_rows(
        counts, "rank", keys=[], order=["-count", item_col], row_count=metrics["rows"]
    )


def top_k(
    counts: DataFrame, item_col: str, k: int = DEFAULT_TOP_K, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark also applies the limit before the shuffle, so each task sends at most ``k`` rows per group.
    """
    if not within:
        sorted_entries_expr = f"sort_array(collect_list(struct(-count, {item_col}, struct(*) AS entry))).entry"
        return (
            counts.orderBy(*exprs("-count", item_col))
            .limit(k)
            .selectExpr(f"{sorted_entries_expr} AS entries")
            .selectExpr("posexplode(entries) AS (position, entry)")
            .selectExpr("entry.*", "position + 1L AS rank")
        )
    return (
        counts.selectExpr(
            "*", f"row_number() {over(within, f'count DESC, {item_col}')} AS rank"
        )
        .filter(f"rank <= {k}")
        .selectExpr("* EXCEPT (rank)", "CAST(rank AS BIGINT) AS rank")
    )


def compute_rank_changes(
    counts: DataFrame,
    item_col: str,
    step_ms: int,
    k: int = DEFAULT_TOP_K,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` per ``tick_ms``, with ``previous_count`` and ``previous_rank`` from one step earlier.

    The previous rank may be outside the top ``k``. To avoid sorting whole groups, a sharded join counts
    the rows that ranked at or above each of the current top ``k`` items.
    """
    group_keys = ["tick_ms", *within]
    counts = materialize(counts, "counts")
    top_items = materialize(top_k(counts, item_col, k, group_keys), "leaders")
    previous_counts = (
        top_items.selectExpr(f"tick_ms - {step_ms}L AS tick_ms", *within, item_col)
        .join(counts, [*group_keys, item_col])
        .selectExpr(
            "*", f"explode(sequence(0L, {_RANK_COMPARISON_SHARDS - 1}L)) AS shard"
        )
    )
    sharded_counts = counts.selectExpr(
        *group_keys,
        f"{item_col} AS rival",
        "count AS rival_count",
        f"pmod(xxhash64({item_col}), {_RANK_COMPARISON_SHARDS}) AS shard",
    )
    previous_ranks = (
        sharded_counts.join(previous_counts, [*group_keys, "shard"])
        .filter(f"rival_count > count OR (rival_count = count AND rival <= {item_col})")
        .groupBy(*exprs(f"tick_ms + {step_ms}L AS tick_ms", *within, item_col))
        .agg(*exprs("max(count) AS previous_count", "count(*) AS previous_rank"))
    )
    return top_items.join(previous_ranks, [*group_keys, item_col], "left").fillna(
        {"previous_count": 0}
    )
