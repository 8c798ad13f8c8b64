"""Match undos to the edits they revert by revision ID. Revision IDs are compared as strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedtide.functions import exprs, evaluate_once
from feedtide.functions.comments import revision, extract_undone_revision
from feedtide.functions.times import DAY, tick_after
from feedtide.operators.graphs import find_roots
from feedtide.session import materialize

REVISION_KEYS = ["channel", "revision"]
MATCH_SCHEMA = (
    "channel STRING, page STRING, diff STRING, username STRING, timestamp TIMESTAMP,"
    " target_diff STRING, target_username STRING, target_ms BIGINT"
)


def extract_revisions(edits: DataFrame) -> DataFrame:
    """Extract each edit's ``own`` and ``undone`` revision IDs, dropping edits that have neither.

    ``page`` is null except for undos. Persist the result to derive both `undos` and `targets` while
    parsing the text only once.
    """
    page_expr = "if(undone != '', page, NULL) AS page"
    return (
        edits.select("channel", "page", "diff", "username", "comment", "timestamp")
        .selectExpr(
            "*",
            evaluate_once(revision(), "own"),
            f"{extract_undone_revision()} AS undone",
        )
        .filter("own != '' OR undone != ''")
        .selectExpr(
            "channel", "own", "undone", page_expr, "diff", "username", "timestamp"
        )
    )


def undos(edits: DataFrame, undone_expr: str = extract_undone_revision()) -> DataFrame:
    """Return undo edits with the ``revision`` each reverts. ``undone_expr`` may name a precomputed column."""
    revision_expr = f"{undone_expr} AS revision"
    return edits.selectExpr(
        "channel", revision_expr, "page", "diff", "username", "timestamp"
    ).filter("revision != ''")


def targets(edits: DataFrame, revision_expr: str = revision()) -> DataFrame:
    """Return candidate undo targets with their ``revision``. ``revision_expr`` may name a precomputed column."""
    target_cols = (
        "diff AS target_diff",
        "username AS target_username",
        "timestamp AS target_at",
    )
    return edits.selectExpr(
        "channel", evaluate_once(revision_expr, "revision"), *target_cols
    ).filter("revision != ''")


def match_undos_to_targets(
    undos_df: DataFrame,
    targets_df: DataFrame,
    max_age_ms: int = DAY,
    further_keys: Sequence[str] = (),
) -> DataFrame:
    """Join `undos` to `targets` at most ``max_age_ms`` older, using ``further_keys`` as additional join keys."""
    undo_cols = ("channel", "page", "diff", "username", "timestamp")
    return (
        undos_df.join(targets_df, [*REVISION_KEYS, *further_keys])
        .filter(
            f"unix_micros(timestamp) - unix_micros(target_at) BETWEEN 0 AND {max_age_ms * 1000}L"
        )
        .selectExpr(
            *undo_cols,
            "target_diff",
            "target_username",
            "unix_millis(target_at) AS target_ms",
        )
    )


def find_edit_wars(edits: DataFrame, max_age_ms: int = DAY) -> DataFrame:
    """Find pairs of editors who undid each other's edits on the same page, within ``max_age_ms`` of the edit.

    Duplicate target edits are aggregated before the join to limit fan-out. Within a pane of ``max_age_ms``,
    the duplicates' match intervals overlap, so only the first and last timestamps are needed.
    """
    undos_df = materialize(undos(edits).filter("page IS NOT NULL").distinct(), "undos")
    target_spans = (
        targets(edits)
        .join(undos_df.select(*REVISION_KEYS).distinct(), REVISION_KEYS, "left_semi")
        .groupBy(
            *exprs(
                *REVISION_KEYS,
                "target_diff",
                "target_username",
                f"{tick_after('target_at', max_age_ms)} AS pane",
            )
        )
        .agg(
            *exprs(
                "unix_micros(min(target_at)) AS first_us",
                "unix_micros(max(target_at)) AS last_us",
            )
        )
    )
    pair_keys = ["channel", "page", "user_a", "user_b"]
    undone_edits = (
        undos_df.join(target_spans, REVISION_KEYS)
        .filter(
            f"unix_micros(timestamp) BETWEEN first_us AND last_us + {max_age_ms * 1000}L"
        )
        .filter("username != target_username")
        .selectExpr(
            "*",
            "least(username, target_username) AS user_a",
            "greatest(username, target_username) AS user_b",
            "username < target_username AS by_a",
        )
        .groupBy(*pair_keys, "by_a", "target_diff")
        .agg(
            *exprs(
                "unix_millis(min(timestamp)) AS first_ms",
                "unix_millis(max(timestamp)) AS last_ms",
            )
        )
    )
    return (
        undone_edits.groupBy(*pair_keys)
        .agg(
            *exprs(
                "count_if(by_a) AS a_undid_b",
                "count_if(NOT by_a) AS b_undid_a",
                "min(first_ms) AS first_ms",
                "max(last_ms) AS last_ms",
            )
        )
        .filter("a_undid_b > 0 AND b_undid_a > 0")
    )


def undo_chains(edits: DataFrame) -> DataFrame:
    """Return each undo revision with the ``root_revision`` of its undo chain."""
    edges = (
        undos(edits)
        .selectExpr("channel", f"{revision()} AS node", "revision AS parent")
        .filter("node != ''")
        .groupBy("channel", "node")
        .agg(*exprs("min(parent) AS parent"))
    )
    return find_roots(edges, ["channel"]).toDF(
        "channel", "revision", "root_revision", "depth"
    )
