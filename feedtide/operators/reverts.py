"""Identify vandalism reverts, the edits they reverted, and the accounts that made those edits."""

from functools import partial

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.comments import is_english, is_vandalism_revert
from feedtide.functions.times import HOUR, tick_after
from feedtide.operators.graphs import connected_components
from feedtide.operators.ordered import (
    MAX_GROUP_ROWS,
    group_by_text,
    has_hot_key,
    with_preceding,
)
from feedtide.operators.ranking import DEFAULT_TOP_K, top_k
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.windows import drop_null_keys_and_timestamps
from feedtide.session import materialize


def filter_vandalism_reverts(edits: DataFrame) -> DataFrame:
    """Filter to edits whose comment indicates a vandalism revert. ``username`` is the reverting user."""
    return edits.filter(is_vandalism_revert())


def find_reverted_edits(
    edits: DataFrame, max_page_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Match each vandalism revert to the latest earlier non-revert edit on the same page.

    Timestamp ties are broken by the greatest diff, then username. A prefix scan forward-fills the latest
    edit through each page's history, avoiding a pairwise join. If a page has too many rows for one task,
    histories are pre-aggregated by timestamp and scanned in hourly blocks.
    """
    candidates = drop_null_keys_and_timestamps(edits, PAGE_KEYS).filter(is_english())
    tagged_edits = candidates.selectExpr(
        "*",
        f"if({is_vandalism_revert()}, NULL, struct(timestamp, diff, username)) AS edit",
    )
    with_target = partial(
        with_preceding,
        name="target",
        combine="max",
        value="edit",
        keys=PAGE_KEYS,
        position="unix_micros(timestamp)",
    )
    if has_hot_key(candidates, PAGE_KEYS, max_page_rows):
        join_keys = [*PAGE_KEYS, "timestamp"]
        deduplicated = group_by_text(tagged_edits, *join_keys, "edit IS NULL").agg(
            *exprs("max(edit) AS edit")
        )
        targets = with_target(
            deduplicated.select(*join_keys, "edit"), block_span=HOUR * 1000
        ).filter("edit IS NULL")
        reverts = filter_vandalism_reverts(candidates).join(targets, join_keys)
    else:
        reverts = with_target(tagged_edits, block_span=None).filter("edit IS NULL")
    return reverts.selectExpr(
        *PAGE_KEYS,
        "diff",
        "username",
        "timestamp",
        "target.diff AS reverted_diff",
        "target.username AS reverted_username",
        "unix_millis(timestamp) - unix_millis(target.timestamp) AS delay_ms",
    )


def rank_top_vandals(reverted_edits: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each channel's ``k`` most reverted accounts from the output of `find_reverted_edits`."""
    account_stats = (
        reverted_edits.filter("reverted_username IS NOT NULL")
        .groupBy(*exprs("channel", "reverted_username AS username"))
        .agg(
            *exprs(
                "count(*) AS count",
                "count(DISTINCT page) AS pages",
                "unix_millis(max(timestamp)) AS last_ms",
            )
        )
    )
    return top_k(account_stats, "username", k, within=["channel"])


def vandal_groups(reverted_edits: DataFrame, step_ms: int = HOUR) -> DataFrame:
    """Find connected components of accounts reverted on the same page in the same clock hour.

    Takes the output of `find_reverted_edits`. Each account in an incident is linked to its smallest
    username, which gives the same components as linking all pairs with only one edge per account.
    """
    incident_keys = [*PAGE_KEYS, "tick_ms"]
    incident_accounts = materialize(
        reverted_edits.filter("reverted_username IS NOT NULL")
        .selectExpr(
            *PAGE_KEYS,
            f"{tick_after('timestamp', step_ms)} AS tick_ms",
            "reverted_username AS username",
        )
        .distinct(),
        "sightings",
    )
    hubs = incident_accounts.groupBy(*incident_keys).agg(*exprs("min(username) AS hub"))
    edges = incident_accounts.join(hubs, incident_keys).select("username", "hub")
    members = connected_components(edges).toDF("username", "group_name")
    group_sizes = members.groupBy("group_name").agg(*exprs("count(*) AS group_size"))
    return members.join(group_sizes, "group_name").select(
        "username", "group_name", "group_size"
    )


def compute_vandalism_rates(edits: DataFrame, step_ms: int = HOUR) -> DataFrame:
    """Compute edit, revert and reverted page counts, and the revert rate, per English channel and pane."""
    is_revert = is_vandalism_revert()
    return (
        edits.filter(is_english())
        .groupBy(*exprs(f"{tick_after('timestamp', step_ms)} AS tick_ms", "channel"))
        .agg(
            *exprs(
                "count(*) AS count",
                f"count_if({is_revert}) AS reverts",
                f"count(DISTINCT if({is_revert}, page, NULL)) AS reverted_pages",
            )
        )
        .selectExpr("*", "reverts / count AS rate")
    )
