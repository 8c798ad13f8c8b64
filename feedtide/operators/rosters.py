"""Derive org memberships from raw, paginated roster responses.

A fetch is the set of pages sharing an ``org`` and ``fetched_at``. A membership is valid from
``joined_ms`` up to but excluding ``left_ms``, which is null while the membership is open.
"""

from pyspark.sql import DataFrame

from feedtide.functions import exprs, over
from feedtide.functions.json_values import as_string
from feedtide.functions.times import HOUR
from feedtide.operators.graphs import traverse_links
from feedtide.operators.ordered import sessionize_intervals, with_preceding
from feedtide.operators.responses import HTTP_OK, parse_response_elements
from feedtide.operators.windows import sum_counts
from feedtide.session import materialize, materialize_with_metrics

FETCH_KEYS = ["org", "fetched_ms"]
MEMBERSHIP_SCHEMA = "org STRING, username STRING, joined_ms BIGINT, left_ms BIGINT"

# Present in the pagination header when its first link points to the next page.
NEXT_PAGE_MARKER = ' rel="next",'

_MEMBERSHIP_END_EXPR = f"coalesce(left_ms, {2**62}L)"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into a ``logins`` array, which is null if the page failed."""
    logins_expr = (
        f"array_compact(transform(elements, element -> {as_string('element.login')}))"
    )
    return parse_response_elements(pages, "login VARIANT").selectExpr(
        "org",
        "unix_millis(fetched_at) AS fetched_ms",
        "page_no",
        f"{logins_expr} AS logins",
    )


def extract_members(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct usernames per fetch from the output of `parse_pages`."""
    return parsed_pages.selectExpr(
        *FETCH_KEYS, "explode(logins) AS username"
    ).distinct()


def get_initial_rosters(pages: DataFrame) -> DataFrame:
    """Return each org's members as of its earliest fetch."""
    first_fetches = pages.groupBy("org").agg(*exprs("min(fetched_at) AS fetched_at"))
    first_fetch_pages = pages.join(first_fetches, ["org", "fetched_at"], "left_semi")
    return extract_members(parse_pages(first_fetch_pages)).drop("fetched_ms")


def filter_member_events(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Filter events to users listed in any fetch. Rosters grow over time, so no broadcast hint is used."""
    members = parse_pages(pages).selectExpr("explode(logins) AS username").distinct()
    return events.join(members, "username", "left_semi").select(*events.columns)


def validate_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Check each fetch from `parse_pages` for failed or missing pages. ``flaw`` is null for valid fetches."""
    return (
        parsed_pages.selectExpr(*FETCH_KEYS, "page_no", "logins IS NULL AS failed")
        .distinct()
        .groupBy(*FETCH_KEYS)
        .agg(
            *exprs(
                """CASE WHEN bool_or(failed) THEN 'failed page'
                        WHEN min(page_no) != 1 OR max(page_no) != count(*) THEN 'missing page' END AS flaw"""
            )
        )
    )


def memberships(
    parsed_pages: DataFrame,
    valid_fetches: DataFrame,
    open_memberships: DataFrame | None = None,
) -> DataFrame:
    """Build one membership interval per run of consecutive ``valid_fetches`` that list a user.

    ``open_memberships`` holds memberships that were open before these fetches. Those of the fetched orgs
    are also returned, either extended or closed. Each window partition (an org or one of its members)
    sorts only one row per fetch, so large orgs do not cause skew.
    """
    fetch_intervals = valid_fetches.selectExpr(
        *FETCH_KEYS, f"lead(fetched_ms) {over(['org'], 'fetched_ms')} AS until_ms"
    )
    member_intervals = extract_members(parsed_pages).join(fetch_intervals, FETCH_KEYS)
    if open_memberships is not None:
        first_fetches = valid_fetches.groupBy("org").agg(
            *exprs("min(fetched_ms) AS until_ms")
        )
        prior_intervals = open_memberships.selectExpr(
            "org", "username", "joined_ms AS fetched_ms"
        ).join(first_fetches, "org")
        member_intervals = member_intervals.unionByName(prior_intervals)
    return (
        sessionize_intervals(
            member_intervals,
            keys=["org", "username"],
            start="fetched_ms",
            end="until_ms",
            max_gap=0,
        )
        .groupBy(*exprs("org", "username", "run_start AS joined_ms"))
        .agg(*exprs("max_by(until_ms, fetched_ms) AS left_ms"))
    )


def build_membership_history(pages: DataFrame) -> DataFrame:
    """Build the full membership history from the valid fetches in a table of raw pages."""
    parsed_pages = materialize(parse_pages(pages), "roster-pages")
    return memberships(
        parsed_pages, validate_fetches(parsed_pages).filter("flaw IS NULL")
    )


def compute_roster_drift(pages: DataFrame) -> DataFrame:
    """Count users who ``stayed``, ``joined`` or ``departed`` between each org's first fetch and its latest valid one."""
    parsed_pages = materialize(parse_pages(pages), "roster-pages")
    fetch_bounds = (
        validate_fetches(parsed_pages)
        .groupBy("org")
        .agg(
            *exprs(
                "min(fetched_ms) AS first_ms",
                "max(if(flaw IS NULL, fetched_ms, NULL)) AS latest_ms",
            )
        )
        .filter("latest_ms IS NOT NULL")
    )
    return (
        parsed_pages.join(fetch_bounds, "org")
        .filter("fetched_ms IN (first_ms, latest_ms)")
        .selectExpr("*", "explode_outer(logins) AS username")
        .groupBy("org", "first_ms", "latest_ms", "username")
        .agg(
            *exprs(
                "bool_or(fetched_ms = first_ms) AS at_first",
                "bool_or(fetched_ms = latest_ms) AS at_last",
            )
        )
        .groupBy("org", "first_ms", "latest_ms")
        .agg(
            *exprs(
                "count(username) FILTER (WHERE at_first AND at_last) AS stayed",
                "count(username) FILTER (WHERE NOT at_first) AS joined",
                "count(username) FILTER (WHERE NOT at_last) AS departed",
            )
        )
    )


def compute_activity_mix(
    events: DataFrame, history: DataFrame, max_joined_stays: int = 16
) -> DataFrame:
    """Compute the event count, active member count and share of org events per org and event type.

    Only events during a membership count. Joining events to memberships fans out by the user's number of
    intervals, so users with more than ``max_joined_stays`` intervals are counted with running totals instead.
    """
    history = materialize(history, "memberships")
    high_fanout_users, metrics = materialize_with_metrics(
        history.groupBy("username").count().filter(f"count > {max_joined_stays}"),
        "widely-listed",
        "count(*) AS users",
    )
    event_counts = (
        events.join(
            history.join(high_fanout_users, "username", "left_anti"), "username"
        )
        .filter(
            f"unix_millis(timestamp) >= joined_ms AND unix_millis(timestamp) < {_MEMBERSHIP_END_EXPR}"
        )
        .selectExpr("org", "username", "event_type", "1L AS count")
    )
    if metrics["users"]:
        high_fanout_inputs = (
            frame.join(high_fanout_users, "username", "left_semi")
            for frame in (events, history)
        )
        event_counts = event_counts.unionByName(
            _count_events_by_running_totals(*high_fanout_inputs)
        )
    return (
        sum_counts(event_counts, ["org", "username", "event_type"])
        .filter("count > 0")
        .groupBy("org", "event_type")
        .agg(*exprs("sum(count) AS count", "count(*) AS members"))
        .selectExpr("*", "count / sum(count) OVER (PARTITION BY org) AS share")
    )


def _count_events_by_running_totals(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return signed running totals that sum to each membership's event count: positive at its end, negative at its start."""
    group_keys = ["username", "event_type"]
    event_counts = events.groupBy(
        *exprs(*group_keys, "unix_millis(timestamp) AS time_ms")
    ).count()
    boundary_rows = history.join(
        events.select(*group_keys).distinct(), "username"
    ).selectExpr(
        *group_keys,
        "org",
        f"stack(2, joined_ms, -1, {_MEMBERSHIP_END_EXPR}, 1) AS (time_ms, sign)",
    )
    timeline = event_counts.unionByName(boundary_rows, allowMissingColumns=True)
    return (
        with_preceding(
            timeline,
            "so_far",
            "sum",
            "count",
            keys=group_keys,
            position="time_ms",
            block_span=HOUR,
        )
        .filter("org IS NOT NULL")
        .selectExpr("org", *group_keys, "sign * so_far AS count")
    )


def trace_pagination(pages: DataFrame) -> DataFrame:
    """Follow each fetch's links from page 1 and return the visited pages with their ``hop`` and ``outcome``.

    Most fetches advance sequentially until they stop or loop back, which a single aggregation detects.
    Only fetches that jump to other pages need the general graph traversal.
    """
    page_links = materialize(_extract_page_links(pages), "page-steps")
    sequence_ends, metrics = materialize_with_metrics(
        page_links.filter("page_no >= 1")
        .groupBy(*FETCH_KEYS)
        .agg(
            *exprs(
                "min(page_no) AS first_no",
                "min(if(next_no <=> page_no + 1L, NULL, struct(page_no, next_no))) AS turn",
            )
        )
        .filter("first_no = 1")
        .selectExpr(
            *FETCH_KEYS,
            "turn.page_no - 1L AS last_hop",
            "coalesce(turn.next_no NOT BETWEEN 1 AND turn.page_no, false) AS jumps",
        ),
        "page-turns",
        "count_if(jumps) AS jumping",
    )
    visited = (
        page_links.join(sequence_ends.filter("NOT jumps").drop("jumps"), FETCH_KEYS)
        .selectExpr("*", "page_no - 1L AS hop")
        .filter("hop BETWEEN 0 AND last_hop")
    )
    if metrics["jumping"]:
        visited = visited.unionByName(
            _follow_links(
                page_links.join(sequence_ends.filter("jumps"), FETCH_KEYS, "left_semi")
            )
        )
    outcome_expr = "coalesce(stop, if(hop = last_hop, 'loop', 'next')) AS outcome"
    return visited.selectExpr(*FETCH_KEYS, "page_no", "hop", outcome_expr)


def _extract_page_links(pages: DataFrame) -> DataFrame:
    """Return each distinct page with either its next page number (``next_no``) or a ``stop`` reason."""
    stop_reason_expr = f"""CASE WHEN NOT status <=> {HTTP_OK} THEN 'failed'
                    WHEN NOT contains(link, '{NEXT_PAGE_MARKER}') OR link IS NULL THEN 'end' END"""
    next_url_expr = "if(stop IS NULL AND instr(link, '>') > 1, substr(substring_index(link, '>', 1), 2), NULL)"
    annotated_pages = pages.selectExpr(
        "*", "unix_millis(fetched_at) AS fetched_ms", f"{stop_reason_expr} AS stop"
    )
    url_lookup = annotated_pages.groupBy(*exprs(*FETCH_KEYS, "url AS target")).agg(
        *exprs("min(page_no) AS next_no")
    )
    return (
        annotated_pages.selectExpr(
            *FETCH_KEYS, "page_no", "stop", f"{next_url_expr} AS target"
        )
        .distinct()
        .join(url_lookup, [*FETCH_KEYS, "target"], "left")
        .selectExpr(
            *FETCH_KEYS,
            "page_no",
            "next_no",
            "if(next_no IS NULL, coalesce(stop, 'missing'), NULL) AS stop",
        )
    )


def _follow_links(page_links: DataFrame) -> DataFrame:
    edges = page_links.selectExpr(
        *FETCH_KEYS, "page_no AS node", "next_no AS next_node"
    )
    visited = traverse_links(
        edges.filter("node = 1"), edges, FETCH_KEYS
    ).withColumnRenamed("node", "page_no")
    path_lengths = visited.groupBy(*FETCH_KEYS).agg(*exprs("max(hop) AS last_hop"))
    return page_links.join(visited, [*FETCH_KEYS, "page_no"]).join(
        path_lengths, FETCH_KEYS
    )
