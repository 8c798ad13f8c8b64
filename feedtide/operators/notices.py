"""Parse raw edit notices into edit records and run data quality checks on the feed."""

from pyspark.sql import DataFrame

from feedtide.functions import exprs, evaluate_once, over
from feedtide.functions.notices import NOTICE_FIELDS, clean_text, extract_notice_fields
from feedtide.functions.times import MINUTE, tick_after

EDIT_COLUMNS = ("channel", *NOTICE_FIELDS, "timestamp")
EDIT_SCHEMA = "channel STRING, page STRING, diff STRING, username STRING, comment STRING, timestamp TIMESTAMP"
REJECT_SCHEMA = "channel STRING, message STRING, received_at TIMESTAMP, landed_at TIMESTAMP, reason STRING"


def parse_notice_lines(lines: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Parse each line into fields and a ``parsed`` flag. Only failed rows keep their raw message.

    Persist the result to compute both `accepted` and `get_rejected_notices` without parsing twice.
    """
    parts_expr = evaluate_once(
        extract_notice_fields(clean_text("message", ascii_only)), "parts"
    )
    is_parsed = "get(parts, 1) IS NOT NULL"
    return lines.selectExpr("*", parts_expr).selectExpr(
        "* EXCEPT (message, parts)",
        f"{is_parsed} AS parsed",
        f"if({is_parsed}, NULL, message) AS message",
        *(
            f"get(parts, {index}) AS {field}"
            for index, field in enumerate(NOTICE_FIELDS, 1)
        ),
    )


def accepted(notices: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the edits from `parse_notice_lines` with any ``extra_columns``, stripping the relay's '#' channel prefix."""
    return notices.filter("parsed").selectExpr(
        "substr(channel, 2) AS channel",
        *NOTICE_FIELDS,
        "received_at AS timestamp",
        *extra_columns,
    )


def get_rejected_notices(notices: DataFrame) -> DataFrame:
    """Return the lines that failed to parse with a ``reason``, otherwise unchanged so they can be replayed."""
    reason_expr = """
        CASE WHEN message IS NULL THEN 'no message'
             WHEN message = '' THEN 'empty message'
             WHEN NOT contains(message, '[[') THEN 'no page title'
             WHEN contains(message, 'Special:Log') THEN 'log notice'
             ELSE 'cut off or malformed' END AS reason"""
    return (
        notices.filter("NOT parsed")
        .drop("parsed", *NOTICE_FIELDS)
        .selectExpr("*", reason_expr)
    )


def parse_notices(lines: DataFrame, ascii_only: bool = True) -> DataFrame:
    """Parse a batch or streaming DataFrame of raw notices into edit records."""
    return accepted(parse_notice_lines(lines, ascii_only))


def parse_by_offsets(lines: DataFrame) -> DataFrame:
    """Parse edits as the legacy collectors did, using fixed offsets from delimiters.

    This misparses flagged edits, and titles or comments that contain a delimiter. ``agrees`` indicates
    whether `parse_notices` extracts the same fields, which helps identify unreliable historical data.
    """
    # String positions are 1-based, and a failed search returns 0.
    projections = [
        [
            "instr(text, '[[') + 4 AS page_from",
            "instr(text, ']]') AS title_end",
            "length(text) AS size",
        ],
        [
            "substr(text, page_from, title_end - 2 - page_from) AS page",
            "substring_index(substr(text, title_end + 9), ' ', 1) AS diff",
            "size - nullif(instr(reverse(text), reverse(' 5* ')), 0) - 2 AS user_until",
        ],
        ["instr(text, diff) + length(diff) + 6 AS user_from"],
        ["substr(text, user_from, user_until - user_from) AS username"],
        [
            "nullif(locate(')', text, instr(text, username) + length(username)), 0) + 4 AS comment_from"
        ],
    ]
    in_range = """page_from <= title_end - 2 AND title_end + 8 <= size
        AND user_from <= user_until AND comment_from <= size + 1"""
    extracted = lines.selectExpr(
        "channel", "received_at", f"{clean_text('message')} AS text"
    )
    for projection in projections:
        extracted = extracted.selectExpr("*", *projection)
    return (
        extracted.selectExpr(
            "*",
            "substr(text, comment_from) AS comment",
            evaluate_once(in_range, "in_range"),
        )
        .filter("in_range")
        .selectExpr(
            "substr(channel, 2) AS channel",
            *NOTICE_FIELDS,
            "received_at AS timestamp",
            f"slice({extract_notice_fields('text')}, 2, 4) = array({', '.join(NOTICE_FIELDS)}) AS agrees",
        )
    )


def subscribed(edits: DataFrame, subscription: DataFrame) -> DataFrame:
    """Filter edits to subscribed channels. Spark broadcasts the channel list if it is small enough."""
    return edits.join(subscription, "channel", "left_semi")


def merge_feeds(edits: DataFrame, lines: DataFrame) -> DataFrame:
    """Union structured edits with those parsed from raw notices, labelling each row with its source ``feed``."""
    labelled_edits = edits.selectExpr("'edits' AS feed", *EDIT_COLUMNS)
    return labelled_edits.unionByName(
        parse_notices(lines).selectExpr("'edit_lines' AS feed", *EDIT_COLUMNS)
    )


def find_title_collisions(lines: DataFrame) -> DataFrame:
    """Find titles shared by multiple pages after ASCII cleaning, with the most edited page for each."""
    return (
        parse_notices(lines, ascii_only=False)
        .groupBy("channel", "page")
        .count()
        .groupBy(*exprs("channel", f"{clean_text('page')} AS ascii_page"))
        .agg(
            *exprs(
                "count(*) AS titles",
                "sum(count) AS count",
                "min(struct(-count, page)).page AS main_page",
                "max(count) AS main_count",
            )
        )
        .filter("titles > 1")
    )


def feed_gaps(
    lines: DataFrame, subscription: DataFrame, max_gap_ms: int = 10 * MINUTE
) -> DataFrame:
    """Find gaps ``from_ms``..``to_ms`` in subscribed channels, within the time range of the whole feed.

    A gap longer than ``max_gap_ms`` cannot fit inside a pane of that width, so only each pane's first
    and last timestamps are shuffled and sorted.
    """
    panes = lines.groupBy(
        *exprs(
            "substr(channel, 2) AS channel",
            f"{tick_after('received_at', max_gap_ms)} AS pane",
        )
    ).agg(
        *exprs(
            "unix_millis(min(received_at)) AS first_ms",
            "unix_millis(max(received_at)) AS last_ms",
        )
    )
    feed_bounds = panes.selectExpr("array(min(first_ms), max(last_ms))").scalar()
    boundary_rows = (
        subscription.withColumn("ends", feed_bounds)
        .selectExpr("channel", "explode(ends) AS first_ms")
        .selectExpr("*", "first_ms AS last_ms")
    )
    previous_end_expr = f"lag(last_ms) {over(['channel'], 'first_ms, last_ms')}"
    return (
        panes.drop("pane")
        .join(subscription, "channel")
        .unionByName(boundary_rows)
        .selectExpr("channel", f"{previous_end_expr} AS from_ms", "first_ms AS to_ms")
        .filter(f"to_ms - from_ms > {max_gap_ms}")
    )
