"""Extract new, validated events from overlapping polls of users' activity feeds.

`parse_polls` produces one compact row per poll as input to the other operators. Response bodies are
parsed map-side, so raw JSON is shuffled only if it is rejected.
"""

from pyspark.sql import DataFrame

from feedtide.functions import exprs, evaluate_once, is_in, quoted
from feedtide.functions.json_values import (
    as_integer,
    as_string,
    split_json_array,
    extract_object_fields,
)
from feedtide.functions.times import HOUR
from feedtide.operators.ordered import with_preceding
from feedtide.operators.responses import HTTP_OK, parse_response_elements
from feedtide.session import JSON_SETTINGS, set_defaults

# The known event types.
EVENT_TYPES = tuple("""
    CommitCommentEvent CreateEvent DeleteEvent DeploymentEvent DeploymentStatusEvent DownloadEvent FollowEvent
    ForkEvent ForkApplyEvent GistEvent GollumEvent IssueCommentEvent IssuesEvent MemberEvent MembershipEvent
    PageBuildEvent PublicEvent PullRequestEvent PullRequestReviewCommentEvent PushEvent ReleaseEvent
    RepositoryEvent StatusEvent TeamAddEvent WatchEvent
    """.split())

# Matches any well-formed event type name.
EVENT_TYPE_PATTERN = "[A-Za-z]*Event"

# Allowed values for the payload's ref_type and action fields.
REF_TYPES = ("repository", "branch", "tag")
ISSUE_ACTIONS = (
    "assigned",
    "unassigned",
    "labeled",
    "unlabeled",
    "opened",
    "closed",
    "reopened",
)
MEMBERSHIP_ACTIONS = ("added", "removed")

# A user's high-water mark before any event has been seen.
NO_HIGH_WATER_MARK = -1
# Maximum number of events per response.
FEED_PAGE_SIZE = 30

EVENT_SCHEMA = "id BIGINT, username STRING, event_type STRING, poll_seq BIGINT, timestamp TIMESTAMP"
REJECT_SCHEMA = "username STRING, poll_seq BIGINT, status INT, reason STRING, element_no BIGINT, detail STRING, polled_at TIMESTAMP"

_POLLS_PER_BLOCK = 4096


def parse_polls(
    polls: DataFrame,
    extra_fields: dict[str, str] | None = None,
    for_rejects: bool = False,
) -> DataFrame:
    """Parse and deduplicate polls into one row each, with an ``events`` array that is null if the poll failed.

    Invalid elements keep their position in ``events``, with a null ``id``. ``extra_fields`` maps the
    names of additional element fields to their SQL types. If ``for_rejects`` is set, the raw ``body`` is
    retained for polls that failed or contain an invalid element.
    """
    extra_schema = extra_fields or {}
    element_schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {"id": "VARIANT", "type": "STRING", **extra_schema}.items()
    )
    valid_id = f"if({is_in('e.type', EVENT_TYPES)}, {as_integer('e.id')}, NULL)"
    event_fields = [
        f"{valid_id} AS id",
        "e.type AS event_type",
        *(f"e.{name} AS {name}" for name in extra_schema),
    ]
    body_field = (
        ", if(forall(events, e -> e.id IS NOT NULL), NULL, body) AS body"
        if for_rejects
        else ""
    )
    # A single struct keeps column pruning identical across downstream branches, so they reuse one shuffle.
    poll_struct = f"struct(polled_at AS timestamp, status, events{body_field})"
    return (
        parse_response_elements(
            polls.filter("username IS NOT NULL AND poll_seq IS NOT NULL"),
            element_schema,
        )
        .selectExpr(
            "*",
            f"transform(elements, e -> struct({', '.join(event_fields)})) AS events",
        )
        .selectExpr("username", "poll_seq", f"{poll_struct} AS poll")
        .groupBy("username", "poll_seq")
        .agg(*exprs("any_value(poll) AS poll"))
        .selectExpr("username", "poll_seq", "poll.*")
    )


def extract_valid_events(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per valid element, including duplicates, with its zero-based index in ``element_no``."""
    return _explode_events(parsed_polls).filter("id IS NOT NULL").drop("status", "body")


def rejects(parsed_polls: DataFrame) -> DataFrame:
    """Return one row per failed poll or invalid element. Requires polls parsed with ``for_rejects=True``.

    ``reason`` is 'status', 'body' or 'element'. ``detail`` is the raw body or element exactly as
    received, so it is null or empty if the body was.
    """
    raw_texts = f"if(events IS NULL, array(body), {split_json_array('body')})"
    event_text_pairs = f"zip_with(coalesce(events, array(NULL)), {raw_texts}, (event, text) -> struct(event AS event, text AS text))"
    is_failed_poll = "part.event IS NULL"
    return (
        parsed_polls.selectExpr(
            "*", f"posexplode({event_text_pairs}) AS (position, part)"
        )
        .filter("part.event.id IS NULL")
        .selectExpr(
            "username",
            "poll_seq",
            "status",
            f"CASE WHEN NOT {is_failed_poll} THEN 'element' WHEN status = {HTTP_OK} THEN 'body' ELSE 'status' END AS reason",
            f"if({is_failed_poll}, NULL, CAST(position AS BIGINT)) AS element_no",
            "part.text AS detail",
            "timestamp AS polled_at",
        )
    )


def find_recoverable_events(
    rejected: DataFrame, type_pattern: str = EVENT_TYPE_PATTERN
) -> DataFrame:
    """Return the elements from `rejects` that become valid when types fully matching ``type_pattern`` are allowed."""
    set_defaults(rejected.sparkSession, JSON_SETTINGS)
    anchored_pattern = quoted(rf"\A(?:{type_pattern})\z")
    return (
        rejected.filter("reason = 'element'")
        .selectExpr(
            "*",
            evaluate_once(
                extract_object_fields("detail", "id VARIANT, type STRING"), "element"
            ),
        )
        .selectExpr(
            "username",
            "poll_seq",
            "element_no",
            f"{as_integer('element.id')} AS id",
            "element.type AS event_type",
            "polled_at AS timestamp",
        )
        .filter(f"id IS NOT NULL AND event_type RLIKE {anchored_pattern}")
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Keep the first occurrence's poll, position and ``columns`` per (username, id), with a count in ``sightings``."""
    return (
        events.groupBy("username", "id")
        .agg(
            *exprs(
                f"min(struct(poll_seq, element_no, {', '.join(columns)})) AS first",
                "count(*) AS sightings",
            )
        )
        .selectExpr("username", "id", "first.*", "sightings")
    )


def add_high_water_marks(parsed_polls: DataFrame) -> DataFrame:
    """Add each poll's high-water ``mark``: the largest valid id in the user's earlier polls."""
    return with_preceding(
        parsed_polls,
        "highest",
        "max",
        "array_max(events.id)",
        keys=["username"],
        position="poll_seq",
        block_span=_POLLS_PER_BLOCK,
    ).selectExpr(
        "* EXCEPT (highest)", f"greatest(highest, {NO_HIGH_WATER_MARK}) AS mark"
    )


def new_events(parsed_polls: DataFrame, cursors: DataFrame | None = None) -> DataFrame:
    """Return events with ids above their poll's high-water mark and, if ``cursors`` is given, the user's ``last_id``.

    This is not deduplication. Poll 0 only initialises the mark, an id repeated in one response is emitted
    each time, and an unseen id below the mark is dropped.
    """
    events = extract_valid_events(
        add_high_water_marks(parsed_polls).filter("poll_seq > 0")
    ).filter("id > mark")
    if cursors is not None:
        events = events.join(
            cursors.select("username", "last_id"), "username", "left"
        ).filter(f"id > coalesce(last_id, {NO_HIGH_WATER_MARK})")
    return events.selectExpr("id", "username", "event_type", "poll_seq", "timestamp")


def find_missed_events(parsed_polls: DataFrame) -> DataFrame:
    """Return the out-of-order events that `new_events` drops because they first arrived after a higher id."""
    first_occurrences = deduplicate_events(
        extract_valid_events(add_high_water_marks(parsed_polls)),
        "event_type",
        "timestamp",
        "mark",
    )
    return first_occurrences.filter("poll_seq > 0 AND id <= mark").selectExpr(
        "username", "id", "event_type", "poll_seq", "timestamp", "mark"
    )


def find_feed_overflows(
    parsed_polls: DataFrame, page_size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Return full-page responses whose oldest id exceeds the user's high-water mark, indicating a possible gap."""
    return (
        add_high_water_marks(parsed_polls)
        .filter(f"size(events) >= {page_size} AND mark > {NO_HIGH_WATER_MARK}")
        .selectExpr("*", f"filter(events.id, id -> id > {NO_HIGH_WATER_MARK}) AS ids")
        .selectExpr(
            "username", "poll_seq", "timestamp", "mark", "array_min(ids) AS oldest_id"
        )
        .filter("oldest_id > mark")
    )


def extract_event_details(polls: DataFrame) -> DataFrame:
    """Extract each event's repository from raw polls, plus its ref type and action if valid for the event type."""
    extra_fields = {
        "repo": "STRUCT<name VARIANT>",
        "payload": "STRUCT<ref_type STRING, action STRING>",
    }
    has_ref = f"event_type IN ('CreateEvent', 'DeleteEvent') AND {is_in('payload.ref_type', REF_TYPES)}"
    has_action = f"""(event_type = 'IssuesEvent' AND {is_in("payload.action", ISSUE_ACTIONS)})
        OR (event_type = 'MembershipEvent' AND {is_in("payload.action", MEMBERSHIP_ACTIONS)})"""
    events = extract_valid_events(parse_polls(polls, extra_fields)).selectExpr(
        "*",
        f"{as_string('repo.name')} AS repo_name",
        f"if({has_ref}, payload.ref_type, NULL) AS ref_type",
        f"if({has_action}, payload.action, NULL) AS action",
    )
    detail_columns = ("repo_name", "ref_type", "action")
    first_occurrences = deduplicate_events(events, "event_type", *detail_columns)
    return first_occurrences.selectExpr(
        "username", "id", "event_type", "poll_seq", *detail_columns
    )


def poll_health(parsed_polls: DataFrame) -> DataFrame:
    """Compute each user's attempts, failures, longest failure streak and longest gap between successful polls."""
    outcomes = parsed_polls.selectExpr(
        "username",
        "poll_seq",
        "unix_millis(timestamp) AS polled_ms",
        "events IS NOT NULL AS good",
    )
    # Consecutive failures share the same preceding successful poll, so group by it to find streaks.
    failure_stats = (
        with_preceding(
            outcomes,
            "last_good",
            "max",
            "if(good, poll_seq, NULL)",
            keys=["username"],
            position="poll_seq",
            block_span=_POLLS_PER_BLOCK,
        )
        .groupBy("username", "last_good")
        .agg(*exprs("count(*) AS attempts", "count_if(NOT good) AS failures"))
        .groupBy("username")
        .agg(
            *exprs(
                "sum(attempts) AS attempts",
                "sum(failures) AS failures",
                "max(failures) AS longest_streak",
            )
        )
    )
    gap_stats = (
        with_preceding(
            outcomes.filter("good").groupBy("username", "polled_ms").count(),
            "previous_ms",
            "max",
            "polled_ms",
            keys=["username"],
            position="polled_ms",
            block_span=HOUR,
        )
        .groupBy("username")
        .agg(
            *exprs(
                "max(polled_ms) AS last_good_ms",
                "coalesce(max(polled_ms - previous_ms), if(sum(count) > 1, 0, NULL)) AS longest_wait_ms",
            )
        )
    )
    return failure_stats.join(gap_stats, "username", "left")


def _explode_events(parsed_polls: DataFrame) -> DataFrame:
    return parsed_polls.selectExpr(
        "* EXCEPT (events)", "posexplode(events) AS (position, event)"
    ).selectExpr(
        "* EXCEPT (position, event)",
        "CAST(position AS BIGINT) AS element_no",
        "event.*",
    )
