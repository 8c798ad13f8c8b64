"""Queries over user activity feeds and org rosters."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators import activity, rosters
from feedtide.plans.common import with_timestamp_ms, read_raw
from feedtide.sources.tables import read_table


def parse_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed responses into validated events, one per array element, without deduplicating."""
    events = activity.extract_valid_events(_parsed_polls(spark, data_dir))
    return with_timestamp_ms(
        events.selectExpr(
            "username", "poll_seq", "element_no", "id", "event_type", "timestamp"
        )
    )


def rejected_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed responses, malformed bodies and invalid elements, with the offending text."""
    parsed = activity.parse_polls(read_raw(spark, data_dir, "polls"), for_rejects=True)
    return activity.rejects(parsed).drop("polled_at")


def activity_event_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's repository, ref type and action, validated against the allowed values."""
    return activity.extract_event_details(read_raw(spark, data_dir, "polls"))


def new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping responses, keeping the events above each user's high-water mark."""
    return with_timestamp_ms(activity.new_events(_parsed_polls(spark, data_dir)))


def missed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events skipped by the high-water mark because they first appeared after a higher ID."""
    return with_timestamp_ms(
        activity.find_missed_events(_parsed_polls(spark, data_dir))
    )


def feed_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find polls that returned a full page of new events, meaning older events may have been missed."""
    return with_timestamp_ms(
        activity.find_feed_overflows(_parsed_polls(spark, data_dir))
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's poll failures, longest failure streak and longest gap between successful polls."""
    return activity.poll_health(_parsed_polls(spark, data_dir))


def org_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member usernames in each fetch of each org's paginated roster."""
    return rosters.extract_members(
        rosters.parse_pages(read_raw(spark, data_dir, "member_pages"))
    )


def member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed events of users who appear on any roster."""
    events = read_table(spark, data_dir, "activity")
    pages = read_raw(spark, data_dir, "member_pages")
    return with_timestamp_ms(rosters.filter_member_events(events, pages))


def org_activity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each org's activity by event type, using org membership as of the event time."""
    history = rosters.build_membership_history(
        read_raw(spark, data_dir, "member_pages")
    )
    return rosters.compute_activity_mix(
        read_table(spark, data_dir, "activity"), history
    )


def roster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each org's latest valid roster with the initial snapshot used by its leaderboard."""
    return rosters.compute_roster_drift(read_raw(spark, data_dir, "member_pages"))


def roster_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each roster fetch's pagination links, returning the pages visited and where pagination stopped."""
    return rosters.trace_pagination(read_table(spark, data_dir, "member_pages"))


def _parsed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.parse_polls(read_raw(spark, data_dir, "polls"))
