"""Queries that read, parse and validate the edit feeds."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.notices import clean_text
from feedtide.operators import notices
from feedtide.plans.common import with_timestamp_ms, read_raw
from feedtide.session import new_scratch_path
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import read_table


def read_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels from a subscription text file and from the defaults, labelled by ``source``."""
    channel_file = new_scratch_path(spark, "channel-file")
    read_table(spark, data_dir, "channels").write.text(channel_file)
    configured_channels = read_subscription(spark, channel_file).selectExpr(
        "'file' AS source", "channel"
    )
    return configured_channels.unionByName(
        read_subscription(spark).selectExpr("'default' AS source", "channel")
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip control codes and non-ASCII characters from raw notices, as is done before parsing."""
    lines = read_raw(spark, data_dir, "edit_lines")
    return with_timestamp_ms(
        lines.selectExpr(
            "channel", f"{clean_text('message')} AS cleaned", "received_at"
        ),
        "received_at",
    )


def parse_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw notices into ASCII-only edit records."""
    return with_timestamp_ms(
        notices.parse_notices(read_raw(spark, data_dir, "edit_lines"))
    )


def parse_edits_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw notices into edit records, preserving Unicode so non-ASCII titles and names stay distinct."""
    return with_timestamp_ms(
        notices.parse_notices(read_raw(spark, data_dir, "edit_lines"), ascii_only=False)
    )


def parse_edits_by_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notices using fixed offsets and flag whether each result matches the structural parser's."""
    return with_timestamp_ms(
        notices.parse_by_offsets(read_raw(spark, data_dir, "edit_lines"))
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable notices unchanged, with a rejection reason, for inspection and replay."""
    parsed_lines = notices.parse_notice_lines(read_raw(spark, data_dir, "edit_lines"))
    return with_timestamp_ms(
        notices.get_rejected_notices(parsed_lines).select(
            "channel", "message", "received_at", "reason"
        ),
        "received_at",
    )


def subscribed_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ingested edits to the subscribed channels."""
    subscription = read_subscription(spark, read_table(spark, data_dir, "channels"))
    return with_timestamp_ms(
        notices.subscribed(read_table(spark, data_dir, "edits"), subscription)
    )


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pre-parsed feed and the raw notice feed into one table of edits."""
    edits = read_table(spark, data_dir, "edits")
    lines = read_raw(spark, data_dir, "edit_lines")
    return with_timestamp_ms(notices.merge_feeds(edits, lines))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct pages whose titles collide after ASCII cleaning, which inflates rankings and profiles."""
    return notices.find_title_collisions(read_raw(spark, data_dir, "edit_lines"))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes per subscribed channel, so an outage isn't mistaken for low activity."""
    subscription = read_subscription(spark, read_table(spark, data_dir, "channels"))
    return notices.feed_gaps(read_table(spark, data_dir, "edit_lines"), subscription)
