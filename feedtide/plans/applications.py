"""Run the edit monitor and leaderboard on recorded input and read back their published output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import over
from feedtide.operators.tallies import union_by_name
from feedtide.session import new_scratch_path
from feedtide.sinks.payloads import (
    ANOMALIES,
    CHANNEL_COUNTS,
    LOG,
    OUTPUTS,
    TOP_PAGES,
    TOP_USERS,
    VANDALISM,
    OutputSpec,
    read_records,
    read_snapshots,
)
from feedtide.sinks.targets import FolderTarget
from feedtide.sources.replay import (
    DEFAULT_NUM_BATCHES,
    ReplaySource,
    feed,
    replay,
    split_by_range,
)
from feedtide.sources.tables import read_table, table_path
from feedtide.streaming.catch_up import start_catch_up
from feedtide.streaming.edit_monitor import MonitorSettings, start_edit_monitor
from feedtide.streaming.leaderboard import start_leaderboard
from feedtide.streaming.queries import IMMEDIATE_TRIGGER, AVAILABLE_NOW_TRIGGER
from feedtide.streaming.roster_follow import start_roster_follower
from feedtide.streaming.standings import LeaderboardSettings, open_standings_table

_EDIT_COLUMNS = ("channel", "page", "diff", "username", "comment", "timestamp_ms")


def edit_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full edit monitor and return the union of its six outputs, labelled by ``output``."""
    target = _run_monitor(spark, data_dir, *OUTPUTS)
    output_dfs = [
        published(target, output).selectExpr("*", f"'{output.name}' AS output")
        for output in OUTPUTS
    ]
    return union_by_name(*output_dfs).selectExpr(
        "output", *_EDIT_COLUMNS, "rank", "count", "mean", "standard_deviation"
    )


def edit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish edits from subscribed channels as they arrive and return the full log."""
    return published(_run_monitor(spark, data_dir, LOG), LOG)


def vandalism_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an alert for every edit that reverts vandalism and return all alerts."""
    return published(_run_monitor(spark, data_dir, VANDALISM), VANDALISM)


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a one-hour sliding edit count per subscribed channel and return the final ranking."""
    return published(_run_monitor(spark, data_dir, CHANNEL_COUNTS), CHANNEL_COUNTS)


def top_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subscribed channel's top 20 pages by edits in the last hour and return the final ranking."""
    return published(_run_monitor(spark, data_dir, TOP_PAGES), TOP_PAGES)


def top_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each subscribed channel's top 20 editors by edits in the last hour and return the final ranking."""
    return published(_run_monitor(spark, data_dir, TOP_USERS), TOP_USERS)


def anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an activity profile for each regularly edited page and return the final profiles."""
    return published(_run_monitor(spark, data_dir, ANOMALIES), ANOMALIES)


def edit_monitor_catch_up(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Process the notices as a backlog and return the channel rankings and profiles for every tick it spans."""
    target = FolderTarget(spark, new_scratch_path(spark, "published"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    channels = read_table(spark, data_dir, "channels")
    replay(
        split_by_range(
            read_table(spark, data_dir, "edit_lines"), "landed_at", num_batches
        ),
        "edit_lines",
        lambda lines: start_catch_up(
            spark, lines, target, checkpoint, channels, trigger=IMMEDIATE_TRIGGER
        ),
    )
    counts = read_snapshots(target.bodies(CHANNEL_COUNTS.route), CHANNEL_COUNTS)
    profiles = read_records(target.bodies(ANOMALIES.route), ANOMALIES)
    return union_by_name(
        counts.selectExpr(
            "*", f"'{CHANNEL_COUNTS.name}' AS output", "position + 1L AS rank"
        ),
        profiles.selectExpr("*", f"'{ANOMALIES.name}' AS output"),
    ).selectExpr(
        "output",
        "timestamp_ms AS tick_ms",
        "channel",
        "page",
        "rank",
        "count",
        "mean",
        "standard_deviation",
    )


def leaderboard_job(
    spark: SparkSession, data_dir: str, orgs: Sequence[str] = ()
) -> DataFrame:
    """Run the leaderboard and return the final report of each org's 20 most active members."""
    roster_path = table_path(data_dir, "member_pages")
    polls_path = table_path(data_dir, "polls")
    reports_dir = new_scratch_path(spark, "reports")
    checkpoint = new_scratch_path(spark, "checkpoint")
    start_leaderboard(
        spark,
        roster_path,
        polls_path,
        reports_dir,
        checkpoint,
        settings=LeaderboardSettings(orgs),
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return _read_final_standings(spark, checkpoint).drop("is_member")


def roster_follow_job(
    spark: SparkSession, data_dir: str, orgs: Sequence[str] = (), num_batches: int = 2
) -> DataFrame:
    """Run the leaderboard with roster updates and return each org's top 20 users by events during membership."""
    roster_source = ReplaySource(
        split_by_range(
            read_table(spark, data_dir, "member_pages"), "fetched_at", num_batches
        )
    )
    polls_source = ReplaySource(
        split_by_range(read_table(spark, data_dir, "polls"), "poll_seq", num_batches)
    )
    reports_dir = new_scratch_path(spark, "reports")
    checkpoint = new_scratch_path(spark, "checkpoint")
    query = start_roster_follower(
        spark,
        roster_source.path,
        polls_source.path,
        reports_dir,
        checkpoint,
        settings=LeaderboardSettings(orgs),
        trigger=IMMEDIATE_TRIGGER,
    )
    feed(query, [roster_source, polls_source] * num_batches)
    return _read_final_standings(spark, checkpoint)


def published(target: FolderTarget, output: OutputSpec) -> DataFrame:
    """Read an output's current contents: all records of a log, or the rows of the latest snapshot."""
    if output in (LOG, VANDALISM):
        return read_records(target.bodies(output.route), output).selectExpr(
            *_EDIT_COLUMNS
        )
    latest_payloads = target.last_bodies(output.route)
    if output == ANOMALIES:
        return read_records(latest_payloads, output).selectExpr(
            "channel", "page", "mean", "standard_deviation", "count", "timestamp_ms"
        )
    snapshot = read_snapshots(latest_payloads, output)
    if output == CHANNEL_COUNTS:
        return snapshot.selectExpr(
            "channel", "position + 1L AS rank", "count", "timestamp_ms"
        )
    rank_expr = f"CAST(row_number() {over(['channel'], 'position')} AS BIGINT) AS rank"
    return snapshot.selectExpr(
        "channel",
        rank_expr,
        "page" if output == TOP_PAGES else "username",
        "count",
        "timestamp_ms",
    )


def _read_final_standings(spark: SparkSession, checkpoint: str) -> DataFrame:
    standings = open_standings_table(spark, checkpoint)
    return standings.read(standings.last_load()).drop("load")


def _run_monitor(
    spark: SparkSession, data_dir: str, *outputs: OutputSpec
) -> FolderTarget:
    target = FolderTarget(spark, new_scratch_path(spark, "published"))
    start_edit_monitor(
        spark,
        table_path(data_dir, "edit_lines"),
        target,
        new_scratch_path(spark, "checkpoint"),
        read_table(spark, data_dir, "channels"),
        settings=MonitorSettings(outputs=outputs),
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    return target
