"""Operational drills on recorded input: checkpoint recovery and refreshes with no new data."""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.times import (
    REFRESH_INTERVAL_MS,
    timestamp_literal,
    epoch_ms,
    tick_after,
)
from feedtide.operators.activity import new_events, parse_polls
from feedtide.operators.notices import parse_notices, subscribed
from feedtide.operators.rosters import get_initial_rosters
from feedtide.operators.tallies import sum_by_key
from feedtide.plans.applications import published
from feedtide.plans.common import read_raw
from feedtide.session import run_concurrently, new_scratch_path
from feedtide.sinks.payloads import (
    ANOMALIES,
    CHANNEL_COUNTS,
    LOG,
    VANDALISM,
    read_snapshots,
)
from feedtide.sinks.targets import FolderTarget
from feedtide.sources.replay import ReplaySource
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import read_table, table_path
from feedtide.streaming.clock import ReplayClock
from feedtide.streaming.edit_monitor import MonitorSettings, start_edit_monitor
from feedtide.streaming.leaderboard import (
    activity_window,
    feed_store,
    start_leaderboard,
)
from feedtide.streaming.queries import AVAILABLE_NOW_TRIGGER
from feedtide.streaming.standings import LeaderboardSettings, open_standings_table

# Default times at which the restart drills stop each application.
DEFAULT_MONITOR_STOP = epoch_ms("2024-01-02T05:30:00")
DEFAULT_LEADERBOARD_STOP = epoch_ms("2024-01-01T16:00:00")


def edit_monitor_restart(
    spark: SparkSession, data_dir: str, stop_ms: int = DEFAULT_MONITOR_STOP
) -> DataFrame:
    """Restart the edit monitor at ``stop_ms`` and summarize the output of both runs per channel."""
    lines = read_table(spark, data_dir, "edit_lines")
    channels = read_table(spark, data_dir, "channels")
    source = ReplaySource(
        [
            lines.filter(f"landed_at < {timestamp_literal(stop_ms)}"),
            lines.filter(f"landed_at >= {timestamp_literal(stop_ms)}"),
        ]
    )
    target = FolderTarget(spark, new_scratch_path(spark, "published"))
    checkpoint = new_scratch_path(spark, "checkpoint")

    def process_next_batch() -> DataFrame:
        """Process the next batch and return the log. Files are listed eagerly, so later runs don't change it."""
        source.land_next()
        start_edit_monitor(
            spark,
            source.path,
            target,
            checkpoint,
            channels,
            trigger=AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
        return published(target, LOG)

    log_before_stop = process_next_batch()
    full_log = process_next_batch()
    return sum_by_key(
        "channel",
        log_before_stop.selectExpr("channel", "1 AS logged_before_stop"),
        full_log.selectExpr("channel", "1 AS logged"),
        published(target, VANDALISM).selectExpr("channel", "1 AS reverts"),
        published(target, CHANNEL_COUNTS).selectExpr("channel", "count"),
        published(target, ANOMALIES).selectExpr("channel", "1 AS profiles"),
    )


def leaderboard_restart(
    spark: SparkSession, data_dir: str, stop_ms: int = DEFAULT_LEADERBOARD_STOP
) -> DataFrame:
    """Restart the leaderboard at ``stop_ms`` and return each member's high-water mark and event counts."""
    polls = read_table(spark, data_dir, "polls")
    roster_path = table_path(data_dir, "member_pages")
    stop_seqs = (
        polls.filter(f"polled_at >= {timestamp_literal(stop_ms)}")
        .groupBy("username")
        .agg(*exprs("min(poll_seq) AS stop_seq"))
    )
    flagged_polls = polls.join(stop_seqs, "username", "left").selectExpr(
        "*", "stop_seq IS NULL OR poll_seq < stop_seq AS early"
    )
    source = ReplaySource(
        [
            flagged_polls.filter(predicate).drop("stop_seq", "early")
            for predicate in ("early", "NOT early")
        ]
    )
    reports_dir = new_scratch_path(spark, "reports")
    checkpoint = new_scratch_path(spark, "checkpoint")

    def process_next_batch() -> DataFrame:
        source.land_next()
        start_leaderboard(
            spark,
            roster_path,
            source.path,
            reports_dir,
            checkpoint,
            trigger=AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
        return feed_store(spark, checkpoint).events.read()

    events_before_stop = process_next_batch()
    all_events = process_next_batch()
    members = (
        get_initial_rosters(read_table(spark, data_dir, "member_pages"))
        .select("username")
        .distinct()
    )
    return sum_by_key(
        "username",
        feed_store(spark, checkpoint).cursors.read().select("username", "last_id"),
        events_before_stop.selectExpr("username", "1 AS emitted_before_stop"),
        all_events.selectExpr("username", "1 AS emitted"),
        activity_window(spark, checkpoint).counts(),
    ).join(members, "username", "left_semi")


def live_idle_refresh(
    spark: SparkSession,
    data_dir: str,
    idle_refreshes: int = 2,
    refresh_ms: int = REFRESH_INTERVAL_MS,
) -> DataFrame:
    """Run both applications on a processing-time trigger until their published counts drop to zero.

    The first refresh ingests all recorded input, and no data arrives afterwards. Each clock then advances
    in real time from the application's last counted row. Windows are only ``idle_refreshes`` ticks long,
    to avoid waiting a day for rows to expire. Returns one row per application and refresh, with the number
    of ``entries`` published and their total ``count``. A refresh is ``on_time`` if it skipped no tick and
    finished within one refresh interval.
    """
    roster_path = table_path(data_dir, "member_pages")
    channels = read_table(spark, data_dir, "channels")
    edits = subscribed(
        parse_notices(read_raw(spark, data_dir, "edit_lines")),
        read_subscription(spark, channels),
    )
    members = get_initial_rosters(read_table(spark, data_dir, "member_pages"))
    events = new_events(parse_polls(read_raw(spark, data_dir, "polls"))).join(
        members, "username", "left_semi"
    )
    start_ticks = run_concurrently(
        spark, [partial(_tick_after_last, df, refresh_ms) for df in (edits, events)]
    )
    clocks = {
        name: ReplayClock(start_ms, refresh_ms)
        for name, start_ms in zip(("edit_monitor", "leaderboard"), start_ticks)
    }

    window_settings = {
        "window_ms": idle_refreshes * refresh_ms,
        "refresh_ms": refresh_ms,
    }
    trigger = {"processingTime": f"{refresh_ms} milliseconds"}
    target = FolderTarget(spark, new_scratch_path(spark, "published"))
    checkpoint = new_scratch_path(spark, "checkpoint")
    active_queries: dict[str, StreamingQuery] = {}
    try:
        active_queries["edit_monitor"] = start_edit_monitor(
            spark,
            table_path(data_dir, "edit_lines"),
            target,
            new_scratch_path(spark, "checkpoint"),
            channels,
            settings=MonitorSettings(**window_settings),
            clock=clocks["edit_monitor"],
            trigger=trigger,
        )
        active_queries["leaderboard"] = start_leaderboard(
            spark,
            roster_path,
            table_path(data_dir, "polls"),
            new_scratch_path(spark, "reports"),
            checkpoint,
            settings=LeaderboardSettings(**window_settings, kept_standings=sys.maxsize),
            clock=clocks["leaderboard"],
            trigger=trigger,
        )
        durations = run_concurrently(
            spark,
            [
                partial(_stop_after, query, idle_refreshes + 1)
                for query in active_queries.values()
            ],
        )
    finally:
        for query in active_queries.values():
            query.stop()

    refresh_metrics = []
    for (application, clock), batch_durations in zip(clocks.items(), durations):
        ticks = [reading - reading % refresh_ms for reading in clock.readings]
        for batch_id, duration_ms in enumerate(batch_durations):
            on_time = duration_ms <= refresh_ms and (
                not batch_id or ticks[batch_id] - ticks[batch_id - 1] == refresh_ms
            )
            refresh_metrics.append(
                (application, batch_id, ticks[batch_id], duration_ms, on_time)
            )
    rankings = read_snapshots(target.bodies(CHANNEL_COUNTS.route), CHANNEL_COUNTS)
    published_totals = (
        rankings.selectExpr("'edit_monitor' AS application", "load AS refresh", "count")
        .union(
            open_standings_table(spark, checkpoint)
            .read()
            .selectExpr("'leaderboard'", "load", "count")
        )
        .groupBy("application", "refresh")
        .agg(*exprs("count(*) AS entries", "sum(count) AS count"))
    )
    schema = "application STRING, refresh BIGINT, tick_ms BIGINT, took_ms BIGINT, on_time BOOLEAN"
    return (
        spark.createDataFrame(refresh_metrics, schema)
        .join(published_totals, ["application", "refresh"], "left")
        .fillna(0)
    )


def _stop_after(query: StreamingQuery, batches: int) -> list[int]:
    """Stop the query after ``batches`` micro-batches and return their durations in milliseconds."""
    while True:
        durations = [
            p.durationMs for p in query.recentProgress if "addBatch" in p.durationMs
        ]
        if len(durations) >= batches or query.awaitTermination(0.5):
            query.stop()
            return [duration["triggerExecution"] for duration in durations[:batches]]


def _tick_after_last(rows: DataFrame, step_ms: int) -> int:
    return rows.selectExpr(
        f"coalesce({tick_after('max(timestamp)', step_ms)}, 0)"
    ).first()[0]
