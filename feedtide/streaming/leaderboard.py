"""Streaming leaderboard that turns overlapping feed responses into per-org reports of the most active members."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.loads.feeds import FeedStore
from feedtide.operators.rosters import get_initial_rosters
from feedtide.operators.windows import count_by_pane
from feedtide.session import materialize, ensure_min_partitions
from feedtide.sources.tables import read_landed, stream_landed
from feedtide.streaming.clock import Clock, BatchTimeLog
from feedtide.streaming.queries import (
    REFRESH_TRIGGER,
    Trigger,
    start_foreach_batch,
    with_heartbeat,
)
from feedtide.streaming.standings import LeaderboardSettings, StandingsPublisher
from feedtide.streaming.window_state import RunningTotals


def start_leaderboard(
    spark: SparkSession,
    roster: str,
    polls: str | DataFrame,
    reports: str,
    checkpoint: str,
    *,
    settings: LeaderboardSettings = LeaderboardSettings(),
    clock: Clock | None = None,
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Start the leaderboard query, or resume it from ``checkpoint``.

    ``roster`` is the path to the raw roster pages; each org's earliest fetch is read once at startup.
    ``polls`` is a landing path or a stream of feed responses; see `FeedStore` for late data handling.
    One text file per org is written to ``reports``. See `start_edit_monitor` for ``clock``.
    """
    poll_stream = (
        stream_landed(spark, polls, "polls") if isinstance(polls, str) else polls
    )
    members = get_initial_rosters(
        ensure_min_partitions(
            settings.followed(read_landed(spark, roster, "member_pages"))
        )
    )
    leaderboard = Leaderboard(spark, members, reports, checkpoint, settings, clock)
    return start_foreach_batch(
        with_heartbeat(poll_stream) if clock else poll_stream,
        leaderboard.refresh,
        checkpoint,
        trigger,
    )


def feed_store(spark: SparkSession, checkpoint: str) -> FeedStore:
    """Open the store of high-water marks, new events and rejected records under ``checkpoint``."""
    return FeedStore(spark, f"{checkpoint}/feeds")


def activity_window(
    spark: SparkSession,
    checkpoint: str,
    settings: LeaderboardSettings = LeaderboardSettings(),
) -> RunningTotals:
    """Open the per-user sliding-window event counts under ``checkpoint``."""
    return RunningTotals(
        spark,
        f"{checkpoint}/window",
        ["username"],
        settings.window_ms,
        settings.compact_every,
    )


class Leaderboard:
    """Updates the leaderboard from micro-batches of raw polls.

    High-water marks and counts are stored per polled user and joined to the roster only for ranking.
    A user in many orgs is therefore counted once, and members added on restart keep their history.
    """

    def __init__(
        self,
        spark: SparkSession,
        members: DataFrame,
        reports: str,
        checkpoint: str,
        settings: LeaderboardSettings = LeaderboardSettings(),
        clock: Clock | None = None,
    ):
        self._members = materialize(members, "roster")
        self._step_ms = settings.refresh_ms
        self._timeline = BatchTimeLog(spark, f"{checkpoint}/timeline", clock)
        self._feeds = feed_store(spark, checkpoint)
        self._window = activity_window(spark, checkpoint, settings)
        self._standings = StandingsPublisher(spark, reports, checkpoint, settings)

    def refresh(self, polls: DataFrame, batch_id: int) -> None:
        """Load the batch's new events, add them to the window, and rewrite every org's report."""
        self._feeds.load(polls, batch_id)
        batch_times = self._timeline.advance(batch_id, self._feeds.latest_us(batch_id))
        previous_ms, tick_ms = (
            batch_time.tick(self._step_ms) for batch_time in batch_times
        )
        panes = count_by_pane(
            self._feeds.events.read(batch_id), ["username"], self._step_ms
        )
        changed = self._members.join(
            self._window.slide(batch_id, panes, previous_ms, tick_ms),
            "username",
            "left_semi",
        )
        if tick_ms is not None:
            self._standings.refresh(
                batch_id,
                tick_ms,
                self._members,
                self._count,
                changed,
                orgs=self._members,
            )

    def _count(self, members: DataFrame) -> DataFrame:
        counts = self._window.counts(members.select("username"))
        return members.join(counts, "username").selectExpr("*", "true AS is_member")
