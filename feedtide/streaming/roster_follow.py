"""Streaming leaderboard that applies roster changes while it runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.loads.rosters import RosterHistory, combine_stays
from feedtide.operators.tallies import union_by_name
from feedtide.operators.windows import count_by_pane
from feedtide.session import run_concurrently
from feedtide.sources.tables import stream_landed
from feedtide.streaming.clock import Clock, BatchTimeLog
from feedtide.streaming.leaderboard import feed_store
from feedtide.streaming.queries import (
    REFRESH_TRIGGER,
    Trigger,
    start_foreach_batch,
    with_heartbeat,
)
from feedtide.streaming.standings import LeaderboardSettings, StandingsPublisher
from feedtide.streaming.window_state import WindowState


def start_roster_follower(
    spark: SparkSession,
    pages: str | DataFrame,
    polls: str | DataFrame,
    reports: str,
    checkpoint: str,
    *,
    settings: LeaderboardSettings = LeaderboardSettings(),
    clock: Clock | None = None,
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Start or resume a leaderboard that tracks roster changes for ``settings.orgs`` (all orgs if empty).

    ``pages`` is a landing path or a stream of roster pages; all pages of a fetch must arrive together.
    See `start_leaderboard` for the other arguments. The two queries' checkpoints are not interchangeable.
    """
    pages = (
        stream_landed(spark, pages, "member_pages") if isinstance(pages, str) else pages
    )
    polls = stream_landed(spark, polls, "polls") if isinstance(polls, str) else polls
    combined = union_by_name(
        settings.followed(pages).selectExpr("*", "true AS is_page"),
        polls.selectExpr("*", "false AS is_page"),
    )
    follower = RosterFollower(spark, reports, checkpoint, settings, clock)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_pages = batch_df.filter("is_page")
        batch_polls = batch_df.filter("NOT is_page")
        follower.refresh(
            batch_pages.select(*pages.columns),
            batch_polls.select(*polls.columns),
            batch_id,
        )

    return start_foreach_batch(
        with_heartbeat(combined) if clock else combined,
        process_batch,
        checkpoint,
        trigger,
    )


class RosterFollower:
    """Attributes each event to the orgs its user belonged to at event time.

    Event counts are stored per user and millisecond, separately from memberships, so a roster fetch also
    applies to events that arrived before it. An org is recomputed only if its roster was fetched, or an
    event from a current or former member entered or left the window.
    """

    def __init__(
        self,
        spark: SparkSession,
        reports: str,
        checkpoint: str,
        settings: LeaderboardSettings = LeaderboardSettings(),
        clock: Clock | None = None,
    ):
        self._settings = settings
        self._timeline = BatchTimeLog(spark, f"{checkpoint}/timeline", clock)
        self._feeds = feed_store(spark, checkpoint)
        compact_every = settings.compact_every
        self._rosters = RosterHistory(spark, f"{checkpoint}/rosters", compact_every)
        self._window = WindowState(
            spark,
            f"{checkpoint}/events",
            ["username"],
            settings.window_ms,
            compact_every,
        )
        self._standings = StandingsPublisher(spark, reports, checkpoint, settings)

    def refresh(self, pages: DataFrame, polls: DataFrame, batch_id: int) -> None:
        """Apply the batch's valid roster fetches and new events, then rewrite every org's report."""
        load_tasks = [
            partial(self._rosters.load, pages, batch_id),
            partial(self._feeds.load, polls, batch_id),
        ]
        run_concurrently(polls.sparkSession, load_tasks)
        batch_times = self._timeline.advance(batch_id, self._feeds.latest_us(batch_id))
        previous_ms, tick_ms = (
            batch_time.tick(self._settings.refresh_ms) for batch_time in batch_times
        )
        changed_panes = [
            count_by_pane(self._feeds.events.read(batch_id), ["username"], step_ms=1)
        ]
        if previous_ms is not None:
            changed_panes += [
                self._window.panes(previous_ms - offset_ms, tick_ms - offset_ms)
                for offset_ms in (0, self._settings.window_ms)
            ]
        self._window.add(batch_id, changed_panes[0], tick_ms)
        if tick_ms is None:
            return
        memberships = self._rosters.memberships.read_uncombined()
        changed_orgs = union_by_name(
            memberships.join(union_by_name(*changed_panes), "username", "left_semi"),
            self._rosters.fetches.read(batch_id),
        )
        count_events = partial(self._count, tick_ms)
        self._standings.refresh(
            batch_id,
            tick_ms,
            memberships,
            count_events,
            changed_orgs,
            orgs=self._rosters.fetches.read(),
        )

    def _count(self, tick_ms: int, memberships: DataFrame) -> DataFrame:
        # Panes are keyed by their exclusive end, so a 1 ms pane's tick_ms is the event time plus 1.
        during_membership = (
            "joined_ms < tick_ms AND (left_ms IS NULL OR left_ms >= tick_ms)"
        )
        return (
            combine_stays(memberships)
            .join(
                self._window.panes(tick_ms - self._settings.window_ms, tick_ms),
                "username",
            )
            .groupBy("org", "username")
            .agg(
                *exprs(
                    f"sum(if({during_membership}, count, 0)) AS count",
                    "bool_or(left_ms IS NULL) AS is_member",
                )
            )
            .filter("count > 0")
        )
