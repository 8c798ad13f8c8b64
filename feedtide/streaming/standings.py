"""Incremental per-org standings and report publishing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import is_in
from feedtide.functions.times import DAY, REFRESH_INTERVAL_MS
from feedtide.operators.ranking import DEFAULT_TOP_K, top_k
from feedtide.sinks.files import resolve_shared_uri
from feedtide.sinks.reports import (
    print_org_reports,
    with_report_lines,
    write_org_reports,
)
from feedtide.sinks.tables import AppendTable
from feedtide.streaming.window_state import COMPACT_EVERY

STANDINGS_SCHEMA = "org STRING, rank BIGINT, username STRING, count BIGINT, is_member BOOLEAN, timestamp_ms BIGINT, line STRING"


@dataclass(frozen=True)
class LeaderboardSettings:
    """Window, report length and retention settings for the leaderboard.

    If ``orgs`` is non-empty, only those orgs are tracked, and their reports are also printed.
    """

    orgs: Sequence[str] = ()
    window_ms: int = DAY
    refresh_ms: int = REFRESH_INTERVAL_MS
    top: int = DEFAULT_TOP_K
    kept_standings: int = 30
    compact_every: int = COMPACT_EVERY

    def followed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the tracked orgs."""
        return df.filter(is_in("org", self.orgs)) if self.orgs else df


def open_standings_table(spark: SparkSession, checkpoint: str) -> AppendTable:
    """Open the table of standings from recent refreshes under ``checkpoint``."""
    return AppendTable(spark, f"{checkpoint}/standings", STANDINGS_SCHEMA)


class StandingsPublisher:
    """Re-ranks changed orgs, reuses the previous standings for the rest, and writes every report.

    The first refresh after startup ranks all orgs, which handles both a replayed batch and a new roster.
    """

    def __init__(
        self,
        spark: SparkSession,
        reports: str,
        checkpoint: str,
        settings: LeaderboardSettings,
    ):
        self._reports = resolve_shared_uri(spark, reports)
        self._table = open_standings_table(spark, checkpoint)
        self._settings = settings
        self._previous: DataFrame | None = None

    def refresh(
        self,
        batch_id: int,
        tick_ms: int,
        roster: DataFrame,
        count_events: Callable[[DataFrame], DataFrame],
        changed_orgs: DataFrame,
        orgs: DataFrame,
    ) -> None:
        """Re-rank ``changed_orgs`` and write reports for all ``orgs``.

        ``count_events`` maps the ``roster`` rows of the orgs being ranked to a DataFrame with ``org``,
        ``username``, ``count`` and ``is_member`` columns.
        """
        columns = ("org", "rank", "username", "count", "is_member")
        changed_orgs = changed_orgs.select("org").distinct()
        if self._previous is not None:
            roster = roster.join(changed_orgs, "org", "left_semi")
        top_members = top_k(
            count_events(roster), "username", self._settings.top, within=["org"]
        ).select(*columns)
        if self._previous is not None:
            top_members = top_members.union(
                self._previous.join(changed_orgs, "org", "left_anti").select(*columns)
            )
            # Rebalance so the output file count does not grow with every refresh.
            top_members = top_members.hint("rebalance", "org")
        self._table.append(
            batch_id,
            with_report_lines(
                top_members.selectExpr("*", f"{tick_ms}L AS timestamp_ms")
            ),
        )
        self._table.expire(batch_id - self._settings.kept_standings)
        self._previous = report_lines = self._table.read(batch_id)
        write_org_reports(report_lines, orgs, self._reports)
        if self._settings.orgs:
            print_org_reports(report_lines, self._settings.orgs)
