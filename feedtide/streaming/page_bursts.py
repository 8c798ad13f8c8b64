"""Streaming detection of edit bursts per page."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.times import DAY
from feedtide.operators.bursts import (
    BURST_EDIT_THRESHOLD,
    MAX_SESSION_GAP_MS,
    detect_bursts,
    get_pane_editors,
    merge_sessions,
    build_partial_sessions,
)
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.tallies import union_by_name
from feedtide.session import cached, run_concurrently
from feedtide.sinks.tables import AppendTable, MergeTable
from feedtide.streaming.queries import REFRESH_TRIGGER, Trigger, start_foreach_batch
from feedtide.streaming.window_state import COMPACT_EVERY

RUN_SCHEMA = "channel STRING, page STRING, from_ms BIGINT, to_ms BIGINT, count BIGINT"
BURST_SCHEMA = f"{RUN_SCHEMA}, editors BIGINT"
PAGE_EDITOR_SCHEMA = "channel STRING, page STRING, pane_ms BIGINT, username STRING"


class PageBursts:
    """Maintains a burst table derived from per-page session and editor tables, all partitioned by day.

    A built-in session window would have to drop late rows or re-emit all results, and would store all
    editors of a hot page in one value. Here sessions never close, so a late row can extend or merge sessions
    of any age. A micro-batch reads only the partitions it affects, plus any others that its sessions span.

    If ``alerts_path`` is set, each micro-batch also appends its new or updated bursts there.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        alerts_path: str | None = None,
        max_gap_ms: int = MAX_SESSION_GAP_MS,
        edit_threshold: int = BURST_EDIT_THRESHOLD,
        compact_every: int = COMPACT_EVERY,
    ):
        self._checkpoint = checkpoint
        self._max_pause_ms = max_gap_ms
        self._calm_edits = edit_threshold
        self._alerts = (
            AppendTable(spark, alerts_path, BURST_SCHEMA) if alerts_path else None
        )
        self._runs = MergeTable(
            spark,
            f"{checkpoint}/runs",
            RUN_SCHEMA,
            self._fuse_within_days,
            compact_every,
            f"from_ms div {DAY}",
        )
        self._sightings = MergeTable(
            spark,
            f"{checkpoint}/editors",
            PAGE_EDITOR_SCHEMA,
            _distinct,
            compact_every,
            f"pane_ms div {DAY}",
        )
        self._bursts = MergeTable(
            spark,
            f"{checkpoint}/bursts",
            f"{BURST_SCHEMA}, batch BIGINT",
            _latest,
            compact_every,
            f"from_ms div {DAY}",
        )

    def start(
        self, edits: DataFrame, trigger: Trigger = REFRESH_TRIGGER
    ) -> StreamingQuery:
        """Start the burst detection query on a stream of edits."""
        return start_foreach_batch(
            edits.select(*PAGE_KEYS, "username", "timestamp"),
            self.update,
            self._checkpoint,
            trigger,
        )

    def update(self, edits: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the state tables and upsert the affected bursts."""
        if not self._bursts.needs(batch_id):
            return
        with cached(
            build_partial_sessions(edits, self._max_pause_ms)
        ) as partial_sessions:
            tasks = [
                partial(self._days_near, partial_sessions),
                partial(self._runs.merge, batch_id, partial_sessions),
                partial(
                    self._sightings.merge,
                    batch_id,
                    get_pane_editors(edits, self._max_pause_ms),
                ),
            ]
            days = run_concurrently(edits.sparkSession, tasks)[0]
            while True:
                with cached(self._runs_through(partial_sessions, days)) as sessions:
                    missing_days = self._days_near(sessions) - days
                    if not missing_days:
                        return self._upsert(batch_id, sessions, days)
                days |= missing_days

    def read(self) -> DataFrame:
        """Return all bursts detected so far, including ongoing ones."""
        return self._bursts.read().filter("count IS NOT NULL").drop("batch")

    def _days_near(self, sessions: DataFrame) -> set[int]:
        """Return the day partitions that may hold stored sessions overlapping or adjacent to ``sessions``."""
        first_day = f"(from_ms - {2 * self._max_pause_ms}) div {DAY}"
        last_day = f"(to_ms + {self._max_pause_ms}) div {DAY}"
        days = sessions.selectExpr(f"explode(sequence({first_day}, {last_day})) AS day")
        return set(days.selectExpr("collect_set(day)").first()[0])

    def _runs_through(self, partial_sessions: DataFrame, days: set[int]) -> DataFrame:
        """Return the merged sessions containing the batch's stored partial sessions, reading only ``days``."""
        stored = self._runs.read_uncombined(days).join(
            partial_sessions, list(PAGE_KEYS), "left_semi"
        )
        markers = partial_sessions.selectExpr(
            *PAGE_KEYS, "from_ms", "to_ms", "0L AS count"
        )
        sessions = merge_sessions(
            stored.unionByName(markers),
            self._max_pause_ms,
            PAGE_KEYS,
            "bool_or(count = 0) AS touched",
        )
        return sessions.filter("touched").drop("touched")

    def _upsert(self, batch_id: int, sessions: DataFrame, days: set[int]) -> None:
        bursts = detect_bursts(
            sessions,
            self._sightings.read_uncombined(days),
            self._max_pause_ms,
            self._calm_edits,
        )
        if self._alerts:
            self._alerts.append(batch_id, bursts)
        # When a burst's start moves earlier, write a tombstone (null count) for its old key.
        tombstones = (
            self._bursts.read_uncombined(days)
            .join(
                sessions.filter(f"count > {self._calm_edits}").toDF(
                    *PAGE_KEYS, "start", "end", "total"
                ),
                list(PAGE_KEYS),
            )
            .filter("from_ms > start AND from_ms <= end")
            .select(*PAGE_KEYS, "from_ms")
        )
        self._bursts.merge(
            batch_id,
            union_by_name(bursts, tombstones).selectExpr("*", f"{batch_id}L AS batch"),
        )

    def _fuse_within_days(self, sessions: DataFrame) -> DataFrame:
        sessions_with_day = sessions.selectExpr("*", f"from_ms div {DAY} AS day")
        return merge_sessions(
            sessions_with_day, self._max_pause_ms, [*PAGE_KEYS, "day"]
        ).drop("day")


def _distinct(sightings: DataFrame) -> DataFrame:
    return sightings.distinct()


def _latest(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy(*PAGE_KEYS, "from_ms").agg(
        *exprs("max(struct(batch, to_ms, count, editors)) AS latest")
    )
    return latest.selectExpr(*PAGE_KEYS, "from_ms", "latest.*")
