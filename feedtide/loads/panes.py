"""A persistent table of edit counts per page in ten-minute panes, with one day of retention."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import DAY, PROFILE_REFRESH_INTERVAL_MS
from feedtide.operators.series import PAGE_KEYS, page_panes
from feedtide.streaming.clock import BatchTimeLog
from feedtide.streaming.window_state import WindowState


class PagePaneStore:
    """Stores the edit ``count`` per page and pane (tumbling window).

    A pane expires once the latest loaded edit is ``retention_ms`` past its end. Late-arriving rows increment
    their event-time pane, but never restore an expired one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        pane_ms: int = PROFILE_REFRESH_INTERVAL_MS,
        retention_ms: int = DAY,
        compact_every: int = 3,
    ):
        self._pane_ms = pane_ms
        self._keep_ms = retention_ms
        self._timeline = BatchTimeLog(spark, f"{path}/timeline")
        self._window = WindowState(
            spark, f"{path}/panes", PAGE_KEYS, retention_ms, compact_every
        )

    def load(self, edits: DataFrame, batch_id: int) -> None:
        """Add the batch's counts and evict expired panes."""
        if self._window.needs(batch_id):
            _, latest = self._timeline.advance(
                batch_id, edits.selectExpr("unix_micros(max(timestamp))").first()[0]
            )
            latest_ms = None if latest.time_us is None else latest.time_us // 1000
            self._window.add(batch_id, page_panes(edits, self._pane_ms), latest_ms)

    def read(self) -> DataFrame:
        """Return the panes within the retention period."""
        retention_filter = (
            f"tick_ms > {(self._timeline.latest_us() or 0) // 1000 - self._keep_ms}L"
        )
        return (
            self._window.stored()
            .filter(retention_filter)
            .selectExpr(*PAGE_KEYS, "tick_ms AS pane_end_ms", "count")
        )
