"""Checkpointed state for sliding-window counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import HOUR, floor_to
from feedtide.operators.windows import sum_counts
from feedtide.sinks.tables import MergeTable

# Five minutes of ten-second batches.
COMPACT_EVERY = 30


class WindowState:
    """Stores counts per key and pane until the pane expires from the window.

    Spark cannot rank a streaming aggregate, and its sliding windows would update hundreds or thousands
    of state entries per row. Instead, each batch writes only its own pane counts, and a refresh runs a batch
    query over the active panes. Expired panes are never written. The table is partitioned by hour, so
    compaction can skip closed partitions and drop expired ones entirely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        width_ms: int,
        compact_every: int = COMPACT_EVERY,
        head_start: int = 0,
    ):
        self.keys = list(keys)
        self._width_ms = width_ms
        self._unexpired = "true"
        schema = _schema(keys, "tick_ms", "count")
        partition_expr = f"{floor_to('tick_ms - 1', HOUR)} div {HOUR}"
        self._table = MergeTable(
            spark,
            path,
            schema,
            self._combine,
            compact_every,
            partition_expr,
            head_start,
        )

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch still needs to be added."""
        return self._table.needs(batch_id)

    def add(self, batch_id: int, panes: DataFrame, now_ms: int | None) -> None:
        """Merge a batch's ``count`` per key and ``tick_ms``, and evict panes expired as of ``now_ms``."""
        if now_ms is not None:
            self._unexpired = f"tick_ms > {now_ms - self._width_ms}L"
        self._table.merge(
            batch_id,
            panes,
            None if now_ms is None else (now_ms - self._width_ms) // HOUR,
        )

    def stored(self) -> DataFrame:
        """Return one row per key and stored pane. The oldest hourly partition may still contain expired panes."""
        return self._table.read()

    def panes(self, after_ms: int, through_ms: int) -> DataFrame:
        """Return the partial counts of panes ending in ``(after_ms, through_ms]``."""
        hours = range(after_ms // HOUR, (through_ms - 1) // HOUR + 1)
        return self._table.read_uncombined(hours).filter(
            _tick_range_predicate(after_ms, through_ms)
        )

    def counts(self, tick_ms: int) -> DataFrame:
        """Return the ``count`` per key for the window ending at ``tick_ms``."""
        return sum_counts(self.panes(tick_ms - self._width_ms, tick_ms), self.keys)

    def _combine(self, panes: DataFrame) -> DataFrame:
        # Sort by time to enable data skipping when reading only a few panes.
        return sum_counts(
            panes.filter(self._unexpired), [*self.keys, "tick_ms"]
        ).sortWithinPartitions("tick_ms")


class RunningTotals:
    """Maintains incremental counts for long sliding windows with many panes per key.

    A running total per key is stored alongside the panes. Each batch adds the panes entering the window and
    subtracts those leaving it, so a refresh reads about one row per key plus the panes at the two window
    boundaries instead of scanning the whole window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        width_ms: int,
        compact_every: int = COMPACT_EVERY,
    ):
        self._width_ms = width_ms
        self._window = WindowState(
            spark, f"{path}/panes", keys, width_ms, compact_every
        )
        self._totals = MergeTable(
            spark,
            f"{path}/totals",
            _schema(keys, "count"),
            self._combine,
            compact_every,
        )

    def slide(
        self, batch_id: int, panes: DataFrame, from_ms: int | None, to_ms: int | None
    ) -> DataFrame:
        """Add a batch's panes and advance the window end from ``from_ms`` to ``to_ms`` (None if no tick yet).

        Return the keys whose count may have changed, possibly with duplicates.
        """
        deltas = panes.filter(
            "false"
            if to_ms is None
            else _tick_range_predicate(to_ms - self._width_ms, to_ms)
        )
        if from_ms is not None:
            entering = self._window.panes(from_ms, to_ms)
            leaving = self._window.panes(
                from_ms - self._width_ms, to_ms - self._width_ms
            )
            deltas = deltas.unionByName(entering).unionByName(
                leaving.withColumn("count", -leaving["count"])
            )
        # Add the panes last so a replayed batch computes its deltas from the same stored panes.
        self._totals.merge(batch_id, deltas.drop("tick_ms"))
        self._window.add(batch_id, panes, to_ms)
        return deltas.select(*self._window.keys)

    def counts(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the ``count`` for ``keys`` (all keys if None) as of the last `slide`."""
        return self._totals.read() if keys is None else self._totals.read_matching(keys)

    def _combine(self, deltas: DataFrame) -> DataFrame:
        return sum_counts(deltas, self._window.keys).filter("count != 0")


def _schema(keys: Sequence[str], *bigint_columns: str) -> str:
    return ", ".join(
        [
            *(f"{key} STRING" for key in keys),
            *(f"{column} BIGINT" for column in bigint_columns),
        ]
    )


def _tick_range_predicate(after_ms: int, through_ms: int) -> str:
    return f"tick_ms > {after_ms}L AND tick_ms <= {through_ms}L"
