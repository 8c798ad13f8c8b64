"""Edit counts per channel and batch interval, updated as late rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.times import DAY, REFRESH_INTERVAL_MS, tick_after
from feedtide.sinks.tables import MergeTable
from feedtide.streaming.queries import REFRESH_TRIGGER, Trigger, start_foreach_batch
from feedtide.streaming.window_state import COMPACT_EVERY

VOLUME_SCHEMA = "batch_ms BIGINT, channel STRING, count BIGINT, late BIGINT"


class BatchVolumes:
    """Maintains the edit ``count`` per ``batch_ms`` and channel.

    ``late`` is the number of those edits that landed after their batch interval ended. Counts are
    additive, so the stored table is the only state: no watermark is needed and late rows are never dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        step_ms: int = REFRESH_INTERVAL_MS,
        compact_every: int = COMPACT_EVERY,
    ):
        self._step_ms = step_ms
        self._path = path
        self.table = MergeTable(
            spark,
            f"{path}/volumes",
            VOLUME_SCHEMA,
            _sum_volumes,
            compact_every,
            f"batch_ms div {DAY}",
        )

    def start(
        self, edits: DataFrame, trigger: Trigger = REFRESH_TRIGGER
    ) -> StreamingQuery:
        """Start updating the table from a stream of edits. The checkpoint is stored next to the table."""
        return start_foreach_batch(
            edits.select("channel", "timestamp", "landed_at"),
            self.update,
            self._path,
            trigger,
        )

    def update(self, edits: DataFrame, batch_id: int) -> None:
        """Upsert the counts of one micro-batch."""
        increments = edits.selectExpr(
            "*", f"{tick_after('timestamp', self._step_ms)} AS batch_ms"
        ).selectExpr(
            "batch_ms",
            "channel",
            "1L AS count",
            "if(landed_at > timestamp_millis(batch_ms), 1L, 0L) AS late",
        )
        self.table.merge(batch_id, increments)


def _sum_volumes(volumes: DataFrame) -> DataFrame:
    return volumes.groupBy("batch_ms", "channel").agg(
        *exprs("sum(count) AS count", "sum(late) AS late")
    )
