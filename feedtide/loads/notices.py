"""Load raw notices into a typed edit history table and a quarantine table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import exprs
from feedtide.functions.times import utc_day
from feedtide.operators.notices import (
    EDIT_SCHEMA,
    REJECT_SCHEMA,
    accepted,
    get_rejected_notices,
    parse_notice_lines,
)
from feedtide.session import cached, run_concurrently, ensure_min_partitions
from feedtide.sinks.tables import AppendTable
from feedtide.sources.tables import stream_notices
from feedtide.streaming.queries import AVAILABLE_NOW_TRIGGER, start_foreach_batch


class NoticeStore:
    """Writes valid lines to ``edits`` (partitioned by UTC day) and all others, unmodified, to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.edits = AppendTable(
            spark, f"{path}/edits", f"{EDIT_SCHEMA}, day STRING", partition_by=("day",)
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", REJECT_SCHEMA)

    def load_new_files(self, landing_path: str) -> None:
        """Load the files in ``landing_path`` that have not been processed yet."""
        lines = stream_notices(self._spark, landing_path)
        start_foreach_batch(
            lines, self.load, self._path, AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    def load(self, lines: DataFrame, batch_id: int) -> None:
        """Parse the lines once and write both the valid and the rejected rows."""
        with cached(parse_notice_lines(ensure_min_partitions(lines))) as parsed_lines:
            edits = accepted(parsed_lines).selectExpr(
                "*", f"{utc_day('timestamp')} AS day"
            )
            run_concurrently(
                lines.sparkSession,
                [
                    partial(self.edits.append, batch_id, edits),
                    partial(
                        self.quarantine.append,
                        batch_id,
                        get_rejected_notices(parsed_lines),
                    ),
                ],
            )

    def account(self) -> DataFrame:
        """Count ``parsed`` and ``rejected`` lines and distinct ``pages`` per day and channel."""
        parsed = self.edits.read().select("day", "channel", "page")
        rejected = self.quarantine.read().selectExpr(
            utc_day("received_at"), "substr(channel, 2)", "NULL"
        )
        return (
            parsed.union(rejected)
            .groupBy("day", "channel")
            .agg(
                *exprs(
                    "count(page) AS parsed",
                    "count_if(page IS NULL) AS rejected",
                    "count(DISTINCT page) AS pages",
                )
            )
        )
