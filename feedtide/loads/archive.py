"""A deduplicated archive of changes that tolerates redelivered and late-arriving edits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import exprs
from feedtide.functions.comments import revision, get_revision_partition
from feedtide.functions.notices import NOTICE_FIELDS
from feedtide.operators.ordered import group_by_text
from feedtide.session import run_concurrently
from feedtide.sinks.tables import AppendTable, MergeTable
from feedtide.sources.tables import SCHEMAS

CHANGE_SCHEMA = (
    "channel STRING, page STRING, diff STRING, username STRING, comment STRING,"
    " timestamp_ms BIGINT, last_ms BIGINT, sightings BIGINT"
)


class EditArchive:
    """Stores one row per (channel, diff) in ``changes`` and routes edits without a diff to ``quarantine``.

    Each change holds the fields of its earliest record, its last-seen time and its occurrence count. Each
    batch writes only its own rows. Infrequent compaction rewrites only the modified revision ranges.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 24):
        partition_expr = get_revision_partition(revision())
        self.changes = MergeTable(
            spark,
            f"{path}/changes",
            CHANGE_SCHEMA,
            _combine,
            compact_every,
            partition_expr,
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", SCHEMAS["edits"])

    def load(self, edits: DataFrame, batch_id: int) -> None:
        """Upsert the batch's changes and quarantine edits without a diff."""
        updates = edits.filter("diff != ''").selectExpr(
            "channel",
            *NOTICE_FIELDS,
            "unix_millis(timestamp) AS timestamp_ms",
            "unix_millis(timestamp) AS last_ms",
            "1L AS sightings",
        )
        write_tasks = [
            partial(
                self.quarantine.append,
                batch_id,
                edits.filter("diff IS NULL OR diff = ''"),
            )
        ]
        if self.changes.needs(batch_id):
            write_tasks.append(partial(self.changes.merge, batch_id, updates))
        run_concurrently(edits.sparkSession, write_tasks)


def _combine(sightings: DataFrame) -> DataFrame:
    return (
        group_by_text(sightings, "channel", "diff")
        .agg(
            *exprs(
                "min(struct(timestamp_ms, page, username, comment)) AS first",
                "max(last_ms) AS last_ms",
                "sum(sightings) AS sightings",
            )
        )
        .selectExpr("channel", "diff", "first.*", "last_ms", "sightings")
        .selectExpr("channel", *NOTICE_FIELDS, "timestamp_ms", "last_ms", "sightings")
    )
