"""Run the smaller streaming jobs by replaying historical data in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.loads.feeds import FeedStore
from feedtide.operators.notices import EDIT_SCHEMA
from feedtide.operators.undos import MATCH_SCHEMA
from feedtide.plans.common import with_timestamp_ms
from feedtide.session import new_scratch_path
from feedtide.sinks.tables import AppendTable
from feedtide.sources.replay import DEFAULT_NUM_BATCHES, replay, split_by_range
from feedtide.sources.tables import read_table
from feedtide.streaming.dedup import start_edit_dedup
from feedtide.streaming.page_bursts import PageBursts
from feedtide.streaming.queries import IMMEDIATE_TRIGGER
from feedtide.streaming.undo_match import start_undo_match
from feedtide.streaming.volumes import BatchVolumes


def stream_new_events(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Extract each user's new events from a response stream, tracking the high-water mark across batches."""
    store = FeedStore(spark, new_scratch_path(spark, "feed-store"))
    batches = split_by_range(
        read_table(spark, data_dir, "polls"), "poll_seq", num_batches
    )
    replay(batches, "polls", lambda polls: store.start(polls, IMMEDIATE_TRIGGER))
    return with_timestamp_ms(store.events.read().drop("load", "day"))


def stream_batch_volumes(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Count edits per channel and ten-second batch, updating the counts as late data arrives."""
    volumes = BatchVolumes(
        spark, new_scratch_path(spark, "batch-volumes"), compact_every=num_batches
    )
    batches = _split_by_arrival(
        spark, data_dir, "edits", num_batches, "channel", "timestamp", "landed_at"
    )
    replay(batches, "edits", lambda edits: volumes.start(edits, IMMEDIATE_TRIGGER))
    return volumes.table.read()


def stream_edit_dedup(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Deduplicate edits in a notice stream that has duplicates from multiple connections and resends."""
    table_path = new_scratch_path(spark, "distinct-edits")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    batches = _split_by_arrival(spark, data_dir, "edit_lines", num_batches)
    replay(
        batches,
        "edit_lines",
        lambda lines: start_edit_dedup(
            lines, table_path, checkpoint_path, IMMEDIATE_TRIGGER
        ),
    )
    return with_timestamp_ms(spark.read.schema(EDIT_SCHEMA).parquet(table_path))


def stream_undo_match(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Match each undo to the edit whose revision it references, regardless of arrival order."""
    table_path = new_scratch_path(spark, "undo-matches")
    checkpoint_path = new_scratch_path(spark, "checkpoint")
    batches = _split_by_arrival(spark, data_dir, "edits", num_batches)
    replay(
        batches,
        "edits",
        lambda edits: start_undo_match(
            edits, table_path, checkpoint_path, IMMEDIATE_TRIGGER
        ),
    )
    return with_timestamp_ms(
        AppendTable(spark, table_path, MATCH_SCHEMA).read().drop("load")
    )


def stream_page_bursts(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Detect bursts of edits per page, including pages with too little activity for an anomaly profile."""
    bursts = PageBursts(spark, new_scratch_path(spark, "checkpoint"))
    batches = _split_by_arrival(
        spark,
        data_dir,
        "edits",
        num_batches,
        "channel",
        "page",
        "username",
        "timestamp",
    )
    replay(batches, "edits", lambda edits: bursts.start(edits, IMMEDIATE_TRIGGER))
    return bursts.read()


def _split_by_arrival(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int, *columns: str
) -> list[DataFrame]:
    """Split a table into batches by arrival time, optionally selecting only the ``columns`` a job reads."""
    batches = split_by_range(
        read_table(spark, data_dir, table_name), "landed_at", num_batches
    )
    return [batch.select(*columns) if columns else batch for batch in batches]
