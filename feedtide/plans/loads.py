"""Backfills that load historical data into new tables and read back the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedtide.loads.archive import EditArchive
from feedtide.loads.feeds import FeedStore
from feedtide.loads.notices import NoticeStore
from feedtide.loads.panes import PagePaneStore
from feedtide.loads.rosters import RosterHistory
from feedtide.plans.common import with_timestamp_ms
from feedtide.session import new_scratch_path
from feedtide.sources.replay import DEFAULT_NUM_BATCHES, split_by_range
from feedtide.sources.tables import read_table, table_path


def edit_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw notices into edit history and quarantine tables and return reconciliation counts for all lines."""
    store = NoticeStore(spark, new_scratch_path(spark, "notice-store"))
    store.load_new_files(table_path(data_dir, "edit_lines"))
    return store.account()


def polls_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed responses into new-event and quarantine tables and return reconciliation counts per user."""
    store = FeedStore(spark, new_scratch_path(spark, "feed-store"))
    store.load_new_files(table_path(data_dir, "polls"))
    return store.account()


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed responses, then recover the events quarantined only for having an unknown type."""
    path = new_scratch_path(spark, "feed-store")
    FeedStore(spark, path).load_new_files(table_path(data_dir, "polls"))
    return with_timestamp_ms(FeedStore(spark, path).replay_quarantine())


def edit_archive_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Upsert edits in arrival order into a deduplicated archive with one row per change."""
    archive = EditArchive(spark, new_scratch_path(spark, "archive"))
    _backfill(
        archive.load, read_table(spark, data_dir, "edits"), "landed_at", num_batches
    )
    return archive.changes.read()


def pane_counts_merge(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Merge edits in arrival order into ten-minute page counts for the last 24 hours."""
    store = PagePaneStore(spark, new_scratch_path(spark, "page-panes"))
    _backfill(
        store.load, read_table(spark, data_dir, "edits"), "landed_at", num_batches
    )
    return store.read()


def user_cursor_upsert(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Load new events in incremental batches and return each user's final cursor."""
    store = FeedStore(
        spark, new_scratch_path(spark, "feed-store"), compact_every=num_batches
    )
    _backfill(store.load, read_table(spark, data_dir, "polls"), "poll_seq", num_batches)
    return store.cursors.read()


def roster_merge(spark: SparkSession, data_dir: str, num_batches: int = 2) -> DataFrame:
    """Merge successive roster snapshots into a membership history, skipping invalid fetches."""
    history = RosterHistory(
        spark, new_scratch_path(spark, "roster-history"), compact_every=num_batches
    )
    _backfill(
        history.load,
        read_table(spark, data_dir, "member_pages"),
        "fetched_at",
        num_batches,
    )
    return history.memberships.read()


def _backfill(
    load_batch: Callable[[DataFrame, int], None],
    df: DataFrame,
    order_col: str,
    num_batches: int,
) -> None:
    for batch_id, batch_df in enumerate(split_by_range(df, order_col, num_batches)):
        load_batch(batch_df, batch_id)
