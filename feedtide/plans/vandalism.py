"""Queries for vandalism, reverts, and disputes between editors."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.comments import is_english
from feedtide.operators import notices, reverts, undos
from feedtide.plans.common import with_timestamp_ms, read_raw
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import read_table


def vandalism_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits whose summary identifies them as vandalism reverts."""
    return with_timestamp_ms(
        reverts.filter_vandalism_reverts(read_table(spark, data_dir, "edits"))
    )


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each vandalism revert to the edit it reverted, with the delay between the two."""
    return with_timestamp_ms(
        reverts.find_reverted_edits(read_table(spark, data_dir, "edits"))
    )


def top_vandals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 accounts per channel whose edits were most often reverted as vandalism."""
    vandals = reverts.rank_top_vandals(
        reverts.find_reverted_edits(read_table(spark, data_dir, "edits"))
    )
    return vandals.selectExpr(
        "channel", "rank", "username", "count", "pages", "last_ms"
    )


def vandal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vandals into connected components, linking accounts reverted on the same page in the same hour."""
    return reverts.vandal_groups(
        reverts.find_reverted_edits(read_table(spark, data_dir, "edits"))
    )


def vandalism_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of edits that revert vandalism, per subscribed channel and hour, across both feeds."""
    edits = notices.merge_feeds(
        read_table(spark, data_dir, "edits"), read_raw(spark, data_dir, "edit_lines")
    )
    subscription = read_subscription(
        spark, read_table(spark, data_dir, "channels")
    ).filter(is_english())
    return reverts.compute_vandalism_rates(notices.subscribed(edits, subscription))


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of editors who undo each other on the same page, a common cause of high edit volume."""
    return undos.find_edit_wars(read_table(spark, data_dir, "edits"))


def undo_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each chain of undos back to the root edit that started the dispute."""
    return undos.undo_chains(read_table(spark, data_dir, "edits"))
