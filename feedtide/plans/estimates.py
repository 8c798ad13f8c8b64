"""Approximate queries based on sketches or machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import epoch_ms
from feedtide.models.forecast import train_and_forecast
from feedtide.models.rhythms import cluster_activity_profiles
from feedtide.models.vandalism import train_and_score
from feedtide.operators import sketches
from feedtide.operators.series import hourly_series, filter_active_series
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.sources.tables import read_table

# Default train/test split time: models are trained on earlier data and applied to later data.
DEFAULT_SPLIT = epoch_ms("2024-01-02T00:00:00")


def approx_distinct_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct editors and pages per channel over a one-hour window sliding every ten minutes."""
    return sketches.estimate_distinct_editors(read_table(spark, data_dir, "edits"))


def approx_heavy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages, with at least 0.5% of their channel's edits, using bounded memory."""
    return sketches.find_heavy_hitter_pages(read_table(spark, data_dir, "edits"))


def approx_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 24-hour leaderboard at every hour boundary from bounded-size hourly sketches."""
    return sketches.leaderboard(read_table(spark, data_dir, "activity"))


def approx_edit_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel quantiles of the time between a page's edits, to tune windows and burst thresholds."""
    return sketches.compute_edit_gap_quantiles(read_table(spark, data_dir, "edits"))


def vandalism_classifier(
    spark: SparkSession, data_dir: str, split_ms: int = DEFAULT_SPLIT
) -> DataFrame:
    """Score each change from ``split_ms`` onward for vandalism, using a model trained on earlier reverts."""
    return train_and_score(read_table(spark, data_dir, "edits"), split_ms)


def page_edit_forecast(
    spark: SparkSession, data_dir: str, split_ms: int = DEFAULT_SPLIT, hours: int = 6
) -> DataFrame:
    """Return hour-ahead forecasts and actual counts for regularly edited pages, hourly from ``split_ms``."""
    return train_and_forecast(read_table(spark, data_dir, "edits"), split_ms, hours)


def page_rhythm_clusters(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Cluster regularly edited pages by daily activity profile, with each page's distance to its centroid."""
    return cluster_activity_profiles(
        filter_active_series(
            hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
        )
    )
