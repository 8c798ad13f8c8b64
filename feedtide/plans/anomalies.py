"""Anomaly detection queries that compare each page's last hour of edits with its 24-hour baseline."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.operators import anomalies
from feedtide.operators.series import (
    PAGE_KEYS,
    explode_buckets,
    hourly_series,
    filter_active_series,
    build_active_series_history,
)
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.sources.tables import read_table

PROFILE_COLUMNS = (*PAGE_KEYS, "mean", "standard_deviation", "count")


def bucket_counts(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each page's zero-filled hourly edit counts for the 24 hours up to ``as_of_ms``."""
    return explode_buckets(
        hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
    )


def series_statistics(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the unweighted and weighted mean of each page's hourly counts, and the standard deviation about each."""
    return anomalies.compute_page_statistics(
        hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
    )


def anomaly_profile(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each active page's last-hour edit count with its 24-hour weighted mean and standard deviation."""
    series = filter_active_series(
        hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
    )
    return anomalies.profiles(series).selectExpr(
        *PROFILE_COLUMNS, "tick_ms AS timestamp_ms"
    )


def sliding_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly profiles at every ten-minute tick over the full history."""
    history = build_active_series_history(read_table(spark, data_dir, "edits"))
    return anomalies.profiles(history).selectExpr("tick_ms", *PROFILE_COLUMNS)


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each page's consecutive anomalous ticks into episodes with a start, end and peak."""
    return anomalies.find_anomaly_episodes(
        build_active_series_history(read_table(spark, data_dir, "edits"))
    )


def anomaly_triage(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return pages with above-baseline activity, with their anomaly score, editor statistics and revert count."""
    return anomalies.triage_anomalies(read_table(spark, data_dir, "edits"), as_of_ms)


def clipped_baseline(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Compute a sigma-clipped baseline for each active page, so that spikes don't inflate it."""
    return anomalies.compute_clipped_baselines(
        filter_active_series(
            hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
        )
    )
