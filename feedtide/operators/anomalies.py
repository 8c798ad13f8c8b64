"""Detect anomalies by comparing a page's latest hour with its daily baseline from `operators.series`."""

from pyspark.sql import DataFrame

from feedtide.functions import exprs, evaluate_once
from feedtide.functions.comments import is_vandalism_revert
from feedtide.functions.series import (
    count_active_buckets,
    sigma_clip,
    rms_deviation,
    is_latest_spike,
    plain_mean,
    weighted_mean,
)
from feedtide.functions.times import (
    HOUR,
    PROFILE_REFRESH_INTERVAL_MS,
    timestamp_literal,
)
from feedtide.operators.ordered import sessionize_intervals
from feedtide.operators.series import PAGE_KEYS, hourly_series, filter_active_series

# A count is an outlier if it is more than this many standard deviations above the mean.
OUTLIER_DEVIATIONS = 3


def profiles(series: DataFrame) -> DataFrame:
    """Add the weighted ``mean``, the ``standard_deviation`` around it, and the latest hour's ``count``."""
    return series.selectExpr("*", f"{weighted_mean('counts')} AS mean").selectExpr(
        "*",
        f"{rms_deviation('counts', 'mean')} AS standard_deviation",
        "counts[0] AS count",
    )


def compute_page_statistics(series: DataFrame) -> DataFrame:
    """Compute each page's active hours, unweighted and weighted means, and the deviation around each."""
    return series.selectExpr(
        "*",
        f"{plain_mean('counts')} AS plain_mean",
        f"{weighted_mean('counts')} AS weighted_mean",
    ).selectExpr(
        *PAGE_KEYS,
        f"{count_active_buckets('counts')} AS active_hours",
        "plain_mean",
        "weighted_mean",
        f"{rms_deviation('counts', 'plain_mean')} AS plain_deviation",
        f"{rms_deviation('counts', 'weighted_mean')} AS weighted_deviation",
    )


def find_anomaly_episodes(
    history: DataFrame,
    slide_ms: int = PROFILE_REFRESH_INTERVAL_MS,
    sigma_threshold: int = OUTLIER_DEVIATIONS,
) -> DataFrame:
    """Find runs of consecutive ticks where a page's latest hour is an outlier, with each run's earliest peak."""
    spikes = history.filter(is_latest_spike("counts", sigma_threshold)).selectExpr(
        *PAGE_KEYS, "tick_ms", "counts[0] AS count"
    )
    return (
        sessionize_intervals(
            spikes, keys=PAGE_KEYS, start="tick_ms", end="tick_ms", max_gap=slide_ms
        )
        .groupBy(*exprs(*PAGE_KEYS, "run_start AS from_ms"))
        .agg(
            *exprs(
                "max(tick_ms) AS to_ms",
                "max(count) AS peak_count",
                "min(struct(-count, tick_ms)).tick_ms AS peak_ms",
            )
        )
    )


def compute_clipped_baselines(
    series: DataFrame, sigma_threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Compute each page's sigma-clipped mean and deviation; ``spike`` is true if the latest hour was clipped."""
    return (
        series.selectExpr(
            *PAGE_KEYS,
            "counts[0] AS newest",
            evaluate_once(sigma_clip("counts", sigma_threshold), "rest"),
        )
        .selectExpr("*", f"{plain_mean('rest.kept')} AS mean")
        .selectExpr(
            *PAGE_KEYS,
            "rest.passes AS rounds",
            "CAST(size(rest.kept) AS BIGINT) AS kept",
            "mean",
            f"{rms_deviation('rest.kept', 'mean')} AS standard_deviation",
            "newest > array_max(rest.kept) AS spike",
        )
    )


def triage_anomalies(edits: DataFrame, as_of_ms: int) -> DataFrame:
    """Return active pages above their baseline, with a z-score and the last hour's editor and revert statistics."""
    above_baseline = (
        profiles(filter_active_series(hourly_series(edits, as_of_ms)))
        .filter("count > mean")
        .selectExpr(*PAGE_KEYS, "count", "(count - mean) / standard_deviation AS score")
    )
    last_hour_stats = (
        edits.filter(
            f"timestamp > {timestamp_literal(as_of_ms - HOUR)} AND timestamp <= {timestamp_literal(as_of_ms)}"
        )
        .groupBy(*PAGE_KEYS, "username")
        .agg(
            *exprs("count(*) AS edits", f"count_if({is_vandalism_revert()}) AS reverts")
        )
        .groupBy(*PAGE_KEYS)
        .agg(
            *exprs(
                "count(username) AS editors",
                "min(if(username IS NULL, NULL, struct(-edits, username))).username AS top_username",
                "max(if(username IS NULL, 0, edits)) AS top_count",
                "sum(reverts) AS reverts",
            )
        )
    )
    return above_baseline.join(last_hour_stats, list(PAGE_KEYS))
