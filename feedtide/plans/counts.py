"""Windowed counts and rankings, at a point in time or over the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import DAY, HOUR, MINUTE, REFRESH_INTERVAL_MS
from feedtide.operators import windows
from feedtide.operators.ranking import (
    CONSOLE_TOP_K,
    rank_all,
    compute_rank_changes,
    top_k,
)
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.sliding_top import top_k_per_tick, find_top_k_intervals
from feedtide.operators.windows import (
    count_by_pane,
    explode_runs_to_ticks,
    compute_sliding_count_runs,
    count_in_window,
)
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.session import materialize, new_scratch_path
from feedtide.sinks.reports import with_report_lines, write_report
from feedtide.sources.tables import read_table

EDITOR_KEYS = ("channel", "username")
DEFAULT_WATERMARK_DELAYS = (
    REFRESH_INTERVAL_MS,
    MINUTE,
    10 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
)


def channel_ranking(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Rank all channels by edit count in the hour before ``as_of_ms``."""
    counts = count_in_window(
        read_table(spark, data_dir, "edits"), ["channel"], as_of_ms, HOUR
    )
    return rank_all(counts, "channel").select("channel", "rank", "count")


def top_pages(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each channel's 20 most edited pages in the hour before ``as_of_ms``."""
    counts = count_in_window(
        read_table(spark, data_dir, "edits"), PAGE_KEYS, as_of_ms, HOUR
    )
    return top_k(counts, "page", within=["channel"]).select(
        "channel", "rank", "page", "count"
    )


def top_users(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Return each channel's 20 most active editors in the hour before ``as_of_ms``."""
    counts = count_in_window(
        read_table(spark, data_dir, "edits"), EDITOR_KEYS, as_of_ms, HOUR
    )
    return top_k(counts, "username", within=["channel"]).select(
        "channel", "rank", "username", "count"
    )


def activity_counts(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF
) -> DataFrame:
    """Count each user's events of any type in the 24 hours before ``as_of_ms``."""
    return count_in_window(
        read_table(spark, data_dir, "activity"), ["username"], as_of_ms, DAY
    )


def leaderboard_report(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """The 20 most active users of that day, also written to ``leaderboard.txt`` in ``folder``."""
    ranked_users = top_k(activity_counts(spark, data_dir, as_of_ms), "username").select(
        "rank", "username", "count"
    )
    report_lines = materialize(with_report_lines(ranked_users), "standings")
    write_report(report_lines, output_dir or new_scratch_path(spark, "report"))
    return report_lines


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per channel and page in one-hour tumbling windows."""
    return count_by_pane(read_table(spark, data_dir, "edits"), PAGE_KEYS, HOUR)


def user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per channel and editor in one-hour tumbling windows."""
    return count_by_pane(read_table(spark, data_dir, "edits"), EDITOR_KEYS, HOUR)


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-length encoded edit counts per page over a one-hour window sliding every ten seconds."""
    return compute_sliding_count_runs(
        read_table(spark, data_dir, "edits"), PAGE_KEYS, HOUR, REFRESH_INTERVAL_MS
    )


def sliding_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run-length encoded event counts per user over a 24-hour window sliding every ten seconds."""
    return compute_sliding_count_runs(
        read_table(spark, data_dir, "activity"), ["username"], DAY, REFRESH_INTERVAL_MS
    )


def top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console view's history: the top ten channels by last-hour edit count at every refresh."""
    runs = compute_sliding_count_runs(
        read_table(spark, data_dir, "edits"), ["channel"], HOUR, REFRESH_INTERVAL_MS
    )
    ranked_channels = top_k(
        explode_runs_to_ticks(runs, REFRESH_INTERVAL_MS),
        "channel",
        CONSOLE_TOP_K,
        within=["tick_ms"],
    )
    return ranked_channels.select("tick_ms", "rank", "channel", "count")


def top_page_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals each page spent in its channel's top 20, at full ten-second resolution."""
    return find_top_k_intervals(
        sliding_counts(spark, data_dir), "page", REFRESH_INTERVAL_MS, within=["channel"]
    )


def leaderboard_history(
    spark: SparkSession, data_dir: str, slide_ms: int = 10 * MINUTE
) -> DataFrame:
    """Compute the 24-hour activity leaderboard every ``slide_ms`` (ten minutes by default)."""
    runs = compute_sliding_count_runs(
        read_table(spark, data_dir, "activity"), ["username"], DAY, slide_ms
    )
    return top_k_per_tick(runs, "username", slide_ms).select(
        "tick_ms", "rank", "username", "count"
    )


def trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 20 pages per channel, with their count and rank in the previous hour."""
    return compute_rank_changes(
        page_counts(spark, data_dir), "page", HOUR, within=["channel"]
    ).selectExpr(
        "tick_ms", "channel", "rank", "page", "count", "previous_count", "previous_rank"
    )


def late_row_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published and corrected channel counts for the ten-minute ticks affected by late-arriving rows."""
    return windows.compute_late_corrections(
        read_table(spark, data_dir, "edits"), ["channel"], HOUR, 10 * MINUTE
    )


def lateness_budget(
    spark: SparkSession,
    data_dir: str,
    delays_ms: Sequence[int] = DEFAULT_WATERMARK_DELAYS,
) -> DataFrame:
    """Count each channel's edits that arrive later than each candidate delay, to help choose a watermark."""
    return windows.compute_late_arrival_rates(
        read_table(spark, data_dir, "edits"), ["channel"], delays_ms
    )
