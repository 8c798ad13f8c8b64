"""Test sketches against exact counts and models against held-out data."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from feedtide.functions.times import DAY, HOUR
from feedtide.models.forecast import train_and_forecast
from feedtide.models.rhythms import cluster_activity_profiles
from feedtide.models.vandalism import train_and_score
from feedtide.operators import sketches
from feedtide.operators.series import hourly_series
from feedtide.plans import anomalies_sql, counts_sql, estimates, vandalism_sql
from feedtide.sources.tables import read_table
from tests.support import (
    REVERT_COMMENT,
    T,
    data_dir,
    connect_duckdb,
    edit,
    physical_plan,
    rows,
    table,
)

SPLIT = estimates.DEFAULT_SPLIT


def run_exact_sql(sql):
    return connect_duckdb(data_dir("sf0.1")).sql(sql).df()


def run_approx_query(spark, query):
    return query(spark, data_dir("sf0.1")).toArrow().to_pandas()


def make_long_tail_df(spark, num_rows=600_000):
    """Build a DataFrame with rows split evenly among one hot key, a skewed head and a long tail of unique keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN '' WHEN 1 THEN 'head' || floor(1000 / (pmod(hash(id), 1000) + 1)) ELSE id || '' END"
    timestamp_expr = f"timestamp_millis(id * {3 * HOUR // num_rows})"
    return spark.range(num_rows, numPartitions=5).selectExpr(
        "'a' AS channel",
        f"{key_expr} AS page",
        f"{key_expr} AS username",
        f"{timestamp_expr} AS timestamp",
    )


def test_approx_distinct_counts_are_within_tolerance(spark):
    expected = run_exact_sql(
        """SELECT tick * 600000 AS tick_ms, channel, count(*) AS n, count(DISTINCT username) AS true_editors,
                  count(DISTINCT page) AS true_pages
           FROM (SELECT *, epoch_ms(timestamp) // 600000 + unnest(range(1, 7)) AS tick FROM edits) GROUP BY ALL"""
    )
    merged = run_approx_query(spark, estimates.approx_distinct_editors).merge(
        expected, how="outer"
    )
    assert (merged["count"] == merged["n"]).all()
    for column in ("editors", "pages"):
        assert (
            (merged[column] - merged[f"true_{column}"]).abs()
            <= np.maximum(2, 0.05 * merged[f"true_{column}"])
        ).all()


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark):
    result = sketches.estimate_distinct_editors(
        table(spark, "edits", [edit(page="", username=None)] * 2)
    )
    assert rows(result, "count", "editors", "pages") == [(2, 0, 1)] * 6


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    edits = make_long_tail_df(spark)
    exact_counts = dict(rows(edits.groupBy("page").count().where("count > 1")))
    approx_counts = dict(
        rows(sketches.find_heavy_hitter_pages(edits), "page", "estimate")
    )
    total = edits.count()
    assert {
        page for page, count in exact_counts.items() if count >= 0.005 * total
    } <= set(approx_counts)
    assert all(
        exact_counts[page] >= 0.004 * total
        and abs(n - exact_counts[page]) <= 0.0005 * total
        for page, n in approx_counts.items()
    )


def test_leaderboard_stays_within_error_bounds_when_sketch_overflows(spark):
    events = make_long_tail_df(spark)
    exact_counts = dict(rows(events.groupBy("username").count().where("count > 1")))
    result = rows(
        sketches.leaderboard(events, width_ms=3 * HOUR).where(f"tick_ms = {3 * HOUR}")
    )
    top_users = {name: estimate for _, _, name, estimate, _ in result}
    total = events.count()
    assert [(rank, window_total) for _, rank, _, _, window_total in result] == [
        (n, total) for n in range(1, 21)
    ]
    assert all(
        abs(estimate - exact_counts[name]) <= 0.0002 * total
        for name, estimate in top_users.items()
    )
    assert (
        max(n for name, n in exact_counts.items() if name not in top_users)
        <= min(map(exact_counts.get, top_users)) + 0.0004 * total
    )


@pytest.mark.parametrize("stars", [0, 3])
def test_leaderboard_fills_all_ranks_in_one_scan_with_few_heavy_hitters(
    spark, tmp_path, capsys, stars
):
    tail_events = spark.range(200_000).selectExpr("'u' || id % 100000 AS username")
    events = tail_events.union(
        spark.range(stars * 500).selectExpr("'star' || id div 500")
    )
    events.selectExpr("*", "timestamp_millis(0) AS timestamp").write.parquet(
        str(tmp_path / "events")
    )
    leaderboard = sketches.leaderboard(
        spark.read.parquet(str(tmp_path / "events")), width_ms=HOUR
    )
    plan = physical_plan(leaderboard, capsys)
    assert (
        plan.count("FileScan") == 1
        and "hashpartitioning(username" not in plan
        and "approx_top_k" in plan
    )
    top_users = dict(rows(leaderboard, "username", "estimate"))
    assert (
        len(top_users) == 20
        and sum(name.startswith("star") for name in top_users) == stars
    )
    assert all(
        abs(estimate - (500 if "star" in name else 2)) <= 0.0002 * 200_000
        for name, estimate in top_users.items()
    )


def test_leaderboard_is_exact_within_sketch_capacity(spark):
    counts = counts_sql.counts_at_ticks("activity", "username", DAY, HOUR)
    expected = run_exact_sql(counts_sql.ranked(counts, "tick_ms", "username"))
    merged = run_approx_query(spark, estimates.approx_leaderboard).merge(
        expected, how="outer"
    )
    assert (merged["estimate"] == merged["count"]).all()


@pytest.mark.parametrize("max_page_rows", [5, 10**6])
def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, max_page_rows):
    rng = random.Random(9)
    tied_edits = [
        edit(T + rng.randrange(spread), channel=f"ties{spread}")
        for spread in (1, 30, 200)
        for _ in range(300)
    ]
    edits = read_table(spark, data_dir("sf0.01"), "edits").union(
        table(spark, "edits", tied_edits)
    )
    times, gaps = defaultdict(list), defaultdict(list)
    for channel, page, ms in rows(
        edits.where("page IS NOT NULL"), "channel", "page", "unix_millis(timestamp)"
    ):
        times[channel, page].append(ms)
    for (channel, _), page_times in times.items():
        gaps[channel].extend(np.diff(page_times))
    result = rows(
        sketches.compute_edit_gap_quantiles(edits, max_page_rows=max_page_rows)
    )
    assert {channel: n for channel, n, *_ in result} == {
        channel: len(values) for channel, values in gaps.items() if values
    }
    for channel, n, *quantiles in result:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = math.ceil((probability + 0.005) * n)
            assert value in sorted(gaps[channel])[min_rank - 1 : max_rank]


def test_classifier_exceeds_auc_threshold_on_held_out_edits(spark):
    expected = run_exact_sql(
        f"""SELECT channel, diff, count(reverted_diff) > 0 AS reverted FROM edits
            LEFT JOIN (SELECT channel, reverted_diff AS diff, reverted_diff FROM ({vandalism_sql.REVERTED_EDITS}))
                USING (channel, diff)
            WHERE {vandalism_sql.IS_ENGLISH} AND diff != '' GROUP BY ALL HAVING epoch_ms(min(timestamp)) >= {SPLIT}"""
    )
    merged = run_approx_query(spark, estimates.vandalism_classifier).merge(
        expected, how="outer"
    )
    assert (merged["label"] == merged["reverted"]).all() and merged["score"].between(
        0, 1
    ).all()
    positive_ranks = merged["score"].rank()[merged["label"] == 1]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(merged) - len(positive_ranks)
    )
    assert roc_auc > 0.8


def test_reverts_after_split_do_not_leak_into_training(spark):
    edits = [
        edit(SPLIT - 5, "Old", "192.0.2.1", "", "d1"),
        edit(SPLIT - 5, "Fine", diff="d2"),
    ]
    edits += [
        edit(SPLIT + 1, "New", "192.0.2.2", "", "d3"),
        edit(SPLIT + 1, "Fine", diff="d4"),
    ]
    edits += [
        edit(SPLIT + 2, page, comment=REVERT_COMMENT, diff=None)
        for page in ("Old", "New")
    ]
    positive, negative = rows(
        train_and_score(table(spark, "edits", edits), SPLIT), "diff", "label", "score"
    )
    assert (positive[:2], negative[:2]) == (("d3", 1), ("d4", 0)) and positive[
        2
    ] == negative[2]


def test_forecast_outperforms_weighted_mean_on_held_out_hours(spark):
    expected = run_exact_sql(
        f"""SELECT tick_ms, channel, page, mean, (SELECT count(*) FROM edits e WHERE e.channel = p.channel
                AND e.page = p.page AND epoch_ms(timestamp) - tick_ms BETWEEN 1 AND {HOUR}) AS next_hour
            FROM ({anomalies_sql.SLIDING_PROFILES}) p WHERE tick_ms IN {tuple(range(SPLIT, SPLIT + 6 * HOUR, HOUR))}"""
    )
    merged = run_approx_query(spark, estimates.page_edit_forecast).merge(
        expected, how="outer"
    )
    assert (merged["actual"] == merged["next_hour"]).all() and np.allclose(
        merged["baseline"], merged["mean"]
    )
    assert (merged["forecast"] >= 0).all()
    assert ((merged["forecast"] - merged["actual"]) ** 2).sum() < 0.9 * (
        (merged["baseline"] - merged["actual"]) ** 2
    ).sum()


def test_forecast_falls_back_to_baseline_without_training_data(spark):
    edits = [
        edit(SPLIT + hour * HOUR) for hour in range(-10, 3) for _ in range(hour + 11)
    ]
    result = rows(
        train_and_forecast(table(spark, "edits", edits), SPLIT, 2),
        "actual",
        "forecast = baseline",
    )
    assert result == [(12, True), (13, True)]


def test_within_cluster_variance_is_below_total_variance(spark):
    buckets = run_exact_sql(
        f"FROM ({anomalies_sql.BUCKET_COUNTS}) SEMI JOIN ({anomalies_sql.ANOMALY_PROFILE}) USING (channel, page)"
    )
    counts = buckets.pivot(index=["channel", "page"], columns="bucket", values="count")
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        run_approx_query(spark, estimates.page_rhythm_clusters)
        .set_index(["channel", "page"])
        .sort_index()
    )
    assert result.index.equals(counts.index) and set(result["cluster"]) == {0, 1, 2, 3}
    centroids = profiles.groupby(result["cluster"]).transform("mean")
    assert np.allclose(result["distance"], np.linalg.norm(profiles - centroids, axis=1))
    assert (result["distance"] ** 2).sum() <= 0.9 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_normalized_profiles_share_a_cluster(spark):
    edits = table(
        spark,
        "edits",
        [edit(T - age * HOUR, page) for page in "abb" for age in range(3)],
    )
    assert rows(
        cluster_activity_profiles(hourly_series(edits, T)),
        "page",
        "count",
        "cluster",
        "distance",
    ) == [
        ("a", 3, 0, 0.0),
        ("b", 6, 0, 0.0),
    ]
