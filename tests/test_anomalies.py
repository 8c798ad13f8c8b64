import random
from fractions import Fraction

import pytest

from feedtide.functions.series import (
    sigma_clip,
    rms_deviation,
    is_latest_spike,
    plain_mean,
    weighted_mean,
)
from feedtide.functions.times import DAY, HOUR, MINUTE
from feedtide.operators.anomalies import profiles
from feedtide.operators.series import (
    explode_buckets,
    hourly_series,
    filter_active_series,
    build_active_series_history,
)
from tests.support import T, edit, rows, table


def make_series_df(spark, series):
    return spark.createDataFrame(list(enumerate(series)), "n INT, counts ARRAY<BIGINT>")


def test_bucket_includes_end_and_excludes_start(spark):
    ages = [-1, 0, HOUR - 1, HOUR, DAY - 1, DAY]
    series = hourly_series(
        table(spark, "edits", [edit(T - age, str(n)) for n, age in enumerate(ages)]), T
    )
    assert rows(explode_buckets(series).filter("count > 0"), "page", "bucket") == [
        ("1", 0),
        ("2", 0),
        ("3", 1),
        ("4", 23),
    ]


def test_profiles_of_known_series(spark):
    series = {
        "flat": [1] * 24,
        "spike": [25] + [1] * 23,
        "new": [1] * 11,
        "old": [0] * 13 + [1] * 11,
        "few": [1] * 10,
    }
    edits = [
        edit(T - age * HOUR, page)
        for page in series
        for age, n in enumerate(series[page])
        for _ in range(n)
    ]
    result = profiles(
        filter_active_series(hourly_series(table(spark, "edits", edits), T))
    )
    assert rows(
        result, "page", "round(mean, 6)", "round(standard_deviation, 6)", "count"
    ) == [
        ("flat", 1.0, 0.0, 1),
        ("new", 0.696667, 0.552328, 1),
        ("old", 0.22, 0.552328, 0),
        ("spike", 2.92, 4.883278, 25),
    ]


def test_statistics_handle_short_and_empty_series(spark):
    means = make_series_df(spark, [[3, 2, 1], []]).selectExpr(
        "*", f"{weighted_mean('counts')} AS mean"
    )
    result = rows(
        means, "n", "mean", rms_deviation("counts", "mean"), plain_mean("counts")
    )
    assert result == [
        pytest.approx((0, 2.333333, 0.881917, 2.0), abs=1e-6),
        (1, 0.0, 0.0, 0.0),
    ]


def test_history_contains_active_series_for_every_tick(spark):
    rng = random.Random(4)
    slide = 20 * MINUTE
    hours = 5
    edits = [
        edit(rng.randrange(-90, 90) * 10 * MINUTE, rng.choice("aaabc"))
        for _ in range(150)
    ]
    expected = [
        (page, tick, counts)
        for page in "abc"
        for tick in range(-DAY, DAY, slide)
        for counts in [
            [
                sum(e[1] == page and (tick - e[5]) // HOUR == age for e in edits)
                for age in range(hours)
            ]
        ]
        if sum(map(bool, counts)) > 2
    ]
    history = build_active_series_history(
        table(spark, "edits", edits), slide, hours, quiet_hours=2
    )
    assert rows(history, "page", "tick_ms", "counts") == expected


def test_spike_detection_is_exact_for_large_counts(spark):
    def is_spike(counts):
        mean = Fraction(sum(c * (24 - age) for age, c in enumerate(counts)), 300)
        return (
            counts[0] > mean
            and (counts[0] - mean) ** 2 > 9 * sum((c - mean) ** 2 for c in counts) / 24
        )

    older_counts = [10**12 * (age % 3) for age in range(23)]
    low, high = 2 * 10**12, 10**14
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if is_spike([mid, *older_counts]) else (mid, high)
    series = [
        [low, *older_counts],
        [high, *older_counts],
        [10**12] * 24,
        [10**12 + 1] + [10**12] * 23,
        [9, 9, 9] + [0] * 21,
    ]
    result = rows(make_series_df(spark, series), "n", is_latest_spike("counts", 3))
    assert (
        result
        == list(enumerate(map(is_spike, series)))
        == list(enumerate([False, True, False, True, False]))
    )


def test_sigma_clip_repeats_until_no_outliers_remain(spark):
    exactly_three_sigma = [1] + [0] * 9
    series = [[10**12, 10**6, 100] + [1] * 21, [5] * 24, exactly_three_sigma]
    result = make_series_df(spark, series).selectExpr(
        "n", f"{sigma_clip('counts', 3)} AS rest"
    )
    assert rows(result, "n", "rest.passes", "rest.kept") == [
        (0, 3, [1] * 21),
        (1, 0, series[1]),
        (2, 0, series[2]),
    ]
