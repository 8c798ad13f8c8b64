"""Check sliding-window counts and rankings against a per-tick reference implementation in plain Python."""

import random
from collections import Counter

import pytest

from feedtide.operators.ranking import compute_rank_changes, top_k
from feedtide.operators.sliding_top import top_k_per_tick, find_top_k_intervals
from feedtide.operators.windows import (
    explode_runs_to_ticks,
    compute_sliding_count_runs,
    generate_spanning_ticks,
    count_in_window,
)
from tests.support import T, edit, rows, table

WIDTH, SLIDE = 400, 10
PAGE_KEY_COLUMNS = ["channel", "page"]


def generate_random_edits():
    """Generate skewed edits: about a third are on one page, and some have pre-epoch timestamps."""
    rng = random.Random(5)
    pages = ["hot"] * 10 + [f"p{n}" for n in range(17)] + ["", "￮", "\U0001f642", None]
    return [
        edit(rng.randrange(-2000, 2500), rng.choice(pages), channel=rng.choice("aab"))
        for _ in range(900)
    ]


def compute_expected_counts(edits):
    return Counter(
        (tick, channel, page)
        for channel, page, *_, ms, _ in edits
        for tick in range(-2000, 3000, SLIDE)
        if page is not None and tick - WIDTH <= ms < tick
    )


def compute_expected_top_k(edits, k):
    ranks, top_rows = Counter(), []
    for (tick, channel, page), count in sorted(
        compute_expected_counts(edits).items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[tick, channel] += 1
        if ranks[tick, channel] <= k:
            top_rows.append((tick, channel, page, count, ranks[tick, channel]))
    return sorted(top_rows)


@pytest.fixture(scope="module")
def runs(spark):
    return compute_sliding_count_runs(
        table(spark, "edits", generate_random_edits()), PAGE_KEY_COLUMNS, WIDTH, SLIDE
    )


def test_exploded_runs_match_reference_counts(runs):
    expected = sorted(
        (*key, count)
        for key, count in compute_expected_counts(generate_random_edits()).items()
    )
    assert rows(explode_runs_to_ticks(runs, SLIDE)) == expected


def test_run_continues_when_net_count_is_unchanged(spark):
    edits = table(spark, "edits", [edit(0), edit(WIDTH)])
    assert rows(compute_sliding_count_runs(edits, ["page"], WIDTH, SLIDE)) == [
        ("Apple", SLIDE, 2 * WIDTH, 1)
    ]


def test_top_k_per_tick_matches_reference(runs):
    assert rows(
        top_k_per_tick(runs, "page", SLIDE, 4, ["channel"])
    ) == compute_expected_top_k(generate_random_edits(), 4)


def test_top_k_intervals_merge_consecutive_ticks(runs):
    top_keys = {row[:3] for row in compute_expected_top_k(generate_random_edits(), 3)}
    starts = sorted(
        (c, p, tick) for tick, c, p in top_keys if (tick - SLIDE, c, p) not in top_keys
    )
    ends = sorted(
        (c, p, tick) for tick, c, p in top_keys if (tick + SLIDE, c, p) not in top_keys
    )
    assert rows(find_top_k_intervals(runs, "page", SLIDE, 3, ["channel"])) == [
        (*start, end[2]) for start, end in zip(starts, ends)
    ]


def test_window_includes_start_and_excludes_end(spark):
    edits = table(
        spark, "edits", [edit(T + ms, str(ms)) for ms in (-WIDTH - 1, -WIDTH, -1, 0)]
    )
    assert rows(count_in_window(edits, ["page"], T, WIDTH), "page") == [
        ("-1",),
        (str(-WIDTH),),
    ]


def test_top_k_breaks_ties_by_item_ascending(spark):
    counts = table(
        spark,
        "page STRING, count BIGINT",
        [(f"p{n:02d}", 1) for n in reversed(range(21))],
    )
    assert rows(top_k(counts, "page"), "rank", "page") == [
        (n + 1, f"p{n:02d}") for n in range(20)
    ]


def test_previous_rank_is_not_limited_to_top_k(spark):
    counts = [(10, f"p{n:02d}", 50 - n // 2) for n in range(40)] + [
        (20, "p35", 9),
        (20, "new", 8),
        (20, "p00", 1),
    ]
    rank_changes = compute_rank_changes(
        table(spark, "tick_ms BIGINT, page STRING, count BIGINT", counts),
        "page",
        10,
        k=2,
    )
    assert rows(
        rank_changes.filter("tick_ms = 20"), "page", "previous_count", "previous_rank"
    ) == [
        ("new", 0, None),
        ("p35", 33, 36),
    ]


def test_long_tick_range_has_no_gaps_or_duplicates(spark):
    ticks = generate_spanning_ticks(
        table(spark, "edits", [edit(-1), edit(2_500_000)]), SLIDE
    )
    agg_exprs = ("min(tick_ms)", "max(tick_ms)", "count(*)", "count(DISTINCT tick_ms)")
    assert rows(ticks, *agg_exprs) == [(0, 2_500_010, 250_002, 250_002)]


def test_window_width_must_be_multiple_of_slide(spark):
    with pytest.raises(ValueError, match="multiple of the slide"):
        compute_sliding_count_runs(table(spark, "edits", []), PAGE_KEY_COLUMNS, 25, 10)
