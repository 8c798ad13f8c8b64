"""Test edge cases of reports and audits against hand-calculated results."""

import json
import math

import pytest

from feedtide.functions.times import HOUR, MINUTE
from feedtide.operators import activity, anomalies, notices, reverts, rosters, windows
from feedtide.operators.series import build_active_series_history
from tests.support import (
    REVERT_COMMENT,
    T,
    edit,
    event,
    feed,
    line,
    make_notice,
    poll,
    roster,
    make_roster_page,
    rows,
    table,
)


def make_hourly_edits(page, start_hour=0, end_hour=24):
    return [edit(T - hour * HOUR, page, None) for hour in range(start_hour, end_hour)]


def test_triage_breaks_ties_by_name_and_ignores_null_usernames(spark):
    busy_edits = [
        edit(T - 1, "Busy", name, REVERT_COMMENT if name == "b" else "fix")
        for name in ("b", "b", "a", "a", None, None)
    ]
    edits = [
        *busy_edits,
        edit(T, "Unsigned", None),
        *make_hourly_edits("Busy"),
        *make_hourly_edits("Unsigned"),
        *make_hourly_edits("Flat"),
    ]
    result = rows(
        anomalies.triage_anomalies(table(spark, "edits", edits), T).drop("channel")
    )
    # Each extra edit in the latest hour raises the weighted mean by 24/300; the other hours are flat.
    score = pytest.approx(0.92 / math.sqrt((0.92**2 + 23 * 0.08**2) / 24))
    assert result == [
        ("Busy", 7, score, 2, "a", 2, 2),
        ("Unsigned", 2, score, 0, None, 0, 0),
    ]


def test_episode_lasts_while_spike_is_in_latest_hour_and_reports_earliest_peak(spark):
    edits = (
        make_hourly_edits("Apple", -3, 30)
        + [edit(T)] * 40
        + [edit(T + 10 * MINUTE + 1)] * 5
    )
    result = anomalies.find_anomaly_episodes(
        build_active_series_history(table(spark, "edits", edits))
    )
    assert rows(result, "from_ms", "to_ms", "peak_count", "peak_ms") == [
        (T, T + 50 * MINUTE, 46, T + 20 * MINUTE)
    ]


def test_title_collisions_pick_most_edited_title_and_break_ties_lexicographically(
    spark,
):
    titles = [
        "Café",
        "Cafè",
        "Cafè",
        "Café",
        "Caf",
        "東京",
        "京都",
        "京都",
        "Résumé",
        "Résumé",
    ]
    lines = [line(make_notice(title)) for title in titles] + [
        line(make_notice("Rsum"), channel="#other")
    ]
    result = notices.find_title_collisions(table(spark, "edit_lines", lines))
    assert rows(result.drop("channel")) == [
        ("", 2, 3, "京都", 2),
        ("Caf", 3, 5, "Cafè", 2),
    ]


def test_event_details_use_first_occurrence_and_only_fields_declared_for_event_type(
    spark,
):
    def make_element(event_id, event_type, repo_name="a/b", **payload):
        return {
            "id": event_id,
            "type": f"{event_type}Event",
            "repo": {"name": repo_name},
            "payload": payload,
        }

    first_elements = [
        make_element(1, "Create", ref_type="tag"),
        make_element(2, "Delete", 7, ref_type="Tag"),
        make_element(3, "Push", ref_type="tag", action="opened"),
        make_element(4, "Issues", action="added"),
        make_element(5, "Membership", None, action="added"),
        {"id": 6, "type": "IssuesEvent", "repo": "a/b", "payload": []},
    ]
    polls = [
        poll(2, json.dumps([make_element(1, "Create", "later", ref_type="branch")])),
        poll(1, json.dumps(first_elements)),
    ]
    result = rows(
        activity.extract_event_details(table(spark, "polls", polls)),
        "id",
        "repo_name",
        "ref_type",
        "action",
    )
    assert result[:3] == [
        (1, "a/b", "tag", None),
        (2, None, None, None),
        (3, "a/b", None, None),
    ]
    assert result[3:] == [
        (4, "a/b", None, None),
        (5, None, None, "added"),
        (6, None, None, None),
    ]


def test_vandalism_rates_use_start_inclusive_hours_and_count_distinct_pages(spark):
    edits = [
        edit(T - 1, page, comment=REVERT_COMMENT) for page in ("Apple", "Apple", None)
    ]
    edits += [
        edit(T - HOUR, comment=None),
        edit(T),
        edit(T, comment=REVERT_COMMENT, channel="de.wikipedia"),
    ]
    result = reverts.compute_vandalism_rates(table(spark, "edits", edits))
    assert rows(result.drop("channel")) == [
        (T, 4, 3, 1, 0.75),
        (T + HOUR, 1, 0, 0, 0.0),
    ]


def test_top_vandals_break_ties_by_name_and_exclude_null_usernames(spark):
    vandal_edits = [
        ("b", "P"),
        ("b", "Q"),
        ("a", "P"),
        ("a", "P"),
        ("c", "P"),
        *[(None, "P")] * 3,
    ]
    edits = [edit(10 * n, page, name) for n, (name, page) in enumerate(vandal_edits)]
    edits += [
        edit(10 * n + 1, page, "Patrol", REVERT_COMMENT)
        for n, (_, page) in enumerate(vandal_edits)
    ]
    result = reverts.rank_top_vandals(
        reverts.find_reverted_edits(table(spark, "edits", edits)), k=2
    )
    assert rows(result, "rank", "username", "count", "pages", "last_ms") == [
        (1, "a", 2, 1, 31),
        (2, "b", 2, 2, 11),
    ]


def test_row_arriving_exactly_on_tick_is_included_in_published_count(spark):
    step = 10 * MINUTE
    edits = [edit(T - 1, landed=T + delay) for delay in (0, 1, step, step + 1)] + [
        edit(T - HOUR - 1, landed=T - HOUR)
    ]
    result = windows.compute_late_corrections(
        table(spark, "edits", edits), ["channel"], HOUR, step
    )
    assert rows(result.drop("channel")) == [
        (T, 1, 4, T + step + 1),
        (T + step, 3, 4, T + step + 1),
    ]


def test_row_with_delay_equal_to_wait_is_not_late(spark):
    edits = table(
        spark, "edits", [edit(landed=T + delay) for delay in (-5, 10, 11, 100)]
    )
    result = windows.compute_late_arrival_rates(edits, ["channel"], [0, 10, 100])
    assert rows(result, "wait_ms", "later", "count", "share") == [
        (0, 3, 4, 0.75),
        (10, 2, 4, 0.5),
        (100, 0, 4, 0.0),
    ]


def test_member_filter_matches_exact_usernames_without_duplicating_events(spark):
    pages = [
        make_roster_page(roster("ann", "ann", None)),
        make_roster_page(roster("ann"), org="other"),
    ]
    pages += [
        make_roster_page(roster("bob"), number=2, status=404),
        make_roster_page('[{"user":{"login":"cy"}}]', number=3),
    ]
    events = table(
        spark,
        "activity",
        [event(T, name) for name in ("ann", "ann", "Ann", "ann ", "bob", "cy")],
    )
    assert (
        rows(
            rosters.filter_member_events(events, table(spark, "member_pages", pages)),
            "username",
        )
        == [("ann",)] * 2
    )


def test_overflow_requires_full_page_above_high_water_mark(spark):
    feeds = {
        "short": range(11, 40),
        "full": range(11, 41),
        "reaches": range(10, 40),
        "padded": [*range(12, 41), "x"],
    }
    polls = [poll(0, feed(10), name) for name in feeds] + [
        poll(1, feed(*ids), name) for name, ids in feeds.items()
    ]
    parsed = activity.parse_polls(
        table(spark, "polls", [*polls, poll(1, feed(*range(30)), "unmarked")])
    )
    result = rows(activity.find_feed_overflows(parsed), "username", "mark", "oldest_id")
    assert result == [("full", 10, 11), ("padded", 10, 12)]


def test_trace_pagination_reports_all_five_outcomes(spark):
    pages = [
        make_roster_page(org=org, next_number=2)
        for org in ("end", "failed", "loop", "missing")
    ]
    pages += [
        make_roster_page(org="end", number=2),
        make_roster_page(org="end", number=3),
        make_roster_page(org="failed", number=2, status=None, next_number=1),
        make_roster_page(org="loop", number=2, next_number=1),
        make_roster_page(org="no first page", number=2),
    ]
    result = rows(
        rosters.trace_pagination(table(spark, "member_pages", pages * 2)),
        "org",
        "hop",
        "outcome",
    )
    expected_hops = [
        hop
        for org in ("end", "failed", "loop")
        for hop in [(org, 0, "next"), (org, 1, org)]
    ]
    assert result == [*expected_hops, ("missing", 0, "missing")]


def test_roster_drift_compares_first_fetch_with_latest_valid_fetch(spark):
    pages = [
        make_roster_page(roster("ann", "bob"), 1),
        make_roster_page(roster("passing"), 2),
        make_roster_page(roster("ann", "cy", "di"), 3),
        make_roster_page(roster("ann"), 4, number=2),
        make_roster_page(None, 1, "recovered", status=500),
        make_roster_page(roster("ann"), 2, "recovered"),
        make_roster_page("[]", 1, "empty"),
        make_roster_page("{", 1, "broken"),
    ]
    result = rows(rosters.compute_roster_drift(table(spark, "member_pages", pages)))
    assert result == [
        ("acme", 1, 3, 1, 2, 1),
        ("empty", 1, 1, 0, 0, 0),
        ("recovered", 1, 2, 0, 1, 0),
    ]
