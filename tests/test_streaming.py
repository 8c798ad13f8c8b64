"""Test the streaming jobs with late data, crashes, restarts and idle sources."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from feedtide.functions.times import DAY, HOUR, MINUTE, REFRESH_INTERVAL_MS
from feedtide.operators.anomalies import profiles
from feedtide.operators.series import build_active_series_history
from feedtide.plans.applications import published
from feedtide.plans.applications_sql import ANOMALY_JOB, EDIT_LOG_JOB, TOP_PAGES_JOB
from feedtide.plans.drills import live_idle_refresh
from feedtide.sinks.payloads import (
    ANOMALIES,
    CHANNEL_COUNTS,
    LOG,
    TOP_PAGES,
    TOP_USERS,
    VANDALISM,
    read_records,
)
from feedtide.sinks.targets import FolderTarget
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import (
    read_table,
    stream_landed,
    stream_notices,
    table_path,
)
from feedtide.streaming.catch_up import CatchUpPublisher
from feedtide.streaming.clock import BatchTimeLog
from feedtide.streaming.dedup import start_edit_dedup
from feedtide.streaming.edit_monitor import (
    EditMonitor,
    MonitorSettings,
    start_edit_monitor,
)
from feedtide.streaming.leaderboard import Leaderboard
from feedtide.streaming.page_bursts import PageBursts
from feedtide.streaming.queries import AVAILABLE_NOW_TRIGGER
from feedtide.streaming.roster_follow import RosterFollower
from feedtide.streaming.standings import open_standings_table
from feedtide.streaming.undo_match import UndoMatcher, start_undo_match
from feedtide.streaming.window_state import RunningTotals, WindowState
from tests.support import (
    REVERT_COMMENT,
    T,
    assert_matches_sql,
    fail_next_commit,
    data_dir,
    edit,
    feed,
    write_landing_file,
    line,
    make_notice,
    poll,
    roster,
    make_roster_page,
    rows,
    table,
)


def bodies(target, output):
    return [
        (batch_id, json.loads(body))
        for batch_id, body in rows(target.bodies(output.route), "load", "body")
    ]


def test_batch_time_tracks_max_event_time_monotonically(spark, tmp_path):
    time_log = BatchTimeLog(spark, str(tmp_path))
    ticks = []
    for batch_id, latest_ms in enumerate([None, 100, 40, None, 101]):
        previous, current = time_log.advance(batch_id, latest_ms and latest_ms * 1000)
        ticks.append(
            (previous.tick(10), current.tick(10), current.tick(10, includes_end=True))
        )
    assert ticks == [
        (None, None, None),
        (None, 110, 100),
        (110, 110, 100),
        (110, 110, 100),
        (110, 110, 110),
    ]
    assert len([name for name in os.listdir(tmp_path) if not name.startswith(".")]) == 2


def test_replayed_batch_reuses_original_clock_time(spark, tmp_path):
    BatchTimeLog(spark, str(tmp_path), lambda: 25).advance(0, None)
    resumed_log = BatchTimeLog(spark, str(tmp_path), lambda: 99)
    assert [batch_time.tick(10) for batch_time in resumed_log.advance(0, None)] == [
        None,
        20,
    ]
    assert [batch_time.tick(10) for batch_time in resumed_log.advance(1, 10**15)] == [
        20,
        90,
    ]


def test_window_state_evicts_expired_panes_and_defers_future_panes(spark, tmp_path):
    window = WindowState(spark, str(tmp_path), ["key"], 20, compact_every=2)
    for batch_id, (now, ticks) in enumerate([(10, [10, 20]), (30, [10, 20, 30, 40])]):
        window.add(
            batch_id,
            table(
                spark,
                "key STRING, tick_ms BIGINT, count BIGINT",
                [("a", t, 1) for t in ticks],
            ),
            now,
        )
    assert rows(window.stored()) == [("a", 20, 2), ("a", 30, 1), ("a", 40, 1)]
    assert rows(window.counts(30)) == [("a", 3)]


def test_compaction_skips_closed_hours_and_drops_expired_hours(spark, tmp_path):
    window = WindowState(spark, str(tmp_path), ["key"], 3 * HOUR, compact_every=1)
    for batch_id, hours in enumerate([(1, 2, 3), (3, 4)]):
        panes = table(
            spark,
            "key STRING, tick_ms BIGINT, count BIGINT",
            [("a", hour * HOUR, 1) for hour in hours],
        )
        window.add(batch_id, panes, hours[-1] * HOUR)
    stored = WindowState(spark, str(tmp_path), ["key"], 3 * HOUR).stored()
    snapshot_id_expr = "int(regexp_extract(input_file_name(), '([0-9]+)-snapshot'))"
    assert rows(stored, f"tick_ms div {HOUR}", "count", snapshot_id_expr) == [
        (2, 1, 0),
        (3, 2, 1),
        (4, 1, 1),
    ]


def test_running_totals_handle_late_rows_future_rows_time_jumps_and_crash(
    spark, tmp_path, monkeypatch
):
    steps = [
        (None, []),
        (10, [0, 10, 30, 60, 100]),
        (10, [-10, 0]),
        (20, [20]),
        (30, []),
        (100, [50, 90]),
        (130, []),
    ]
    previous_tick, added_ticks = None, []
    for batch_id, (tick, pane_ticks) in enumerate(steps):
        panes = table(
            spark,
            "key STRING, tick_ms BIGINT, count BIGINT",
            [("a", t, 1) for t in pane_ticks],
        )
        if batch_id == 3:
            fail_next_commit(monkeypatch, "panes")
            with pytest.raises(OSError):
                RunningTotals(spark, str(tmp_path), ["key"], 20, compact_every=3).slide(
                    batch_id, panes, previous_tick, tick
                )
        totals = RunningTotals(spark, str(tmp_path), ["key"], 20, compact_every=3)
        totals.slide(batch_id, panes, previous_tick, tick)
        previous_tick, added_ticks = tick, added_ticks + pane_ticks
        expected = sum(tick - 20 < t <= tick for t in added_ticks)
        assert rows(totals.counts()) == ([("a", expected)] if expected else [])


def test_monitor_resumes_partially_published_batch(
    spark, tmp_path, monkeypatch, capsys
):
    target = FolderTarget(spark, str(tmp_path / "out"))
    checkpoint = str(tmp_path / "checkpoint")
    settings = MonitorSettings(quiet_hours=1, compact_every=2)

    def run():
        start_edit_monitor(
            spark,
            str(tmp_path / "in"),
            target,
            checkpoint,
            settings=settings,
            trigger=AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()

    write_landing_file(
        tmp_path / "in",
        "edit_lines",
        [
            line(make_notice(), T - HOUR - 1),
            line(make_notice(), T - HOUR),
            line("hi", T - DAY),
        ],
    )
    run()
    late_lines = [
        line(make_notice(comment=REVERT_COMMENT), T - 3 * HOUR),
        line(make_notice(), T - 1, "#unsubscribed"),
    ]
    write_landing_file(
        tmp_path / "in",
        "edit_lines",
        [*late_lines, *[line(make_notice("Pear"), T - MINUTE)] * 2],
    )
    fail_next_commit(monkeypatch, TOP_PAGES.route)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run()
    run()

    assert published(target, LOG).count() == 5
    assert [
        (batch_id, len(alerts)) for batch_id, alerts in bodies(target, VANDALISM)
    ] == [(0, 0), (1, 1)]
    assert rows(published(target, CHANNEL_COUNTS)) == [("en.wikipedia", 1, 3, T)]
    assert rows(published(target, TOP_PAGES), "rank", "page", "count") == [
        (1, "Pear", 2),
        (2, "Apple", 1),
    ]
    assert rows(published(target, TOP_USERS), "username", "count") == [("Ann", 3)]
    assert rows(published(target, ANOMALIES), "page", "mean", "timestamp_ms") == [
        ("Apple", (2 * 23 + 21) / 300, T)
    ]
    assert rows(spark.read.parquet(f"{checkpoint}/quarantine"), "message") == [("hi",)]
    assert capsys.readouterr().out.endswith(
        json.dumps([{"channel": "en.wikipedia", "count": 3}], indent=2) + "\n"
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        start_edit_monitor(
            spark, str(tmp_path / "in"), target, str(tmp_path / "new-checkpoint")
        )


def test_backlog_output_is_independent_of_arrival_order_and_batching(spark, tmp_path):
    lines = pq.read_table(table_path(data_dir("sf0.01"), "edit_lines"))
    (tmp_path / "in").mkdir()
    for file_index, (start, end) in enumerate([(4000, -200), (-200, None), (0, 4000)]):
        pq.write_table(lines[start:end], tmp_path / f"in/{file_index}.parquet")
        os.utime(
            tmp_path / f"in/{file_index}.parquet", (file_index + 1, file_index + 1)
        )
    target = FolderTarget(spark, str(tmp_path / "out"))
    stream = stream_notices(spark, str(tmp_path / "in"), max_bytes_per_batch=1)
    channels = read_table(spark, data_dir("sf0.01"), "channels")
    start_edit_monitor(
        spark,
        stream,
        target,
        f"{tmp_path}/state",
        channels,
        trigger=AVAILABLE_NOW_TRIGGER,
    ).awaitTermination()
    assert len(bodies(target, CHANNEL_COUNTS)) == 3
    for output, sql in [
        (LOG, EDIT_LOG_JOB),
        (TOP_PAGES, TOP_PAGES_JOB),
        (ANOMALIES, ANOMALY_JOB),
    ]:
        assert_matches_sql(published(target, output).toArrow(), sql, data_dir("sf0.01"))


def test_live_monitor_expires_counts_and_publishes_profiles_on_separate_schedule(
    spark, tmp_path
):
    clock_times = iter([T + 3, T + REFRESH_INTERVAL_MS, T + HOUR + REFRESH_INTERVAL_MS])
    target = FolderTarget(spark, str(tmp_path / "out"))
    settings = MonitorSettings(
        outputs=[CHANNEL_COUNTS, ANOMALIES], quiet_hours=0, console_top=0
    )
    monitor = EditMonitor(
        spark,
        target,
        str(tmp_path / "state"),
        read_subscription(spark),
        settings,
        clock_times.__next__,
    )
    for batch_id, lines in enumerate(
        [[line(make_notice(), T - 1), line(make_notice(), T + 1)], [], []]
    ):
        monitor.refresh(table(spark, "edit_lines", lines), batch_id)
    snapshots = [body for _, body in bodies(target, CHANNEL_COUNTS)]
    assert [body["timestamp"] - T for body in snapshots] == [
        0,
        REFRESH_INTERVAL_MS,
        HOUR + REFRESH_INTERVAL_MS,
    ]
    assert [[row["count"] for row in body["page_edits"]] for body in snapshots] == [
        [1],
        [2],
        [],
    ]
    ticks = sorted(
        (body[0]["timestamp"], delivery_id // 2)
        for delivery_id, body in bodies(target, ANOMALIES)
    )
    assert ticks == [(T, 0), *((T + n * 10 * MINUTE, 2) for n in range(1, 7))]


def test_batch_spanning_three_ticks_publishes_profiles_for_each(spark, tmp_path):
    target = FolderTarget(spark, str(tmp_path / "out"))
    settings = MonitorSettings(outputs=[ANOMALIES], compact_every=1)
    monitor = EditMonitor(
        spark, target, str(tmp_path / "state"), read_subscription(spark), settings
    )
    timestamps = [T + 30 * MINUTE - n * 7 * MINUTE for n in range(230)]
    for batch_id, batch_timestamps in enumerate(
        [[ms for ms in timestamps if ms <= T], [ms for ms in timestamps if ms > T]]
    ):
        monitor.refresh(
            table(
                spark,
                "edit_lines",
                [line(make_notice(), ms) for ms in batch_timestamps],
            ),
            batch_id,
        )
    history = profiles(
        build_active_series_history(
            table(spark, "edits", [edit(ms) for ms in timestamps])
        )
    )
    records = read_records(target.bodies(ANOMALIES.route), ANOMALIES)
    metrics = ("mean", "standard_deviation", "count")
    assert rows(records, "timestamp_ms", *metrics) == rows(
        history.filter(f"tick_ms <= {timestamps[0]}"), "tick_ms", *metrics
    )
    assert rows(records.filter("load > 1"), f"(timestamp_ms - {T}) div {MINUTE}") == [
        (10,),
        (20,),
        (30,),
    ]
    assert (
        target.bodies(ANOMALIES.route).count()
        == (timestamps[0] - timestamps[-1]) // (10 * MINUTE) + 1
    )


def test_catch_up_publishes_each_tick_once_from_rows_landed_by_then(
    spark, tmp_path, monkeypatch
):
    def make_landed_line(received_offset_ms, landed_offset_ms):
        return (*line(make_notice(), T + received_offset_ms)[:3], T + landed_offset_ms)

    def run_batch(batch_id):
        publisher = CatchUpPublisher(
            spark, target, str(tmp_path / "state"), read_subscription(spark), settings
        )
        publisher.advance(table(spark, "edit_lines", batches[batch_id]), batch_id)

    target = FolderTarget(spark, str(tmp_path / "out"))
    settings = MonitorSettings(window_ms=30_000, quiet_hours=0)
    batches = [
        [make_landed_line(-9, -9)],
        [
            make_landed_line(0, 0),
            make_landed_line(-5, 10_000),
            make_landed_line(-5, 10_001),
        ],
        [line("hi", T + 59_999)],
    ]
    run_batch(0)
    fail_next_commit(monkeypatch, "windows/channels")
    with pytest.raises(OSError):
        run_batch(1)
    run_batch(1)
    run_batch(2)
    snapshots = [
        (body["timestamp"] - T, body["page_edits"])
        for _, body in bodies(target, CHANNEL_COUNTS)
    ]
    counts = [[{"channel": "en.wikipedia", "count": count}] for count in (1, 3, 4, 1)]
    assert snapshots == list(
        zip(range(0, MINUTE, REFRESH_INTERVAL_MS), [*counts, [], []])
    )
    assert [
        (body[0]["timestamp"], body[0]["count"])
        for _, body in bodies(target, ANOMALIES)
    ] == [(T, 2)]


def test_leaderboard_counts_replayed_batch_once(spark, tmp_path, monkeypatch):
    members = table(
        spark, "org STRING, username STRING", [("acme", "ann"), ("idle", "bob")]
    )
    polls = table(
        spark,
        "polls",
        [poll(0, feed(1)), poll(1, feed(3, 2, 1)), poll(1, feed(9), "outsider")],
    )

    def run():
        Leaderboard(
            spark, members, str(tmp_path / "reports"), str(tmp_path / "state")
        ).refresh(polls, 0)

    fail_next_commit(monkeypatch, "standings")
    with pytest.raises(OSError):
        run()
    run()
    assert (
        tmp_path / "reports/org-acme.txt"
    ).read_text() == "#01 - ann" + "." * 63 + "2 actions / day\n"
    assert (tmp_path / "reports/org-idle.txt").read_text() == ""


def test_refresh_recomputes_only_changed_orgs_and_carries_others_forward(
    spark, tmp_path, monkeypatch
):
    members = table(
        spark,
        "org STRING, username STRING",
        [("a", "ann"), ("a", "bob"), ("b", "bob"), ("c", "cy")],
    )
    leaderboard = Leaderboard(spark, members, str(tmp_path / "reports"), str(tmp_path))
    recomputed_orgs = []
    original_count = leaderboard._count
    monkeypatch.setattr(
        leaderboard,
        "_count",
        lambda df: recomputed_orgs.append({*rows(df, "org")}) or original_count(df),
    )
    initial_polls = [poll(1, feed(2, 1), "bob"), poll(1, feed(1), "cy", ms=T - HOUR)]
    for batch_id, polls in enumerate(
        [initial_polls, [poll(1, feed(3, 2, 1))], [poll(2, "[]", ms=T + DAY - MINUTE)]]
    ):
        leaderboard.refresh(table(spark, "polls", polls), batch_id)
    assert recomputed_orgs == [{("a",), ("b",), ("c",)}, {("a",)}, {("c",)}]
    latest = (
        open_standings_table(spark, str(tmp_path))
        .read(2)
        .filter(f"timestamp_ms = {T + DAY - MINUTE + REFRESH_INTERVAL_MS}")
    )
    assert rows(latest, "org", "rank", "username") == [
        ("a", 1, "ann"),
        ("a", 2, "bob"),
        ("b", 1, "bob"),
    ]
    assert (tmp_path / "reports/org-c.txt").read_text() == ""


def test_roster_applies_retroactively_to_events_at_or_after_fetch_time(spark, tmp_path):
    follower = RosterFollower(spark, str(tmp_path / "reports"), str(tmp_path))
    polls = [
        poll(seq, feed(seq), name, ms=T + seq)
        for name in ("ann", "bob")
        for seq in range(1, 7)
    ]
    fetches = [
        make_roster_page(roster("ann"), T + 2),
        make_roster_page("[]", T + 3, status=500),
    ]
    fetches.append(make_roster_page(roster("bob"), T + 4))
    standings = []
    for batch_id, pages in enumerate([[], fetches[:2], fetches[2:]]):
        follower.refresh(
            table(spark, "member_pages", pages),
            table(spark, "polls", [] if batch_id else polls),
            batch_id,
        )
        standings.append(
            rows(
                open_standings_table(spark, str(tmp_path)).read(batch_id),
                "username",
                "count",
                "is_member",
            )
        )
    assert standings == [[], [("ann", 5, True)], [("ann", 2, False), ("bob", 3, True)]]
    assert (tmp_path / "reports/org-acme.txt").read_text().startswith("#01 - bob")


def test_both_applications_publish_on_time_when_idle(spark):
    refreshes = live_idle_refresh(spark, data_dir("sf0.001"))
    for application in ("edit_monitor", "leaderboard"):
        app_refreshes = rows(
            refreshes.filter(f"application = '{application}'"),
            "tick_ms",
            "count",
            "on_time",
        )
        (
            (first_tick, *later_ticks),
            (first_count, second_count, last_count),
            (_, *on_time),
        ) = zip(*app_refreshes)
        assert later_ticks == [
            first_tick + REFRESH_INTERVAL_MS,
            first_tick + 2 * REFRESH_INTERVAL_MS,
        ] and all(on_time)
        assert first_count >= second_count > last_count == 0
    assert spark.streams.active == []


def test_refresh_exceeding_interval_is_not_on_time(spark):
    refreshes = live_idle_refresh(
        spark, data_dir("sf0.001"), idle_refreshes=1, refresh_ms=10
    )
    assert rows(refreshes, "on_time") == [(False,)] * 4


def run_batches_with_restarts(spark, tmp_path, name, start_query, batches, **options):
    """Restart the query for each input batch. Return its output and the number of rows evicted from state."""
    evicted_count = 0
    for records in batches:
        stream = stream_landed(
            spark, write_landing_file(tmp_path / "in", name, records), name
        )
        query = start_query(
            stream,
            str(tmp_path / "out"),
            str(tmp_path / "state"),
            AVAILABLE_NOW_TRIGGER,
            **options,
        )
        query.awaitTermination()
        evicted_count += sum(
            state.numRowsRemoved
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
    return spark.read.parquet(str(tmp_path / "out")), evicted_count


@pytest.mark.parametrize("max_delay", [None, "2 days"])
def test_deduplicates_across_restarts(spark, tmp_path, max_delay):
    second_batch = [
        line(make_notice(flags="M"), T + DAY),
        line(make_notice("Late"), T - DAY),
        line(make_notice("Next"), T + 9 * DAY),
    ]
    output, evicted_count = run_batches_with_restarts(
        spark,
        tmp_path,
        "edit_lines",
        start_edit_dedup,
        [[line(make_notice())] * 300, second_batch],
        max_delay=max_delay,
    )
    assert rows(output, "page", "unix_millis(timestamp)") == [
        ("Apple", T),
        ("Late", T - DAY),
        ("Next", T + 9 * DAY),
    ]
    assert bool(evicted_count) == bool(max_delay)


def make_undo_edit(revision, ms=T):
    return edit(ms, diff="diff=0", comment=f"Undid revision {revision}")


def test_undo_is_buffered_until_target_arrives_and_matches_once(spark, tmp_path):
    first_batch = [
        make_undo_edit(1),
        edit(T - 1, diff="diff=2"),
        make_undo_edit(3),
        edit(T, diff="diff=3"),
    ]
    second_batch = [
        *first_batch,
        edit(T - DAY, diff="diff=1"),
        make_undo_edit(2),
        make_undo_edit(2, T + 9 * DAY),
    ]
    output, _ = run_batches_with_restarts(
        spark, tmp_path, "edits", start_undo_match, [first_batch, second_batch]
    )
    assert rows(output, "target_diff") == [("diff=1",), ("diff=2",), ("diff=3",)]


def await_input_row_count(query):
    """Wait for the query to finish and return its input row count. A row is counted once per scan."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_undo_match_scans_each_batch_once(spark, tmp_path):
    stream = stream_landed(
        spark,
        write_landing_file(
            tmp_path / "in", "edits", [make_undo_edit(1), edit(), edit(diff=None)]
        ),
        "edits",
    )
    assert (
        await_input_row_count(
            start_undo_match(
                stream, f"{tmp_path}/out", f"{tmp_path}/state", AVAILABLE_NOW_TRIGGER
            )
        )
        == 3
    )


def test_each_match_is_appended_once_despite_nulls_duplicates_and_empty_batches(
    spark, tmp_path
):
    undo_with_nulls = edit(
        page=None, username=None, diff=None, comment=" UNDID revision 1x"
    )
    target = edit(T - 1, username=None, comment=None)
    self_undo = edit(diff="diff=5", comment="Undid revision 5")
    unmatched_edits = [
        edit(diff=None, comment=None),
        edit(diff="diff="),
        edit(diff="diff=01"),
        edit(channel=None),
        make_undo_edit(""),
    ]
    batches = [
        [undo_with_nulls, self_undo, *unmatched_edits] * 2,
        [],
        [target] * 2,
        [undo_with_nulls, target, make_undo_edit(1), edit(T - 2)],
    ]
    matcher = UndoMatcher(spark, str(tmp_path / "out"), str(tmp_path), compact_every=3)
    for batch_id, edits in enumerate(batches):
        matcher.update(table(spark, "edits", edits), batch_id)
    assert rows(
        matcher.matches.read(),
        "load",
        "page",
        "diff",
        "username",
        "target_username",
        "target_ms",
    ) == [
        (0, "Apple", "diff=5", "Ann", "Ann", T),
        (2, None, None, None, None, T - 1),
        (3, None, None, None, "Ann", T - 2),
        (3, "Apple", "diff=0", "Ann", None, T - 1),
        (3, "Apple", "diff=0", "Ann", "Ann", T - 2),
    ]


def test_undo_match_splits_skewed_join_key_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    matcher = UndoMatcher(
        session, str(tmp_path / "out"), str(tmp_path), compact_every=1
    )
    matcher.update(
        table(session, "edits", [edit(diff="diff=7000000"), edit(diff="diff=9000000")]),
        0,
    )
    corrupt_parquet_files(tmp_path.glob("targets/*/part=9/*.parquet"))
    skewed_undos = table(
        session, "edits", [make_undo_edit(7000000, T + n) for n in range(20_000)]
    )
    fail_next_commit(monkeypatch, "targets")
    with pytest.raises(OSError):
        matcher.update(skewed_undos, 1)
    matcher.update(skewed_undos, 1)
    rows_per_task = [
        count
        for (count,) in rows(
            matcher.matches.read().groupBy(input_file_name()).count(), "count"
        )
    ]
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) < 5_000


def corrupt_parquet_files(paths):
    """Corrupt Parquet files so that any attempt to read them fails the test."""
    assert [path.write_text("spoiled for the test") for path in paths]


def test_page_bursts_read_only_day_partitions_of_affected_runs(spark, tmp_path):
    def make_edits(*timestamps):
        return table(spark, "edits", [edit(ms) for ms in timestamps])

    tracker = PageBursts(spark, str(tmp_path), compact_every=1)
    run_timestamps = range(10 * DAY + HOUR, 13 * DAY + HOUR, 10 * MINUTE)
    tracker.update(
        make_edits(5 * DAY, *run_timestamps, *[run_timestamps[-1] + 20 * MINUTE] * 11),
        0,
    )
    assert rows(tracker.read(), "count") == [(11,), (len(run_timestamps),)]
    corrupt_parquet_files(tmp_path.glob("*/*/part=5/*.parquet"))
    tracker.update(make_edits(run_timestamps[-1] + 10 * MINUTE), 1)
    assert rows(tracker.read(), "from_ms", "count") == [
        (run_timestamps[0], len(run_timestamps) + 12)
    ]


def test_late_row_merges_runs_across_midnight(spark, tmp_path):
    midnight = T - T % DAY
    before = [edit(midnight - 10 * MINUTE - n, username="ann") for n in range(5)]
    after = [edit(midnight + 10 * MINUTE + n, username="bob") for n in range(5)]
    old_burst = [edit(midnight - HOUR, username=None)] * 11
    tracker = PageBursts(
        spark, str(tmp_path / "state"), str(tmp_path / "alerts"), compact_every=2
    )
    tracker.update(table(spark, "edits", old_burst + before + after), 0)
    for _ in range(2):
        tracker.update(table(spark, "edits", [edit(midnight, username=None)]), 1)
    expected_old = ("en.wikipedia", "Apple", midnight - HOUR, midnight - HOUR, 11, 0)
    expected_merged = ("en.wikipedia", "Apple", before[-1][5], after[-1][5], 11, 2)
    assert rows(PageBursts(spark, str(tmp_path / "state")).read()) == [
        expected_old,
        expected_merged,
    ]
    assert rows(spark.read.parquet(str(tmp_path / "alerts"))) == [
        (*expected_old, 0),
        (*expected_merged, 1),
    ]
