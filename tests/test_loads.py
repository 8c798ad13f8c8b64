"""Test incremental loads that are rerun, batched differently, interrupted or resumed by another process."""

import json
import os

import pytest

from feedtide.functions.times import DAY, MINUTE
from feedtide.loads.archive import EditArchive
from feedtide.loads.feeds import FeedStore
from feedtide.loads.notices import NoticeStore
from feedtide.loads.panes import PagePaneStore
from feedtide.loads.rosters import RosterHistory
from feedtide.operators.windows import sum_counts
from feedtide.sinks.tables import AppendTable, MergeTable, superseded_paths
from feedtide.sources.replay import split_by_range
from feedtide.sources.tables import stream_landed
from tests.support import (
    T,
    fail_next_commit,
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

COUNTS_SCHEMA = "key BIGINT, count BIGINT"


def make_counter_table(spark, path, compact_every, partition_expr=None):
    return MergeTable(
        spark,
        str(path),
        COUNTS_SCHEMA,
        lambda counts: sum_counts(counts, ["key"]),
        compact_every,
        partition_expr,
    )


def test_uncommitted_append_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    log = AppendTable(spark, str(tmp_path / "log"), COUNTS_SCHEMA)
    batch_df = table(spark, COUNTS_SCHEMA, [(1, 1)])
    fail_next_commit(monkeypatch, "log")
    with pytest.raises(OSError):
        log.append(0, batch_df)
    assert rows(log.read()) == []
    for load_id in (0, 0, 5):
        log.append(load_id, batch_df)
    assert (
        rows(log.read())
        == rows(spark.read.parquet(str(tmp_path / "log")))
        == [(1, 1, 0), (1, 1, 5)]
    )
    AppendTable(spark, str(tmp_path / "log"), COUNTS_SCHEMA).expire(5)
    log.expire(0)
    assert rows(log.read(), "load") == [(5,)]


def test_compaction_deletes_only_files_written_by_current_run(spark, tmp_path):
    batch_df = table(spark, COUNTS_SCHEMA, [(1, 1), (1, 1)])
    make_counter_table(spark, tmp_path, 2).merge(0, batch_df)
    resumed = make_counter_table(spark, tmp_path, 2)
    for load_id in (0, 1, 2, 2, 3, 4, 5, 1, 6):
        resumed.merge(load_id, batch_df)
    assert rows(make_counter_table(spark, tmp_path, 2).read()) == [(1, 14)]
    assert sorted(int(name.partition("-")[0]) for name in os.listdir(tmp_path)) == [
        0,
        3,
        4,
        5,
        6,
    ]
    assert [
        int(os.path.basename(path).partition("-")[0])
        for path in resumed.superseded_paths()
    ] == [0, 3, 4]
    with pytest.raises(ValueError, match="expects load 7"):
        resumed.merge(8, batch_df)


def test_compaction_does_not_rewrite_unchanged_partitions(spark, tmp_path):
    counts = make_counter_table(spark, tmp_path, 1, "key div 10")
    for load_id, keys in enumerate([(1, 11), (11, 21), (), (21,), (21,)]):
        counts.merge(load_id, table(spark, COUNTS_SCHEMA, [(key, 1) for key in keys]))
    current = make_counter_table(spark, tmp_path, 1, "key div 10").read()
    assert rows(current) == [(1, 1), (11, 2), (21, 3)]
    assert {
        int(path.split("/")[-3].partition("-")[0]) for path in current.inputFiles()
    } == {0, 1, 4}
    counts.merge(5, table(spark, COUNTS_SCHEMA, [(21, 1)]))
    assert not list(tmp_path.glob("*3-snapshot")) and not list(
        tmp_path.glob("*0-snapshot/part=1")
    )


def test_separate_runs_report_superseded_paths_without_deleting_them(spark, tmp_path):
    for load_id, keys in enumerate([(1, 11), (11,), (11,), ()]):
        make_counter_table(spark, tmp_path, 1, "key div 10").merge(
            load_id, table(spark, COUNTS_SCHEMA, [(key, 1) for key in keys])
        )
    superseded = make_counter_table(spark, tmp_path, 1, "key div 10").superseded_paths()
    assert sorted(superseded) == [
        f"{tmp_path}/{0:012d}-snapshot/part=1",
        f"{tmp_path}/{1:012d}-snapshot",
    ]
    assert superseded_paths(spark, str(tmp_path)) == superseded
    assert len(os.listdir(tmp_path)) == 4


def test_read_matching_combines_only_requested_keys(spark, tmp_path):
    make_counter_table(spark, tmp_path, 9).merge(
        0, table(spark, COUNTS_SCHEMA, [(key, 1) for key in range(500)])
    )
    combined = []
    counts = MergeTable(
        spark,
        str(tmp_path),
        COUNTS_SCHEMA,
        lambda df: combined.extend(rows(df)) or df,
        9,
    )
    counts.read_matching(table(spark, "key BIGINT", [(3,), (3,), (7,), (900,)]))
    assert combined == [(3, 1), (7, 1)]


def test_split_by_range_preserves_rows_and_order(spark):
    edits = table(spark, "edits", [edit(ms) for ms in [*range(60), *[30] * 20]])
    parts = [
        rows(part, "unix_millis(landed_at)")
        for part in split_by_range(edits, "landed_at", 3)
    ]
    assert all(parts) and sum(parts, []) == rows(edits, "unix_millis(landed_at)")


def test_each_notice_file_is_loaded_once(spark, tmp_path):
    landing_dir = write_landing_file(
        tmp_path / "in",
        "edit_lines",
        [line(make_notice()), line(make_notice()), line(None)],
    )
    for _ in range(2):
        NoticeStore(spark, str(tmp_path / "store")).load_new_files(landing_dir)
    write_landing_file(
        tmp_path / "in", "edit_lines", [line(make_notice("Pear"), T - T % DAY - 1)]
    )
    store = NoticeStore(spark, str(tmp_path / "store"))
    store.load_new_files(landing_dir)
    assert rows(store.account()) == [
        ("2024-01-01", "en.wikipedia", 1, 0, 1),
        ("2024-01-02", "en.wikipedia", 2, 1, 1),
    ]


def test_high_water_marks_survive_crash_and_duplicate_polls(
    spark, tmp_path, monkeypatch
):
    first_batch = [poll(0, feed(5)), poll(1, feed(6, 5, "x"))]
    second_batch = table(
        spark,
        "polls",
        [first_batch[1], poll(2, feed(7, 6, 4)), poll(3, None, status=500)],
    )
    FeedStore(spark, str(tmp_path)).load(table(spark, "polls", first_batch), 0)
    fail_next_commit(monkeypatch, "cursors")
    with pytest.raises(OSError):
        FeedStore(spark, str(tmp_path)).load(second_batch, 1)
    store = FeedStore(spark, str(tmp_path))
    for _ in range(2):
        store.load(second_batch, 1)
    assert rows(store.events.read(), "id") == [(6,), (7,)]
    assert rows(store.cursors.read()) == [("ann", 7, 3, T + 3000, 2)]
    assert rows(store.account()) == [("ann", 4, 6, 2, 2)]
    assert rows(store.quarantine.read(), "load", "poll_seq", "reason") == [
        (0, 1, "element"),
        (1, 3, "status"),
    ]


def test_late_poll_is_accepted_in_same_batch_and_quarantined_in_later_batch(
    spark, tmp_path
):
    late_poll = poll(1, feed(2, 1))
    landing_dir = write_landing_file(
        tmp_path / "in", "polls", [poll(0, feed(1)), poll(2, feed(3))]
    )
    incremental_store = FeedStore(spark, str(tmp_path / "early"))
    backlog_store = FeedStore(spark, str(tmp_path / "patient"))
    incremental_store.load_new_files(landing_dir)
    for store in (incremental_store, incremental_store, backlog_store):
        store.load_new_files(
            write_landing_file(tmp_path / "in", "polls", [late_poll, late_poll])
        )
    assert (
        rows(backlog_store.events.read(), "id") == [(2,), (3,)]
        and rows(backlog_store.quarantine.read()) == []
    )
    assert rows(incremental_store.events.read(), "id") == [(3,)]
    assert rows(
        incremental_store.quarantine.read(), "poll_seq", "reason", "detail"
    ) == [(1, "late", late_poll[4])]
    with pytest.raises(ValueError, match="out of order"):
        stream_landed(spark, landing_dir, "polls", max_bytes_per_batch=1)


def test_quarantine_preserves_raw_input_and_replay_is_idempotent(spark, tmp_path):
    def make_body(*pairs):
        return json.dumps(
            [{"id": event_id, "type": event_type} for event_id, event_type in pairs]
        )

    invalid = [
        (7.0, "PushEvent"),
        (8, "Newevent"),
        (8, " NewEvent"),
        (8, "NéwEvent"),
        (8, "NewEvent\n"),
    ]
    polls = [
        poll(0, make_body((1, "NewEvent"), (50, "PushEvent"))),
        poll(
            1,
            make_body(
                (1, "NewEvent"),
                (2, "OtherEvent"),
                (2, "NewEvent"),
                (60, "NewEvent"),
                (60, "PushEvent"),
            ),
        ),
        *(
            poll(seq, body)
            for seq, body in enumerate([make_body(*invalid), None, ""], 2)
        ),
    ]
    FeedStore(spark, str(tmp_path)).load(table(spark, "polls", polls), 0)
    for _ in range(2):
        store = FeedStore(spark, str(tmp_path))
        recovered = rows(
            store.replay_quarantine(),
            "id",
            "event_type",
            "poll_seq",
            "sightings",
            "added",
        )
        assert recovered == [
            (1, "NewEvent", 0, 2, False),
            (2, "OtherEvent", 1, 2, True),
            (60, "NewEvent", 1, 1, False),
        ]
        assert rows(store.events.read(), "id", "unix_millis(timestamp)") == [
            (2, T + 1000),
            (60, T + 1000),
        ]
    remaining_rejects = [
        row[2]
        for row in rows(store.still_rejected(), "poll_seq", "element_no", "detail")
    ]
    assert remaining_rejects == [*(make_body(pair)[1:-1] for pair in invalid), None, ""]


def test_small_archive_load_writes_only_its_own_rows(spark, tmp_path):
    archive = EditArchive(spark, str(tmp_path))
    for load_id, revisions in enumerate([range(5000), [4999, 5000]]):
        archive.load(
            table(spark, "edits", [edit(diff=f"diff={n}") for n in revisions]), load_id
        )
    assert [
        spark.read.parquet(str(load_dir)).count()
        for load_dir in sorted((tmp_path / "changes").iterdir())
    ] == [5000, 2]
    assert rows(archive.changes.read(), "count(*)", "sum(sightings)") == [(5001, 5002)]


def test_archive_keeps_earliest_record_regardless_of_arrival_order(spark, tmp_path):
    archive = EditArchive(spark, str(tmp_path))
    batches = [
        [edit(20, "Later"), edit(diff="")],
        [edit(10, "B"), edit(10, None, "Zed"), edit(diff=None)],
    ]
    for load_id in (0, 1, 1, 0):
        archive.load(table(spark, "edits", batches[load_id]), load_id)
    assert rows(archive.changes.read()) == [
        ("en.wikipedia", None, "d?diff=1", "Zed", "fix", 10, 20, 3)
    ]
    assert archive.quarantine.read().count() == 2


def test_late_rows_update_active_panes_but_not_expired_panes(spark, tmp_path):
    expired_edit = edit(T - DAY)
    recent_edit = edit(T - DAY + 1)
    batches = [
        [expired_edit, recent_edit],
        [edit(T, None)],
        [expired_edit, recent_edit],
    ]
    for load_id in (0, 1, 2, 2, 0):
        PagePaneStore(spark, str(tmp_path)).load(
            table(spark, "edits", batches[load_id]), load_id
        )
    assert rows(PagePaneStore(spark, str(tmp_path)).read(), "pane_end_ms", "count") == [
        (T - DAY + 10 * MINUTE, 2)
    ]


def test_roster_history_flags_and_skips_failed_and_duplicate_fetches(spark, tmp_path):
    first_fetch = make_roster_page(roster("ann", "bob"), 1)
    batches = [
        [first_fetch, make_roster_page(roster("cy"), 1, "other")],
        [
            first_fetch,
            make_roster_page("[]", 2, status=500),
            make_roster_page(roster("ann"), 3),
            make_roster_page(roster("bob"), 4),
        ],
    ]
    history = RosterHistory(spark, str(tmp_path))
    for load_id in (0, 1, 1):
        history.load(table(spark, "member_pages", batches[load_id]), load_id)
    assert rows(history.memberships.read(), "username", "joined_ms", "left_ms") == [
        ("ann", 1, 4),
        ("bob", 1, 3),
        ("bob", 4, None),
        ("cy", 1, None),
    ]
    assert rows(history.fetches.read().filter("flaw IS NOT NULL"), "flaw") == [
        ("failed page",),
        ("out of date",),
    ]
