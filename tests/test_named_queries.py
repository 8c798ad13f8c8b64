"""Compare each exact query with its reference SQL on sample tables extended with edge-case rows."""

import importlib
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedtide.functions.times import DAY, HOUR, MINUTE
from feedtide.plans import catalog
from feedtide.sources.tables import SCHEMAS, table_path
from tests.support import (
    REVERT_COMMENT,
    T,
    make_arrow_table,
    assert_matches_sql,
    data_dir,
    edit,
    event,
    feed,
    line,
    make_notice,
    physical_plan,
    poll,
    roster,
    make_roster_page,
)

QUERIES = catalog()
QUERIES_WITHOUT_SQL = {
    name for name, query in QUERIES.items() if query.__module__.endswith("estimates")
}
QUERIES_WITHOUT_SQL.add("live_idle_refresh")
IGNORED_COLUMNS = {
    "rejected_lines": ["reason"],
    "rejected_activity": ["detail"],
    "anomaly_payload": ["chunk"],
    "stream_edit_dedup": ["timestamp_ms"],
}

# Synthetic test data: strings with sorting, escaping or padding edge cases, and deliberately malformed input.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a b",
    "￮",
    "\U0001f642",
    "é",
    "é",
    'q"\\/',
    "\x00\x1f\x7f\t\n",
    " ",
    "../x",
    "x" * 300,
]
BOUNDARY_TIMESTAMPS = [
    T + offset + delta_ms for offset in (0, -HOUR, -DAY) for delta_ms in (-1, 0, 1)
]
EDGE_CASE_TABLES = {
    "edits": [
        *(
            edit(ms, text, text, text, text)
            for text in [*EDGE_CASE_STRINGS, None]
            for ms in BOUNDARY_TIMESTAMPS
        ),
        *(edit(T - 5, channel=text) for text in EDGE_CASE_STRINGS),
        *[edit(T - 7, "Copied", comment=REVERT_COMMENT)] * 250,
        *(edit(T - hour * HOUR, "Flat", None) for hour in range(26)),
        *(
            edit(T - 9, "Copied", name, diff=diff)
            for name in ("a", "b", None)
            for diff in ("x", None)
        ),
        *(edit(T + n * 10 * MINUTE, "Paced", None) for n in range(-10, 1)),
        *(
            edit(T, diff=f"diff={a}", comment=f"\tUNDID revision {b}x")
            for a, b in ["12", "21", "31", "44", "56", "57"]
        ),
        edit(T, diff="diff=x&diff=8", comment="Undid revision 01"),
    ],
    "edit_lines": [
        *(
            line(make_notice(text, username=text, comment=text), ms)
            for text in EDGE_CASE_STRINGS
            for ms in BOUNDARY_TIMESTAMPS
        ),
        *(line(make_notice()[:length]) for length in range(0, len(make_notice()), 2)),
        *(line(make_notice(), channel=text) for text in EDGE_CASE_STRINGS),
        line("chatter " + make_notice("First") + make_notice("Second")),
        line(make_notice("Ann (singer)", "NMB", comment="a 5* hotel $1")),
        line(None, T + 2 * HOUR, "#unsubscribed"),
    ],
    "channels": [("##en.wikipedia",), ("# ",), ("a b",)],
    "polls": [
        *(
            poll(seq, feed(seq + 5, seq + 5, 3), text)
            for text in EDGE_CASE_STRINGS
            for seq in (-1, 0, 1, 5000, 9000)
        ),
        *(
            poll(seq, body, "broken")
            for seq, body in enumerate(["[1] x", "[1][2]", "{}", "[]", "['a']", '"[]"'])
        ),
        poll(
            1,
            json.dumps(
                [
                    feed(7)[1:-1],
                    {"id": 1.0, "type": "PushEvent"},
                    {"id": 2**63, "type": "PushEvent"},
                ]
            ),
        ),
        poll(2, feed(-(2**63), "+4", "5\n", "٣")),
        poll(3, feed(*range(100, 130))),
        poll(4, feed(2**63 - 1), ms=T + 3000),
    ],
    "activity": [
        event(ms, text) for text in EDGE_CASE_STRINGS for ms in BOUNDARY_TIMESTAMPS * 12
    ],
    "member_pages": [
        *(
            make_roster_page(roster(*EDGE_CASE_STRINGS, 7, None), T - HOUR, text)
            for text in EDGE_CASE_STRINGS
        ),
        *(make_roster_page(roster(""), T - DAY, f"org{n}") for n in range(20)),
        *(
            make_roster_page(roster(*names), T - age * HOUR)
            for age, names in enumerate([[" "], [], [" ", ""], [""]])
        ),
        *(
            make_roster_page(org="jumpy", number=a, next_number=b)
            for a, b in [(1, 3), (3, 0), (0, 2), (2, 3), (4, 1)]
        ),
        make_roster_page("[{", T - HOUR, "unlucky"),
        make_roster_page(roster("ann"), T, "unlucky"),
    ],
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("awkward"))
    for name, records in EDGE_CASE_TABLES.items():
        sample = pq.read_table(table_path(data_dir("sf0.01"), name))
        combined = pa.concat_tables(
            [sample, make_arrow_table(name, records).cast(sample.schema)]
        )
        pq.write_table(combined, table_path(tables_dir, name))
    return tables_dir


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    tables_dir = str(tmp_path_factory.mktemp("empty"))
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), table_path(tables_dir, name))
    return tables_dir


@pytest.fixture(scope="module")
def results(spark, awkward_dir, request):
    """Yield a future per selected query. Queries run concurrently because they mostly sit idle on small tables."""
    selected = [
        item
        for item in request.session.items
        if item.name.startswith(test_query_equals_its_sql.__name__)
    ]
    query_names = [item.callspec.params["name"] for item in selected]
    executor = ThreadPoolExecutor(max_workers=4)
    yield {
        name: executor.submit(
            lambda query: query(spark, awkward_dir).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_equals_its_sql(results, awkward_dir, name):
    sql = getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )
    assert (
        assert_matches_sql(
            results[name].result(), sql, awkward_dir, IGNORED_COLUMNS.get(name, ())
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    """anomaly_payload edit_archive_upsert edit_log_payload edit_monitor_job feed_gaps leaderboard_job
    page_edit_forecast page_rhythm_clusters pane_counts_merge undo_chains vandal_groups vandalism_classifier
    edit_monitor_catch_up quarantine_replay roster_follow_job stream_page_bursts stream_undo_match undelivered_resend
    """.split(),
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_snapshot_prunes_scan_and_limits_before_shuffle(spark, capsys):
    plan = physical_plan(QUERIES["top_pages"](spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<channel:string,page:string,timestamp:timestamp>" in plan
    assert "GreaterThanOrEqual(timestamp" in plan
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("parse_edits", 1),
        ("new_events", 1),
        ("poll_health", 1),
        ("sliding_profiles", 1),
    ],
)
def test_plan_scans_input_once_and_avoids_expensive_operators(
    spark, capsys, name, scans
):
    plan = physical_plan(QUERIES[name](spark, data_dir("sf0.001")), capsys)
    assert plan.count("FileScan") == scans
    assert not any(
        node in plan
        for node in ("Python", "MapInArrow", "Cartesian", "NestedLoop", "Expand")
    )
