import json
from types import SimpleNamespace

import pytest

from feedtide import cli
from feedtide.loads.feeds import FeedStore
from feedtide.session import materialize, get_shared_dir
from feedtide.sinks.delivery import FolderSender, RetryPolicy
from feedtide.sinks.targets import WebTarget
from tests.support import (
    data_dir,
    feed,
    write_landing_file,
    make_notice,
    poll,
    roster,
    make_roster_page,
    rows,
    table,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda command: cli.main(command.split())


def test_edit_monitor_reads_json_lines_with_channel_file(spark, run, tmp_path):
    (tmp_path / "channels.txt").write_text("#mine\n")
    lines = [
        {
            "channel": name,
            "message": make_notice(),
            "received_at": "1970-01-01T00:00:05Z",
        }
        for name in ("#mine", "#x")
    ]
    # The last line is deliberately malformed.
    (tmp_path / "lines.json").write_text(
        "\n".join([*map(json.dumps, lines), "{cut off"])
    )
    run(
        f"edit-monitor --replay --format json --input {tmp_path}/lines.json --channels {tmp_path}/channels.txt"
        f" --only page_edits --output {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    (output_file,) = (tmp_path / "out").glob("api/*/*/part-*")
    assert (
        output_file.read_text()
        == '{"timestamp":10000,"page_edits":[{"channel":"mine","count":1}]}\n'
    )
    assert rows(spark.read.parquet(f"{tmp_path}/state/quarantine"), "message") == [
        ("{cut off",)
    ]


@pytest.mark.parametrize("mode", ["", "--follow-rosters"])
def test_leaderboard_prints_full_reports_for_selected_orgs(run, tmp_path, capsys, mode):
    names = [f"user{n:02d}" for n in range(25)]
    pages = write_landing_file(
        tmp_path / "roster",
        "member_pages",
        [make_roster_page(roster(*names), org=org) for org in "abc"],
    )
    polls = write_landing_file(
        tmp_path / "feed", "polls", [poll(1, feed(1), name) for name in names]
    )
    run(
        f"leaderboard --replay {mode} --org a c --roster {pages} --feed {polls}"
        f" --reports {tmp_path}/out --checkpoint {tmp_path}/state"
    )
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "org-a.txt",
        "org-c.txt",
    ]
    report = (tmp_path / "out/org-c.txt").read_text()
    assert report.startswith("#01 - user00.") and len(report.splitlines()) == 20
    assert capsys.readouterr().out == f"a\n{report}\nc\n{report}\n"


def test_maintenance_commands(spark, run, tmp_path, capsys):
    polls = write_landing_file(
        tmp_path / "feed", "polls", [poll(1, '[{"id":"1","type":"NewEvent"},7]')]
    )
    run(f"load-polls --input {polls} --store {tmp_path}/state")
    run(f"replay-quarantine --store {tmp_path}/state")
    assert capsys.readouterr().out == "1 events recovered so far, 1 rejects left\n"

    failing_sender = FolderSender(str(tmp_path / "down"), refuses=lambda message: True)
    body = spark.sql("SELECT 0L AS chunk, 0L AS records, '[]' AS body")
    WebTarget(
        spark, failing_sender, f"{tmp_path}/state/receipts", RetryPolicy(1)
    ).publish("api/add_log", 0, body)
    run(f"resend --checkpoint {tmp_path}/state --output {tmp_path}/up")
    assert capsys.readouterr().out == "api/add_log: 0 still pending\n"
    assert [path.read_text() for path in (tmp_path / "up").iterdir()] == ["[]"]

    for load_id in range(2):
        FeedStore(spark, f"{tmp_path}/state/more", compact_every=1).load(
            table(spark, "polls", []), load_id
        )
    run(f"superseded {tmp_path}/state")
    tables = ("cursors", "seen")
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/state/more/{name}/{0:012d}-snapshot" for name in tables
    ]


def test_query_uses_as_of_timestamp(spark, run, tmp_path):
    run(
        f"query anomaly_profile --data {data_dir('sf0.001')} --as-of 2024-01-02T01:00+01:00 --output {tmp_path}/out"
    )
    assert set(rows(spark.read.parquet(f"{tmp_path}/out"), "timestamp_ms")) == {
        (1704153600000,)
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("page_counts --as-of 2024-01-02", "takes no --as-of"),
        ("top_pages", "needs --as-of"),
        ("vandalism_classifier", "needs --split"),
        ("leaderboard_restart", "needs --stop"),
    ],
)
def test_query_rejects_missing_or_unsupported_time_options(
    run, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        run(f"query {arguments} --data anywhere")
    assert complaint in capsys.readouterr().err


def test_list_prints_every_query_with_description(run, capsys):
    run("list")
    listing = [text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()]
    assert len(listing) == len(cli.catalog()) and all(
        description.endswith(".") for _, description in listing
    )


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3), "n").inputFiles()
    )


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
