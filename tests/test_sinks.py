import hashlib
import io
import json
import os
import time
import tracemalloc
import urllib.request

import pyarrow as pa
import pytest
from pyspark import TaskContext

from feedtide.sinks import payloads
from feedtide.sinks.delivery import (
    FolderSender,
    HttpSender,
    Message,
    RetryPolicy,
    deliver,
)
from feedtide.sinks.files import safe_filename, resolve_shared_uri
from feedtide.sinks.reports import with_report_lines, write_org_reports, write_report
from feedtide.sinks.targets import FolderTarget, WebTarget, open_target
from tests.support import edit, rows, table

BODIES_SCHEMA = "batch BIGINT, chunk BIGINT, records BIGINT, body STRING"
STANDINGS_SCHEMA = "org STRING, rank BIGINT, username STRING, count BIGINT"
MESSAGE = Message("api/add_log", 7, 2, '["é"]')


def files(folder):
    return {path.name: path.read_text() for path in folder.iterdir()}


def test_edit_wire_format(spark):
    records = payloads.to_edit_records(
        table(
            spark, "edits", [edit(5, 'é"\\/', None, "\t\x1f\x7f\U0001f642", "d", "c")]
        )
    )
    assert rows(payloads.build_record_bodies(records, payloads.LOG, 1), "body")[0][
        0
    ] == (
        '[{"channel":"c","comment":"\\t\\u001F\x7f\U0001f642","diff":"d","page":"é\\"\\\\/",'
        '"timestamp":5,"username":null}]'
    )


def test_empty_input_still_produces_a_body(spark):
    empty_df = table(spark, "channel STRING, count BIGINT", [])
    assert rows(payloads.build_record_bodies(empty_df, payloads.VANDALISM, 0)) == [
        (0, 0, "[]")
    ]
    snapshot = payloads.build_snapshot_body(empty_df, payloads.CHANNEL_COUNTS, 1)
    assert rows(snapshot) == [(0, 0, '{"timestamp":1,"page_edits":[]}')]


def test_chunks_are_full_ordered_and_independent_of_partitioning(spark):
    edits = [edit(n) for n in range(8000)] + [edit(3)] * 4001
    records = payloads.to_edit_records(table(spark, "edits", edits))
    bodies = rows(payloads.build_record_bodies(records, payloads.LOG, len(edits)))
    assert bodies == rows(
        payloads.build_record_bodies(records.repartition(3), payloads.LOG, len(edits))
    )
    assert [body[:2] for body in bodies] == [
        *((chunk, 100) for chunk in range(120)),
        (120, 1),
    ]
    timestamps = [
        record["timestamp"] for _, _, body in bodies for record in json.loads(body)
    ]
    assert timestamps == sorted(e[5] for e in edits)


def test_delivery_continues_after_rejection_and_is_idempotent(spark, tmp_path):
    sender = FolderSender(str(tmp_path), refuses=lambda message: message.batch == 2)
    bodies = table(
        spark,
        BODIES_SCHEMA,
        [(1, 0, 1, '["é"]'), (1, 1, 1, "[2]"), (2, 0, 1, "[3]"), (3, 0, 0, "[]")],
    )
    for _ in range(2):
        receipts = deliver(
            bodies, "api/add_log", sender, RetryPolicy(2, first_pause_s=0)
        )
        assert rows(receipts, "batch", "delivered", "attempts") == [
            (1, True, 1)
        ] * 2 + [(2, False, 2), (3, True, 1)]
        assert sorted(files(tmp_path).values()) == ['["é"]', "[2]", "[]"]


def test_worker_crash_does_not_lose_or_duplicate_messages(spark, tmp_path):
    sender = FolderSender(str(tmp_path / "service"))
    crash_recorder = FolderSender(str(tmp_path / "deaths"))

    def send_and_crash_once(message):
        sender(message)
        if message.chunk == 5 and TaskContext.get().attemptNumber() == 0:
            crash_recorder(message)
            os._exit(1)

    target = WebTarget(spark, send_and_crash_once, str(tmp_path / "receipts"))
    target.publish(
        "api/add_log",
        0,
        table(spark, BODIES_SCHEMA, [(0, n, 1, f"[{n}]") for n in range(40)]).drop(
            "batch"
        ),
    )
    assert rows(target.receipts("api/add_log"), "chunk", "delivered") == [
        (n, True) for n in range(40)
    ]
    assert (len(files(tmp_path / "service")), len(files(tmp_path / "deaths"))) == (
        40,
        1,
    )


@pytest.mark.parametrize("step", ["accepted", "refused", "read back"])
def test_task_memory_usage_is_bounded(spark, tmp_path, monkeypatch, step):
    body_expr = "concat('[\"', repeat('é', 300000), id, '\"]')"
    bodies = spark.range(320).selectExpr(
        "0L AS batch", "id AS chunk", "1L AS records", f"{body_expr} AS body"
    )
    map_in_arrow = type(bodies).mapInArrow

    def map_with_memory_check(df, func, schema):
        def run_with_tracemalloc(batches):
            # Exclude Spark's input batches, and the modules Arrow imports for its first array, from the measurement.
            input_batches = list(batches)
            pa.array([""])
            tracemalloc.start()
            try:
                for batch in func(iter(input_batches)):
                    assert (
                        max(tracemalloc.get_traced_memory()[1], batch.nbytes) < 8 << 20
                    )
                    yield batch
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, run_with_tracemalloc, schema)

    sender = FolderSender(str(tmp_path / "service"), lambda message: step == "refused")
    target = WebTarget(spark, sender, str(tmp_path / "receipts"), RetryPolicy(1))
    if step != "read back":
        monkeypatch.setattr(type(bodies), "mapInArrow", map_with_memory_check)
    target.publish("api/add_log", 0, bodies)
    monkeypatch.setattr(
        type(bodies),
        "mapInArrow",
        map_with_memory_check if step == "read back" else map_in_arrow,
    )
    stored_bodies = (
        target.pending("api/add_log")
        if step == "refused"
        else sender.fill_in(target.receipts("api/add_log"))
    )
    assert rows(stored_bodies, "chunk", "sha2(body, 256)") == rows(
        bodies, "chunk", "sha2(body, 256)"
    )


@pytest.mark.parametrize(("own_limit", "most"), [(None, 5), ("2m", 3)])
def test_delivery_limits_arrow_batch_size(spark, monkeypatch, own_limit, most):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    body_expr = "concat('[', repeat('7', 1000000), id, ']')"
    bodies = session.range(40).selectExpr(
        "0L AS batch", "id AS chunk", "1L AS records", f"{body_expr} AS body"
    )
    map_in_arrow = type(bodies).mapInArrow

    def check_batch_size(batch):
        assert batch.num_rows <= most
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(bodies), "mapInArrow", map_with_size_check)
    receipts = deliver(bodies, "api/add_log", lambda message: None)
    assert rows(receipts, "chunk", "delivered") == [(n, True) for n in range(40)]


def test_retry_policy_recovers_logs_or_raises(caplog):
    failures = iter([True, False] + [True] * 4)

    def flaky_sender(message):
        if next(failures):
            raise TimeoutError("no answer")

    assert RetryPolicy(3, 0).send(flaky_sender, MESSAGE) == (True, 2)
    assert (
        RetryPolicy(2, 0).send(flaky_sender, MESSAGE) == (False, 2)
        and MESSAGE.key in caplog.text
    )
    with pytest.raises(TimeoutError):
        RetryPolicy(2, 0, fail_job=True).send(flaky_sender, MESSAGE)


def test_http_sender_posts_json_with_idempotency_key(monkeypatch):
    sent = []
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: sent.append(request) or io.BytesIO(),
    )
    HttpSender("https://service.example/")(MESSAGE)
    (request,) = sent
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://service.example/api/add_log",
    )
    assert request.data == '["é"]'.encode()
    assert request.headers == {
        "Content-type": "application/json",
        "Idempotency-key": MESSAGE.key,
    }


def test_idempotency_key_includes_route_batch_chunk_and_body_hash():
    assert (
        MESSAGE.key
        == "api/add_log/7/2/" + hashlib.sha256('["é"]'.encode()).hexdigest()[:16]
    )
    assert MESSAGE.key != Message("api/add_log", 7, 2, "[]").key


def test_batch_with_receipts_is_not_resent(spark, tmp_path):
    bodies = table(spark, BODIES_SCHEMA, [(0, 0, 0, "[]")]).drop("batch")
    for service in ("first", "second"):
        target = WebTarget(
            spark, FolderSender(str(tmp_path / service)), str(tmp_path / "receipts")
        )
        target.publish("api/add_log", 4, bodies)
    assert rows(target.receipts("api/add_log").drop("key")) == [
        ("api/add_log", 4, 0, 0, True, 1, None)
    ]
    assert len(files(tmp_path / "first")) == 1 and not (tmp_path / "second").exists()


def test_delivery_fails_fast_on_timeout_and_resends_pending_bodies_once(
    spark, tmp_path
):
    def hanging_sender(message):
        time.sleep(0.2)
        raise TimeoutError("no answer")

    def make_target(sender, **retry_options):
        return WebTarget(
            spark,
            sender,
            str(tmp_path / "receipts"),
            RetryPolicy(first_pause_s=0, **retry_options),
        )

    route = "api/add_log"
    texts = [f'["é{n:02d}"]' for n in range(60)]
    bodies = table(
        spark, BODIES_SCHEMA, [(0, n, 1, text) for n, text in enumerate(texts)]
    ).drop("batch")
    make_target(hanging_sender, patience_s=0.1).publish(route, 3, bodies)
    assert rows(
        make_target(hanging_sender).pending(route), "count(body)", "sum(attempts)"
    ) == [(60, 8)]
    make_target(
        FolderSender(str(tmp_path / "first"), lambda message: message.chunk == 59)
    ).resend(route)
    assert rows(make_target(hanging_sender).pending(route), "batch", "body") == [
        (3, texts[59])
    ]
    for _ in range(2):
        make_target(FolderSender(str(tmp_path / "second"))).resend(route)
    assert [
        sorted(files(tmp_path / name).values()) for name in ("first", "second")
    ] == [texts[:59], texts[59:]]
    assert make_target(hanging_sender).resent(route).count() == 60


def test_local_path_is_rejected_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("feedtide.sinks.files.is_local", lambda session: False)
    with pytest.raises(ValueError, match="local to each machine"):
        write_report(table(spark, "rank BIGINT, line STRING", []), str(tmp_path))
    assert resolve_shared_uri(
        spark, f"{spark.conf.get('spark.checkpoint.dir')}/reports"
    ).startswith("file:")


def test_open_target_selects_type_from_address(spark, tmp_path):
    assert isinstance(
        open_target(spark, "https://service.example", str(tmp_path)), WebTarget
    )
    assert isinstance(open_target(spark, str(tmp_path), str(tmp_path)), FolderTarget)


def test_report_lines_are_padded_but_not_truncated(spark):
    standings = [
        ("o", 1, "al ice", 42),
        ("o", 2, "x" * 70, 12345),
        ("o", 10, "\U0001f642", 1),
    ]
    assert rows(
        with_report_lines(table(spark, STANDINGS_SCHEMA, standings)), "line"
    ) == [
        ("#01 - al.ice" + "." * 59 + "42 actions / day",),
        ("#02 - " + "x" * 70 + "12345 actions / day",),
        ("#10 - \U0001f642" + "." * 64 + "1 actions / day",),
    ]


def test_reports_are_overwritten_and_other_files_preserved(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    schema = "org STRING, rank BIGINT, line STRING"
    orgs = table(spark, "org STRING", [("a",), ("../b",)])
    report_lines = table(
        spark, schema, [("a", 10, "tenth"), ("a", 9, "ninth"), ("../b", 1, "old")]
    )
    write_org_reports(report_lines, orgs, str(tmp_path))
    write_org_reports(report_lines.filter("org = 'a'"), orgs, tmp_path.as_uri())
    write_report(report_lines, str(tmp_path))
    assert files(tmp_path) == {
        "notes.txt": "mine",
        "org-a.txt": "ninth\ntenth\n",
        "org-..%2Fb.txt": "",
        "leaderboard.txt": "old\nninth\ntenth\n",
    }


def test_safe_filename_shortens_long_names_without_collisions():
    names = {safe_filename("é" * 500 + suffix) for suffix in "ab"}
    assert len(names) == 2 and all(len(name) < 250 for name in names)
