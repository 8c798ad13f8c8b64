"""Test data builders and assertion helpers. All rows built by the tests are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feedtide.folders import AtomicDirectory
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.sources.tables import SCHEMAS, table_path

T = DEFAULT_AS_OF
REVERT_COMMENT = "Reverting possible vandalism by X"

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "TIMESTAMP": pa.timestamp("ms", "UTC"),
}


def edit(
    ms=T,
    page="Apple",
    username="Ann",
    comment="fix",
    diff="d?diff=1",
    channel="en.wikipedia",
    landed=None,
):
    return (
        channel,
        page,
        diff,
        username,
        comment,
        ms,
        ms if landed is None else landed,
    )


def make_notice(
    page="Apple",
    flags="",
    diff="http://example.org/d?diff=2",
    username="Ann",
    comment="fix typo",
):
    return (
        f"\x0314[[\x0307{page}\x0314]]\x034 {flags}\x0310 \x0302{diff}\x03 \x035*\x03 "
        f"\x0303{username}\x03 \x035*\x03 (+12) \x0310{comment}\x03"
    )


def line(message, ms=T, channel="#en.wikipedia"):
    return (channel, message, ms, ms)


def feed(*event_ids):
    return json.dumps(
        [{"id": str(event_id), "type": "PushEvent"} for event_id in event_ids]
    )


def poll(seq, body, username="ann", status=200, ms=None):
    return (username, seq, T + 1000 * seq if ms is None else ms, status, body)


def event(ms=T, username="ann", event_type="PushEvent"):
    return (1, username, event_type, 1, ms)


def roster(*logins):
    return json.dumps([{"login": login} for login in logins])


def make_roster_page(
    body="[]", ms=T, org="acme", number=1, status=200, next_number=None
):
    link = (
        None
        if next_number is None
        else f'<page{next_number}>; rel="next", <end>; rel="last"'
    )
    return (org, number, status, body, ms, f"page{number}", link)


def make_arrow_table(schema: str, records: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table. ``schema`` is a table name or a DDL string; timestamps are epoch milliseconds."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_landing_file(landing_dir, name: str, records: Iterable[tuple]) -> str:
    """Atomically add a Parquet file to a landing directory, simulating a collector."""
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(name, records), landing_dir / ".draft")
    (landing_dir / ".draft").rename(
        landing_dir / f"{len(os.listdir(landing_dir))}.parquet"
    )
    return str(landing_dir)


def fail_next_commit(monkeypatch, dir_name):
    """Make the next write to ``dir_name`` fail after its files are staged but before they are committed."""
    original_reveal = AtomicDirectory.reveal

    def fail_once(directory, staged, name):
        if directory.path.endswith(dir_name):
            monkeypatch.setattr(AtomicDirectory, "reveal", original_reveal)
            raise OSError("simulated crash")
        original_reveal(directory, staged, name)

    monkeypatch.setattr(AtomicDirectory, "reveal", fail_once)


def data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(input_dir, name)
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions over them, as tuples sorted with nulls first."""
    return sort_records(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def physical_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def assert_matches_sql(
    result: pa.Table, sql: str, input_dir: str, ignored_columns: Sequence[str] = ()
) -> int:
    """Assert that ``result``, minus ``ignored_columns``, matches the query's schema and rows. Return the row count."""
    actual = result.drop_columns(list(ignored_columns))
    expected = connect_duckdb(input_dir).sql(sql).to_arrow_table()
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist()
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"got {actual_row}, expected {expected_row}"
    return actual.num_rows
