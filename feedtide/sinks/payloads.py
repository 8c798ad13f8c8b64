"""Specifications and JSON serialization for the edit monitor's six outputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedtide.functions import exprs
from feedtide.functions.json_values import to_compact_json
from feedtide.functions.times import REFRESH_INTERVAL_MS, tick_after
from feedtide.operators.ordered import number_rows
from feedtide.operators.windows import create_tick_table
from feedtide.session import materialize_with_metrics

RECORDS_PER_BODY = 100


@dataclass(frozen=True)
class OutputSpec:
    """An output's name, record schema (with fields in serialization order), and record sort order."""

    name: str
    schema: str
    order: tuple[str, ...]

    @property
    def route(self) -> str:
        return f"api/add_{self.name}"

    @property
    def record(self) -> str:
        return (
            f"struct({', '.join(field.split()[0] for field in self.schema.split(','))})"
        )


# Wire formats. All timestamps are in epoch milliseconds. These three outputs are sent as arrays of records.
_EDIT_SCHEMA = "channel STRING, comment STRING, diff STRING, page STRING, timestamp BIGINT, username STRING"
_EDIT_ORDER = ("timestamp", "channel", "page", "diff", "username", "comment")
LOG = OutputSpec("log", _EDIT_SCHEMA, _EDIT_ORDER)
VANDALISM = OutputSpec("vandalism", _EDIT_SCHEMA, _EDIT_ORDER)
ANOMALIES = OutputSpec(
    "anomalies",
    "channel STRING, page STRING, mean DOUBLE, standard_deviation DOUBLE, timestamp BIGINT, count BIGINT",
    ("channel", "page"),
)
# Sent as full snapshots: {"timestamp": ..., "<name>": [...]}. Despite its name, "page_edits" lists channels.
CHANNEL_COUNTS = OutputSpec(
    "page_edits", "channel STRING, count BIGINT", ("-count", "channel")
)
TOP_PAGES = OutputSpec(
    "top_pages",
    "channel STRING, page STRING, count BIGINT",
    ("channel", "-count", "page"),
)
TOP_USERS = OutputSpec(
    "top_users",
    "channel STRING, username STRING, count BIGINT",
    ("channel", "-count", "username"),
)

OUTPUTS = (CHANNEL_COUNTS, TOP_PAGES, TOP_USERS, VANDALISM, LOG, ANOMALIES)


def to_edit_records(edits: DataFrame) -> DataFrame:
    """Convert edits to `LOG` or `VANDALISM` records."""
    return edits.selectExpr(
        "* EXCEPT (timestamp)", "unix_millis(timestamp) AS timestamp"
    )


def to_anomaly_records(profiles: DataFrame) -> DataFrame:
    """Convert profiles to `ANOMALIES` records."""
    return profiles.selectExpr(
        "channel", "page", "mean", "standard_deviation", "tick_ms AS timestamp", "count"
    )


def build_record_bodies(
    records: DataFrame, output: OutputSpec, row_count: int
) -> DataFrame:
    """Sort and chunk ``row_count`` records into JSON arrays numbered from 0. Empty input gives one empty array."""
    if not row_count:
        return records.sparkSession.sql(
            "SELECT 0L AS chunk, 0L AS records, '[]' AS body"
        )
    return _chunk_records(records, output, [], row_count)


def build_tick_bodies(
    records: DataFrame, output: OutputSpec, ticks: range
) -> DataFrame:
    """Like `build_record_bodies`, but per tick. A tick matches its records' ``timestamp`` and becomes ``batch``.

    ``records`` is read three times, so cache it.
    """
    all_batches = create_tick_table(records.sparkSession, ticks).toDF("batch")
    batched = records.selectExpr("*", "timestamp AS batch")
    return _chunk_records(batched, output, ["batch"]).unionByName(
        _build_empty_bodies(all_batches, batched.select("batch").distinct())
    )


def build_batch_bodies(
    edits: DataFrame,
    output: OutputSpec,
    ticks: DataFrame | None = None,
    step_ms: int = REFRESH_INTERVAL_MS,
) -> DataFrame:
    """Like `build_record_bodies`, but per ``batch_ms`` in ``ticks``, which defaults to the edits' full batch range."""
    records = to_edit_records(
        edits.selectExpr("*", f"{tick_after('timestamp', step_ms)} AS batch_ms")
    )
    batch_sizes, metrics = materialize_with_metrics(
        records.groupBy("batch_ms").count(),
        "batch-sizes",
        "nvl(min(batch_ms), 1) AS first",
        "nvl(max(batch_ms), 0) AS last",
        "nvl(max(count), 0) AS largest",
    )
    if ticks is None:
        ticks = create_tick_table(
            edits.sparkSession, range(metrics["first"], metrics["last"] + 1, step_ms)
        )
    empty_bodies = _build_empty_bodies(ticks.toDF("batch_ms"), batch_sizes)
    return _chunk_records(
        records, output, ["batch_ms"], metrics["largest"]
    ).unionByName(empty_bodies)


def build_snapshot_body(
    records: DataFrame, output: OutputSpec, tick_ms: int
) -> DataFrame:
    """Serialize one snapshot as a single body. The format bounds its size to a fixed number of rows per channel."""
    return records.selectExpr(f"{_listing(output)} AS listing").selectExpr(
        "0L AS chunk", *_snapshot_columns(output, f"{tick_ms}L")
    )


def build_snapshot_bodies(
    records: DataFrame, output: OutputSpec, ticks: DataFrame
) -> DataFrame:
    """Build one snapshot body for each of ``ticks``, grouping ``records`` by ``tick_ms``."""
    records_by_tick = records.groupBy("tick_ms").agg(
        *exprs(f"{_listing(output)} AS listing")
    )
    return (
        ticks.join(records_by_tick, "tick_ms", "left")
        .selectExpr("tick_ms", "coalesce(listing, array()) AS listing")
        .selectExpr("tick_ms", *_snapshot_columns(output, "tick_ms"))
    )


def read_records(bodies: DataFrame, output: OutputSpec) -> DataFrame:
    """Parse JSON array bodies into records, renaming ``timestamp`` to ``timestamp_ms``."""
    records_expr = f"inline(from_json(body, 'ARRAY<STRUCT<{output.schema}>>'))"
    return (
        bodies.selectExpr("*", records_expr)
        .drop("body")
        .withColumnRenamed("timestamp", "timestamp_ms")
    )


def read_snapshots(bodies: DataFrame, output: OutputSpec) -> DataFrame:
    """Parse snapshot bodies into records, with ``timestamp_ms`` and a zero-based array ``position``."""
    schema = f"timestamp BIGINT, {output.name} ARRAY<STRUCT<{output.schema}>>"
    return (
        bodies.selectExpr(
            "*",
            f"inline(array(from_json(body, '{schema}'))) AS (timestamp_ms, listing)",
        )
        .selectExpr(
            "* EXCEPT (body, listing)", "posexplode(listing) AS (position, record)"
        )
        .selectExpr("* EXCEPT (record)", "record.*")
    )


def _build_empty_bodies(batches: DataFrame, non_empty_batches: DataFrame) -> DataFrame:
    empty_batches = batches.join(non_empty_batches, batches.columns, "left_anti")
    return empty_batches.selectExpr("*", "0L AS chunk", "0L AS records", "'[]' AS body")


def _chunk_records(
    records: DataFrame,
    output: OutputSpec,
    keys: list[str],
    row_count: int | None = None,
) -> DataFrame:
    sorted_json_expr = "sort_array(collect_list(struct(position, text))).text"
    return (
        number_rows(
            records, "position", keys=keys, order=output.order, row_count=row_count
        )
        .selectExpr(*keys, "position", f"{to_compact_json(output.record)} AS text")
        .groupBy(*exprs(*keys, f"(position - 1) div {RECORDS_PER_BODY} AS chunk"))
        .agg(
            *exprs(
                "count(*) AS records",
                f"'[' || array_join({sorted_json_expr}, ',') || ']' AS body",
            )
        )
    )


def _listing(output: OutputSpec) -> str:
    return f"sort_array(collect_list(struct({', '.join(output.order)}, {output.record} AS record))).record"


def _snapshot_columns(output: OutputSpec, tick_expr: str) -> list[str]:
    body_expr = to_compact_json(
        f"named_struct('timestamp', {tick_expr}, '{output.name}', listing)"
    )
    return ["CAST(size(listing) AS BIGINT) AS records", f"{body_expr} AS body"]
