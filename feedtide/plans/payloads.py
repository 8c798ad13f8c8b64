"""Build and deliver the edit monitor's JSON payloads from historical data."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import HOUR, MINUTE, REFRESH_INTERVAL_MS, epoch_ms
from feedtide.operators.anomalies import profiles
from feedtide.operators.ranking import top_k
from feedtide.operators.reverts import filter_vandalism_reverts
from feedtide.operators.series import hourly_series, filter_active_series
from feedtide.operators.tallies import union_by_name
from feedtide.operators.windows import (
    explode_panes_to_windows,
    count_by_pane,
    sum_counts,
    generate_spanning_ticks,
)
from feedtide.plans.common import DEFAULT_AS_OF
from feedtide.session import materialize, materialize_with_metrics, new_scratch_path
from feedtide.sinks import payloads
from feedtide.sinks.delivery import FolderSender, Message, RetryPolicy, deliver
from feedtide.sinks.files import resolve_shared_uri
from feedtide.sinks.payloads import (
    ANOMALIES,
    CHANNEL_COUNTS,
    LOG,
    TOP_PAGES,
    TOP_USERS,
    VANDALISM,
    OutputSpec,
)
from feedtide.sinks.targets import FolderTarget, WebTarget
from feedtide.sources.tables import read_table

# Default start time of the simulated outage in `undelivered_resend`.
DEFAULT_OUTAGE = epoch_ms("2024-01-01T12:00:00")

_NO_BACKOFF_POLICY = RetryPolicy(first_pause_s=0)


def edit_log_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit log for each ten-second batch as JSON bodies of at most 100 records."""
    return payloads.build_batch_bodies(read_table(spark, data_dir, "edits"), LOG)


def vandalism_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vandalism alerts for each ten-second batch, in the same format as the edit log."""
    edits = read_table(spark, data_dir, "edits")
    reverts = materialize(filter_vandalism_reverts(edits), "reverts")
    return payloads.build_batch_bodies(
        reverts, VANDALISM, generate_spanning_ticks(edits, REFRESH_INTERVAL_MS)
    )


def channel_counts_payload(
    spark: SparkSession, data_dir: str, slide_ms: int = 10 * MINUTE
) -> DataFrame:
    """Return the channel ranking as one JSON body per slide interval (ten minutes by default)."""
    edits = read_table(spark, data_dir, "edits")
    panes = explode_panes_to_windows(
        count_by_pane(edits, ["channel"], slide_ms), HOUR, slide_ms
    )
    counts = sum_counts(panes, ["tick_ms", "channel"])
    return payloads.build_snapshot_bodies(
        counts, CHANNEL_COUNTS, generate_spanning_ticks(edits, slide_ms)
    )


def top_pages_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON body per hour with the top pages of every channel."""
    return _hourly_top_bodies(read_table(spark, data_dir, "edits"), TOP_PAGES, "page")


def top_users_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one JSON body per hour with the top editors of every channel."""
    return _hourly_top_bodies(
        read_table(spark, data_dir, "edits"), TOP_USERS, "username"
    )


def anomaly_payload(
    spark: SparkSession,
    data_dir: str,
    as_of_ms: int = DEFAULT_AS_OF,
    folder: str | None = None,
) -> DataFrame:
    """Publish the anomaly profiles to ``folder`` and read back the published records."""
    series = filter_active_series(
        hourly_series(read_table(spark, data_dir, "edits"), as_of_ms)
    )
    records, metrics = materialize_with_metrics(
        payloads.to_anomaly_records(profiles(series)), "profiles", "count(*) AS rows"
    )
    target = FolderTarget(spark, folder or new_scratch_path(spark, "published"))
    target.publish(
        ANOMALIES.route,
        as_of_ms,
        payloads.build_record_bodies(records, ANOMALIES, metrics["rows"]),
    )
    bodies = target.bodies(ANOMALIES.route).filter(f"load = {as_of_ms}L")
    numbered_bodies = bodies.selectExpr(
        "body", "monotonically_increasing_id() AS chunk"
    )
    return payloads.read_records(numbered_bodies, ANOMALIES).selectExpr(
        "* EXCEPT (chunk)", "chunk"
    )


def post_json_delivery(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Send the edit log to a mock service that rejects one batch every ten minutes, and return the receipts."""
    sender = FolderSender(
        resolve_shared_uri(spark, folder or new_scratch_path(spark, "service")),
        _should_reject,
    )
    bodies = edit_log_payload(spark, data_dir).withColumnRenamed("batch_ms", "batch")
    receipts = deliver(bodies, LOG.route, sender, _NO_BACKOFF_POLICY)
    return materialize(
        receipts.withColumnRenamed("batch", "batch_ms"), "receipts"
    ).drop("key", "body")


def undelivered_resend(
    spark: SparkSession,
    data_dir: str,
    outage_start_ms: int = DEFAULT_OUTAGE,
    outage_ms: int = 6 * HOUR,
) -> DataFrame:
    """Simulate recovery: publish the log and alerts with an outage starting at ``outage_start_ms``, then resend.

    The second run relies only on state persisted by the first. Returns one row per body, with a ``state`` of
    'sent', 'resent' or 'pending' and the body text read back from the mock service or the receipt store.
    """
    service_uri = resolve_shared_uri(spark, new_scratch_path(spark, "service"))
    receipts_path = new_scratch_path(spark, "receipts")
    routes = {LOG.route: edit_log_payload, VANDALISM.route: vandalism_payload}
    outage_sender = FolderSender(
        service_uri,
        lambda msg: _should_reject(msg)
        or outage_start_ms <= msg.batch < outage_start_ms + outage_ms,
    )
    for route, build_bodies in routes.items():
        bodies = build_bodies(spark, data_dir).withColumnRenamed("batch_ms", "batch")
        WebTarget(spark, outage_sender, receipts_path, _NO_BACKOFF_POLICY).publish(
            route, 0, bodies
        )

    recovered_sender = FolderSender(service_uri, _should_reject)
    target = WebTarget(spark, recovered_sender, receipts_path, _NO_BACKOFF_POLICY)
    for route in routes:
        target.resend(route)

    sent = (
        union_by_name(*map(target.receipts, routes))
        .filter("delivered")
        .selectExpr("*", "'sent' AS state")
    )
    resent = union_by_name(*map(target.resent, routes)).selectExpr(
        "*", "'resent' AS state"
    )
    pending = union_by_name(*map(target.pending, routes)).selectExpr(
        "*", "'pending' AS state"
    )
    outcomes = union_by_name(
        recovered_sender.fill_in(union_by_name(sent, resent)), pending
    )
    return outcomes.selectExpr(
        "route", "batch AS batch_ms", "chunk", "records", "state", "body"
    )


def _should_reject(message: Message) -> bool:
    return message.batch % (10 * MINUTE) == 0


def _hourly_top_bodies(
    edits: DataFrame, output: OutputSpec, item_col: str
) -> DataFrame:
    top_items = top_k(
        count_by_pane(edits, ["channel", item_col], HOUR),
        item_col,
        within=["tick_ms", "channel"],
    )
    return payloads.build_snapshot_bodies(
        top_items, output, generate_spanning_ticks(edits, HOUR)
    )
