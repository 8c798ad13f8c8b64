"""The edit monitor: publishes six outputs from one stream of raw notices."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from feedtide.folders import AtomicDirectory
from feedtide.functions.comments import is_vandalism_revert
from feedtide.functions.times import (
    HOUR,
    PROFILE_REFRESH_INTERVAL_MS,
    REFRESH_INTERVAL_MS,
)
from feedtide.operators import notices
from feedtide.operators.anomalies import profiles
from feedtide.operators.ranking import CONSOLE_TOP_K, DEFAULT_TOP_K, top_k
from feedtide.operators.reverts import filter_vandalism_reverts
from feedtide.operators.series import (
    WINDOW_HOURS,
    ACTIVE_HOURS_THRESHOLD,
    hourly_series,
    page_panes,
    filter_active_series,
    build_active_series_at_ticks,
)
from feedtide.operators.windows import count_by_pane
from feedtide.session import (
    cached,
    materialize,
    run_concurrently,
    ensure_min_partitions,
)
from feedtide.sinks import payloads
from feedtide.sinks.payloads import (
    ANOMALIES,
    CHANNEL_COUNTS,
    LOG,
    OUTPUTS,
    TOP_PAGES,
    TOP_USERS,
    VANDALISM,
    OutputSpec,
)
from feedtide.sinks.reports import print_top_channels
from feedtide.sinks.tables import AppendTable
from feedtide.sinks.targets import Target, open_target
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import stream_notices
from feedtide.streaming.clock import Clock, BatchTime, BatchTimeLog
from feedtide.streaming.queries import (
    REFRESH_TRIGGER,
    Trigger,
    start_foreach_batch,
    with_heartbeat,
)
from feedtide.streaming.window_state import COMPACT_EVERY, WindowState


@dataclass(frozen=True)
class MonitorSettings:
    """The outputs to publish, in priority order, and their window settings."""

    outputs: Sequence[OutputSpec] = OUTPUTS
    window_ms: int = HOUR
    refresh_ms: int = REFRESH_INTERVAL_MS
    top: int = DEFAULT_TOP_K
    console_top: int = CONSOLE_TOP_K
    profile_hours: int = WINDOW_HOURS
    profile_refresh_ms: int = PROFILE_REFRESH_INTERVAL_MS
    quiet_hours: int = ACTIVE_HOURS_THRESHOLD
    compact_every: int = COMPACT_EVERY


def start_edit_monitor(
    spark: SparkSession,
    source: str | DataFrame,
    output: str | Target,
    checkpoint: str,
    channels: str | DataFrame | None = None,
    *,
    settings: MonitorSettings = MonitorSettings(),
    clock: Clock | None = None,
    trigger: Trigger = REFRESH_TRIGGER,
) -> StreamingQuery:
    """Start the edit monitor, or resume it from ``checkpoint``.

    ``source`` is a landing path or a streaming DataFrame of raw notices. ``output`` is a web service URL,
    a directory, or a `Target`. ``channels`` is as in `read_subscription`. With a ``clock``, outputs are
    refreshed even when no data arrives; without one, the monitor runs on event time. A checkpoint is
    tied to one of these two modes, and to one configuration of outputs and windows.
    """
    stream_df = stream_notices(spark, source) if isinstance(source, str) else source
    target = claim_target(spark, output, checkpoint, settings.outputs)
    monitor = EditMonitor(
        spark, target, checkpoint, read_subscription(spark, channels), settings, clock
    )
    return start_foreach_batch(
        with_heartbeat(stream_df) if clock else stream_df,
        monitor.refresh,
        checkpoint,
        trigger,
    )


def claim_target(
    spark: SparkSession,
    output: str | Target,
    checkpoint: str,
    specs: Sequence[OutputSpec],
) -> Target:
    """Resolve ``output`` to a target, raising if the checkpoint is new but its routes already contain batches."""
    target = (
        open_target(spark, output, f"{checkpoint}/receipts")
        if isinstance(output, str)
        else output
    )
    if not AtomicDirectory(spark, checkpoint).entries() and any(
        target.is_used(spec.route) for spec in specs
    ):
        raise ValueError(
            "The output holds batches of another checkpoint, so this one's would be taken for repeats."
        )
    return target


def publish_profiles(
    target: Target,
    batch_id: int,
    panes_df: DataFrame,
    ticks: range,
    settings: MonitorSettings,
) -> None:
    """Publish profiles for all ``ticks`` in one pass. See `build_active_series_at_ticks` for the pane schema."""
    series_df = build_active_series_at_ticks(
        panes_df, ticks, settings.profile_hours, settings.quiet_hours
    )
    with cached(payloads.to_anomaly_records(profiles(series_df))) as records_df:
        target.publish(
            ANOMALIES.route,
            batch_id,
            payloads.build_tick_bodies(records_df, ANOMALIES, ticks),
        )


@dataclass(frozen=True)
class _EditBatch:
    """A micro-batch's edits on subscribed channels, with the counts and timestamps that publishers need."""

    number: int
    edits: DataFrame
    edit_count: int
    revert_count: int
    earliest: BatchTime
    before: BatchTime
    now: BatchTime


class EditMonitor:
    """Processes micro-batches of raw notices. Lines that fail to parse go to ``<checkpoint>/quarantine``."""

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        checkpoint: str,
        subscription_df: DataFrame,
        settings: MonitorSettings = MonitorSettings(),
        clock: Clock | None = None,
    ):
        self._target = target
        self._settings = settings
        self._subscription = materialize(
            subscription_df.selectExpr("channel AS subscribed"), "subscription"
        )
        self._timeline = BatchTimeLog(spark, f"{checkpoint}/timeline", clock)
        self._quarantine = AppendTable(
            spark, f"{checkpoint}/quarantine", notices.REJECT_SCHEMA
        )
        window_configs = {
            CHANNEL_COUNTS: (["channel"], settings.window_ms),
            TOP_PAGES: (["channel", "page"], settings.window_ms),
            TOP_USERS: (["channel", "username"], settings.window_ms),
            ANOMALIES: (["channel", "page"], settings.profile_hours * HOUR),
        }
        # Stagger compactions so that no refresh compacts more than one window.
        compact_every = settings.compact_every
        self._windows = {
            output: WindowState(
                spark,
                f"{checkpoint}/windows/{output.name}",
                *config,
                compact_every,
                i * compact_every // len(window_configs),
            )
            for i, (output, config) in enumerate(window_configs.items())
            if output in settings.outputs
        }
        self._publishers = {
            CHANNEL_COUNTS: self._publish_channel_counts,
            TOP_PAGES: partial(self._publish_top, TOP_PAGES, "page"),
            TOP_USERS: partial(self._publish_top, TOP_USERS, "username"),
            VANDALISM: self._publish_alerts,
            LOG: self._publish_log,
            ANOMALIES: self._publish_profiles,
        }

    def refresh(self, lines_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch once, then update all outputs concurrently.

        Each step records the batch it has completed, so only unfinished steps rerun after a crash.
        """
        parsed_df = notices.parse_notice_lines(ensure_min_partitions(lines_df))
        with cached(
            parsed_df.join(
                self._subscription, expr("substr(channel, 2) = subscribed"), "left"
            )
        ) as joined_df:
            edit_filter = "parsed AND subscribed IS NOT NULL"
            earliest_us, latest_us, reject_count, edit_count, revert_count = (
                joined_df.selectExpr(
                    f"unix_micros(min(if({edit_filter}, received_at, NULL)))",
                    "unix_micros(max(received_at))",
                    "count_if(NOT parsed)",
                    f"count_if({edit_filter})",
                    f"count_if({edit_filter} AND {is_vandalism_revert('subscribed')})",
                ).first()
            )
            previous_time, current_time = self._timeline.advance(batch_id, latest_us)
            edits_df = notices.accepted(joined_df.filter(edit_filter))
            earliest_time = BatchTime(earliest_us, live=False)
            batch = _EditBatch(
                batch_id,
                edits_df,
                edit_count,
                revert_count,
                earliest_time,
                previous_time,
                current_time,
            )
            steps = [
                partial(self._publishers[output], batch)
                for output in self._settings.outputs
            ]
            if reject_count:
                steps.append(
                    partial(
                        self._quarantine.append,
                        batch_id,
                        notices.get_rejected_notices(joined_df.drop("subscribed")),
                    )
                )
            run_concurrently(lines_df.sparkSession, steps)

    def _publish_log(self, batch: _EditBatch) -> None:
        self._publish_records(
            LOG, batch.number, payloads.to_edit_records(batch.edits), batch.edit_count
        )

    def _publish_alerts(self, batch: _EditBatch) -> None:
        alerts_df = payloads.to_edit_records(filter_vandalism_reverts(batch.edits))
        self._publish_records(VANDALISM, batch.number, alerts_df, batch.revert_count)

    def _publish_channel_counts(self, batch: _EditBatch) -> None:
        counts_df = self._slide(CHANNEL_COUNTS, batch)
        if counts_df is not None:
            self._publish_snapshot(CHANNEL_COUNTS, batch, counts_df)
            if self._settings.console_top:
                print_top_channels(counts_df, self._settings.console_top)

    def _publish_top(
        self, output: OutputSpec, item_column: str, batch: _EditBatch
    ) -> None:
        counts_df = self._slide(output, batch)
        if counts_df is not None:
            self._publish_snapshot(
                output,
                batch,
                top_k(counts_df, item_column, self._settings.top, within=["channel"]),
            )

    def _publish_profiles(self, batch: _EditBatch) -> None:
        """Publish elapsed ticks under batch ID ``2 * batch.number``, and the current tick under the next ID."""
        step_ms = self._settings.profile_refresh_ms
        hours = self._settings.profile_hours
        earliest_ms, previous_ms, tick_ms = (
            batch_time.tick(step_ms, includes_end=True)
            for batch_time in (batch.earliest, batch.before, batch.now)
        )
        # In event-time mode the last published tick is still open, so new edits can revise it.
        can_revise = earliest_ms is not None and not batch.now.live
        if previous_ms is None:
            first_ms = earliest_ms if can_revise else tick_ms
        else:
            first_ms = (
                previous_ms
                if can_revise and earliest_ms <= previous_ms
                else previous_ms + step_ms
            )
        window = self._windows[ANOMALIES]
        window.add(
            batch.number,
            page_panes(batch.edits, step_ms),
            first_ms if previous_ms is None else previous_ms,
        )
        if tick_ms is None or first_ms > tick_ms:
            return
        if elapsed_ticks := range(first_ms, tick_ms, step_ms):
            panes_df = window.panes(
                first_ms - hours * HOUR, elapsed_ticks[-1]
            ).selectExpr("*", "tick_ms AS known_ms")
            publish_profiles(
                self._target, 2 * batch.number, panes_df, elapsed_ticks, self._settings
            )
        panes_df = window.panes(tick_ms - hours * HOUR, tick_ms).selectExpr(
            "*", "timestamp_millis(tick_ms) AS timestamp"
        )
        series_df = filter_active_series(
            hourly_series(panes_df, tick_ms, hours, weight="count"),
            self._settings.quiet_hours,
        )
        with cached(payloads.to_anomaly_records(profiles(series_df))) as records_df:
            self._publish_records(
                ANOMALIES, 2 * batch.number + 1, records_df, records_df.count()
            )

    def _slide(self, output: OutputSpec, batch: _EditBatch) -> DataFrame | None:
        """Add the batch to the output's window and return the window counts, or None if there is no batch time yet."""
        window = self._windows[output]
        tick_ms = batch.now.tick(self._settings.refresh_ms)
        window.add(
            batch.number,
            count_by_pane(batch.edits, window.keys, self._settings.refresh_ms),
            tick_ms,
        )
        return None if tick_ms is None else window.counts(tick_ms)

    def _publish_snapshot(
        self, output: OutputSpec, batch: _EditBatch, snapshot_df: DataFrame
    ) -> None:
        body_df = payloads.build_snapshot_body(
            snapshot_df, output, batch.now.tick(self._settings.refresh_ms)
        )
        self._target.publish(output.route, batch.number, body_df)

    def _publish_records(
        self,
        output: OutputSpec,
        batch_id: int,
        records_df: DataFrame,
        record_count: int,
    ) -> None:
        self._target.publish(
            output.route,
            batch_id,
            payloads.build_record_bodies(records_df, output, record_count),
        )
