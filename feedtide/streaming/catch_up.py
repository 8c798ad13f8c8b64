"""Process a backlog of notices, backfilling each missed refresh with its point-in-time results."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.times import HOUR, tick_after, tick_at_or_after
from feedtide.operators import notices
from feedtide.operators.series import PAGE_KEYS
from feedtide.operators.windows import (
    count_at_ticks,
    drop_null_keys_and_timestamps,
    sum_counts,
    create_tick_table,
)
from feedtide.session import (
    cached,
    materialize,
    run_concurrently,
    ensure_min_partitions,
)
from feedtide.sinks.payloads import ANOMALIES, CHANNEL_COUNTS, build_snapshot_bodies
from feedtide.sinks.reports import print_top_channels
from feedtide.sinks.tables import AppendTable
from feedtide.sinks.targets import Target
from feedtide.sources.subscription import read_subscription
from feedtide.sources.tables import stream_notices
from feedtide.streaming.clock import BatchTimeLog
from feedtide.streaming.edit_monitor import (
    MonitorSettings,
    claim_target,
    publish_profiles,
)
from feedtide.streaming.queries import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)
from feedtide.streaming.window_state import WindowState

_ARRIVAL_TIME_EXPR = "coalesce(landed_at, received_at)"


def start_catch_up(
    spark: SparkSession,
    source: str | DataFrame,
    output: str | Target,
    checkpoint: str,
    channels: str | DataFrame | None = None,
    *,
    settings: MonitorSettings = MonitorSettings(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start or resume a `CatchUpPublisher`. Arguments are as in `start_edit_monitor`; use a separate checkpoint."""
    stream_df = stream_notices(spark, source) if isinstance(source, str) else source
    target = claim_target(spark, output, checkpoint, [CHANNEL_COUNTS, ANOMALIES])
    publisher = CatchUpPublisher(
        spark, target, checkpoint, read_subscription(spark, channels), settings
    )
    return start_foreach_batch(stream_df, publisher.advance, checkpoint, trigger)


class CatchUpPublisher:
    """Publishes channel counts and anomaly profiles once per tick, using ``landed_at`` as the clock.

    Each tick includes only the notices that had arrived by then, so a late notice counts from its arrival
    and never revises earlier results. Batch boundaries don't affect the output if batches are in arrival
    order. All ticks covered by a batch are computed in one pass from the stored panes and the new ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: Target,
        checkpoint: str,
        subscription_df: DataFrame,
        settings: MonitorSettings = MonitorSettings(),
    ):
        self._target = target
        self._settings = settings
        self._subscription = materialize(subscription_df, "subscription")
        self._timeline = BatchTimeLog(spark, f"{checkpoint}/timeline")
        self._quarantine = AppendTable(
            spark, f"{checkpoint}/quarantine", notices.REJECT_SCHEMA
        )
        profile_window_ms = settings.profile_hours * HOUR
        compact_every = settings.compact_every
        channel_state = WindowState(
            spark,
            f"{checkpoint}/windows/channels",
            ["channel"],
            settings.window_ms,
            compact_every,
        )
        page_state = WindowState(
            spark,
            f"{checkpoint}/windows/pages",
            PAGE_KEYS,
            profile_window_ms,
            compact_every,
            compact_every // 2,
        )
        self._outputs = [
            _WindowedOutput(
                channel_state,
                settings.window_ms,
                settings.refresh_ms,
                tick_after,
                self._publish_counts,
            ),
            _WindowedOutput(
                page_state,
                profile_window_ms,
                settings.profile_refresh_ms,
                tick_at_or_after,
                self._publish_profiles,
            ),
        ]

    def advance(self, lines_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and publish all ticks up to its latest arrival time."""
        with cached(
            notices.parse_notice_lines(ensure_min_partitions(lines_df))
        ) as parsed_df:
            earliest_us, latest_us, reject_count = parsed_df.selectExpr(
                f"unix_micros(min({_ARRIVAL_TIME_EXPR}))",
                f"unix_micros(max({_ARRIVAL_TIME_EXPR}))",
                "count_if(NOT parsed)",
            ).first()
            previous_time, current_time = self._timeline.advance(batch_id, latest_us)
            from_us = (
                earliest_us
                if previous_time.time_us is None
                else previous_time.time_us + 1
            )
            edits_df = notices.subscribed(
                notices.accepted(parsed_df, f"{_ARRIVAL_TIME_EXPR} AS landed_at"),
                self._subscription,
            )
            steps = [
                partial(
                    output.advance, batch_id, edits_df, from_us, current_time.time_us
                )
                for output in self._outputs
            ]
            if reject_count:
                steps.append(
                    partial(
                        self._quarantine.append,
                        batch_id,
                        notices.get_rejected_notices(parsed_df),
                    )
                )
            run_concurrently(lines_df.sparkSession, steps)

    def _publish_counts(self, batch_id: int, panes_df: DataFrame, ticks: range) -> None:
        window_ms = self._settings.window_ms
        last_tick_ms = ticks[-1]
        counts_df = count_at_ticks(panes_df, ["channel"], window_ms, ticks)
        bodies_df = build_snapshot_bodies(
            counts_df, CHANNEL_COUNTS, create_tick_table(panes_df.sparkSession, ticks)
        )
        self._target.publish(
            CHANNEL_COUNTS.route,
            batch_id,
            bodies_df.selectExpr("*", "tick_ms AS batch", "0L AS chunk"),
        )
        if self._settings.console_top:
            last_window_df = panes_df.filter(
                f"greatest(tick_ms, known_ms) <= {last_tick_ms}L AND tick_ms > {last_tick_ms - window_ms}L"
            )
            print_top_channels(
                sum_counts(last_window_df, ["channel"]), self._settings.console_top
            )

    def _publish_profiles(
        self, batch_id: int, panes_df: DataFrame, ticks: range
    ) -> None:
        publish_profiles(self._target, batch_id, panes_df, ticks, self._settings)


@dataclass(frozen=True)
class _WindowedOutput:
    """An output's window state, window duration, slide interval, pane assigner and publish callback."""

    window: WindowState
    width_ms: int
    step_ms: int
    pane_of: Callable[[str, int], str]
    publish: Callable[[int, DataFrame, range], None]

    def advance(
        self, batch_id: int, edits_df: DataFrame, from_us: int | None, to_us: int | None
    ) -> None:
        """Publish the ticks in ``[from_us, to_us]``. Panes are saved last, so a retry starts from the same state."""
        if not self.window.needs(batch_id):
            return
        keys = self.window.keys
        step_us = self.step_ms * 1000
        pane_expr = self.pane_of("timestamp", self.step_ms)
        arrival_tick_expr = tick_at_or_after("landed_at", self.step_ms)
        new_panes_df = (
            drop_null_keys_and_timestamps(edits_df, keys)
            .groupBy(
                *exprs(
                    *keys, f"{pane_expr} AS tick_ms", f"{arrival_tick_expr} AS known_ms"
                )
            )
            .count()
        )
        last_tick_ms = None if to_us is None else to_us // step_us * self.step_ms
        if last_tick_ms is not None and (
            ticks := range(
                -(-from_us // step_us) * self.step_ms, last_tick_ms + 1, self.step_ms
            )
        ):
            stored_panes_df = self.window.panes(
                ticks[0] - self.width_ms, last_tick_ms
            ).selectExpr("*", "tick_ms AS known_ms")
            self.publish(batch_id, new_panes_df.unionByName(stored_panes_df), ticks)
        self.window.add(batch_id, new_panes_df.drop("known_ms"), last_tick_ms)
