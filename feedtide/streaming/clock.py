"""Track the as-of time of the snapshots that each micro-batch publishes."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedtide.folders import AtomicDirectory

# Returns the current time in epoch milliseconds.
Clock = Callable[[], int]


def wall_clock() -> int:
    """Return the system time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


@dataclass(frozen=True)
class BatchTime:
    """A batch's as-of time: processing time if ``live``, otherwise the latest row timestamp so far, if any."""

    time_us: int | None
    live: bool

    def tick(self, step_ms: int, includes_end: bool = False) -> int | None:
        """Return the tick to report on. Set ``includes_end`` for end-inclusive windows.

        In live mode this is the last elapsed tick. Otherwise it is the first whose window contains the row.
        """
        if self.time_us is None:
            return None
        tick_index, remainder_us = divmod(self.time_us, step_ms * 1000)
        round_down = self.live or (includes_end and not remainder_us)
        return (tick_index if round_down else tick_index + 1) * step_ms


class BatchTimeLog:
    """Assigns non-decreasing timestamps to batches and persists them so that retries get the same value."""

    def __init__(self, spark: SparkSession, path: str, clock: Clock | None = None):
        self._folder = AtomicDirectory(spark, path)
        self._clock = clock
        records = (name.split("@") for name in self._folder.entries())
        self._times_us = {int(batch_id): int(time_us) for batch_id, time_us in records}

    def advance(
        self, batch_id: int, latest_us: int | None
    ) -> tuple[BatchTime, BatchTime]:
        """Record the batch's time and return (previous, current). ``latest_us`` is its latest row timestamp."""
        previous_id = max(
            (logged_id for logged_id in self._times_us if logged_id < batch_id),
            default=None,
        )
        if batch_id not in self._times_us:
            candidates_us = (
                self._times_us.get(previous_id),
                self._clock() * 1000 if self._clock else latest_us,
            )
            if valid_times_us := [
                time_us for time_us in candidates_us if time_us is not None
            ]:
                self._folder.touch(f"{batch_id}@{max(valid_times_us)}")
                expired_ids = [
                    logged_id
                    for logged_id in self._times_us
                    if logged_id != previous_id
                ]
                self._folder.remove_own(
                    [
                        f"{expired_id}@{self._times_us.pop(expired_id)}"
                        for expired_id in expired_ids
                    ]
                )
                self._times_us[batch_id] = max(valid_times_us)
        is_live = self._clock is not None
        return BatchTime(self._times_us.get(previous_id), is_live), BatchTime(
            self._times_us.get(batch_id), is_live
        )

    def latest_us(self) -> int | None:
        """Return the latest recorded batch time, if any."""
        return max(self._times_us.values(), default=None)


class ReplayClock:
    """A replay clock that runs at real-time speed from the tick ``start_ms`` and records its ``readings``.

    The second reading always falls in the next tick, however long the first batch takes to ingest the
    backlog. Ticks are aligned with the wall-clock ticks on which triggers fire.
    """

    def __init__(self, start_ms: int, step_ms: int):
        self.readings: list[int] = []
        self._start_ms = start_ms
        self._step_ms = step_ms
        self._lag_ms = 0

    def __call__(self) -> int:
        now_ms = wall_clock()
        if len(self.readings) < 2:
            self._lag_ms = (
                now_ms
                - now_ms % self._step_ms
                - self._start_ms
                - len(self.readings) * self._step_ms
            )
        self.readings.append(now_ms - self._lag_ms)
        return self.readings[-1]
