"""Load raw polls into event and quarantine tables, persisting each user's high-water mark between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.times import utc_day
from feedtide.operators import activity
from feedtide.operators.activity import (
    EVENT_TYPE_PATTERN,
    EVENT_SCHEMA,
    NO_HIGH_WATER_MARK,
    REJECT_SCHEMA,
)
from feedtide.operators.tallies import union_by_name, sum_by_key
from feedtide.session import materialize, run_concurrently, ensure_min_partitions
from feedtide.sinks.tables import AppendTable, MergeTable
from feedtide.sources.tables import stream_landed
from feedtide.streaming.queries import (
    REFRESH_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_foreach_batch,
)

ATTEMPT_SCHEMA = "username STRING, poll_seq BIGINT, timestamp TIMESTAMP, seen INT"
CURSOR_SCHEMA = "username STRING, last_id BIGINT, last_poll_seq BIGINT, last_polled_ms BIGINT, emitted BIGINT"

_POLL_KEYS = ["username", "poll_seq"]
_ELEMENT_KEYS = [*_POLL_KEYS, "element_no"]
# Loaded polls are tracked in a bitmap: one bit per poll, 64 bits per block and 16 blocks per partition (era).
_BLOCK = "shiftright(poll_seq, 6)"
_BIT = "shiftleft(1L, int(poll_seq & 63))"
_ERA = "shiftright(block, 4)"
_SEEN_BITMAP_SCHEMA = "username STRING, block BIGINT, bits BIGINT"
_PARSED_SCHEMA = (
    "username STRING, poll_seq BIGINT, timestamp TIMESTAMP, status INT,"
    " events ARRAY<STRUCT<id BIGINT, event_type STRING>>, body STRING"
)


class FeedStore:
    """Maintains the ``events`` (partitioned by UTC day), ``quarantine``, ``attempts`` and per-user ``cursors`` tables.

    Polls may be unordered within a batch. Across batches, each user's polls should arrive in ``poll_seq``
    order. Redelivered polls are ignored. The high-water mark may filter out events from a poll that first
    arrives out of order, so its body is also quarantined with reason 'late'.

    High-water marks are stored in a table rather than per-key streaming state, and parsed polls are staged
    in files rather than memory. A backlog of any size can therefore run as one batch across all tasks.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int = 10):
        self._spark = spark
        self._path = path
        self.events = AppendTable(
            spark,
            f"{path}/events",
            f"{EVENT_SCHEMA}, day STRING",
            partition_by=("day",),
        )
        self.quarantine = AppendTable(spark, f"{path}/quarantine", REJECT_SCHEMA)
        self.attempts = AppendTable(spark, f"{path}/attempts", ATTEMPT_SCHEMA)
        self.cursors = MergeTable(
            spark, f"{path}/cursors", CURSOR_SCHEMA, _merge_cursors, compact_every
        )
        self._seen = MergeTable(
            spark,
            f"{path}/seen",
            _SEEN_BITMAP_SCHEMA,
            _merge_seen_bitmaps,
            compact_every,
            _ERA,
            head_start=1,
        )
        self._parsed = AppendTable(spark, f"{path}/parsed", _PARSED_SCHEMA)
        self._released = AppendTable(
            spark,
            f"{path}/released",
            "username STRING, poll_seq BIGINT, element_no BIGINT",
        )

    def start(
        self, polls: DataFrame, trigger: Trigger = REFRESH_TRIGGER
    ) -> StreamingQuery:
        """Start a streaming query that loads each micro-batch of polls, checkpointing alongside the tables."""
        return start_foreach_batch(polls, self.load, self._path, trigger)

    def load_new_files(self, landing_path: str) -> None:
        """Load the files in ``landing_path`` that have not been processed yet."""
        self.start(
            stream_landed(self._spark, landing_path, "polls"), AVAILABLE_NOW_TRIGGER
        ).awaitTermination()

    def load(self, polls: DataFrame, batch_id: int) -> None:
        """Write the batch's events and rejects. Cursors commit last, so a retry sees the same high-water marks."""
        if not self.cursors.needs(batch_id):
            return
        if polls.isEmpty():
            self._seen.skip(batch_id)
            self.cursors.skip(batch_id)
            return
        self._parsed.append(
            batch_id,
            activity.parse_polls(ensure_min_partitions(polls), for_rejects=True),
        )
        parsed_polls = self._parsed.read(batch_id).drop("load")
        cursors = (
            self.cursors.read_matching(parsed_polls.select("username"))
            if batch_id
            else None
        )
        new_polls, late_polls = (
            self._sort_out(parsed_polls, cursors) if batch_id else (parsed_polls, None)
        )
        rejects = activity.rejects(new_polls)
        if late_polls is not None:
            rejects = union_by_name(
                rejects,
                _to_late_rejects(polls.join(late_polls, _POLL_KEYS, "left_semi")),
            )
        rows_by_table = {
            self.events: _add_day_partition(
                activity.new_events(new_polls.drop("body"), cursors)
            ),
            self.quarantine: rejects,
            self.attempts: new_polls.selectExpr(
                *_POLL_KEYS, "timestamp", "array_size(array_compact(events.id)) AS seen"
            ),
        }
        run_concurrently(
            polls.sparkSession,
            [
                partial(table.append, batch_id, df)
                for table, df in rows_by_table.items()
            ],
        )
        self._seen.merge(
            batch_id,
            parsed_polls.selectExpr(
                "username", f"{_BLOCK} AS block", f"{_BIT} AS bits"
            ),
        )
        self.cursors.merge(
            batch_id, _build_cursor_updates(parsed_polls, self.events.read(batch_id))
        )
        self._parsed.expire(batch_id)

    def latest_us(self, batch_id: int) -> int | None:
        """Return the timestamp of the latest poll added by the batch, in epoch microseconds."""
        return (
            self.attempts.read(batch_id)
            .selectExpr("unix_micros(max(timestamp))")
            .first()[0]
        )

    def replay_quarantine(self, type_pattern: str = EVENT_TYPE_PATTERN) -> DataFrame:
        """Recover and return events that were quarantined only for an unknown type matching ``type_pattern``.

        Returns the first occurrence per (username, id), with the occurrence count in ``sightings``. An event
        is ``added`` to ``events`` unless it first appeared in poll 0 or a regular batch already stored its id;
        high-water marks are ignored. Replays use batch ids counting down from -1 and skip rows written by
        earlier replays, so they are idempotent.
        """
        recoverable = materialize(
            activity.find_recoverable_events(self.quarantine.read(), type_pattern),
            "recovered",
        )
        join_keys = ["username", "id"]
        existing = self.events.read()
        loaded_keys = (
            existing.filter("load >= 0")
            .join(recoverable, join_keys, "left_semi")
            .selectExpr(*join_keys, "true AS loaded")
        )
        recovered = (
            activity.deduplicate_events(recoverable, "event_type", "timestamp")
            .join(loaded_keys.distinct(), join_keys, "left")
            .selectExpr("*", "poll_seq > 0 AND loaded IS NULL AS added")
            .select(
                *join_keys, "event_type", "poll_seq", "timestamp", "sightings", "added"
            )
        )
        inserts = (
            recovered.filter("added")
            .join(existing.filter("load < 0"), join_keys, "left_anti")
            .drop("sightings", "added")
        )
        keys_to_release = recoverable.select(*_ELEMENT_KEYS).join(
            self._released.read(), _ELEMENT_KEYS, "left_anti"
        )
        for table, df in [
            (self.events, _add_day_partition(inserts)),
            (self._released, keys_to_release),
        ]:
            table.append(min([0, *table.loads()]) - 1, df)
        return recovered

    def still_rejected(self) -> DataFrame:
        """Return the quarantined rows that have not been recovered by a replay."""
        return self.quarantine.read().join(
            self._released.read(), _ELEMENT_KEYS, "left_anti"
        )

    def account(self) -> DataFrame:
        """Count distinct ``attempts``, valid elements ``seen``, and rows ``stored`` and ``rejected`` per user."""
        return sum_by_key(
            "username",
            self.attempts.read().selectExpr("username", "1 AS attempts", "seen"),
            self.events.read().selectExpr("username", "1 AS stored"),
            self.still_rejected().selectExpr("username", "1 AS rejected"),
        )

    def _sort_out(
        self, parsed_polls: DataFrame, cursors: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the unprocessed polls and the keys of the late ones (None if all polls are past their cursor)."""
        late_candidates = parsed_polls.join(cursors, "username").filter(
            "poll_seq <= last_poll_seq"
        )
        late_candidates = late_candidates.selectExpr(*_POLL_KEYS, f"{_BLOCK} AS block")
        partitions = set(late_candidates.selectExpr(f"collect_set({_ERA})").first()[0])
        if not partitions:
            return parsed_polls, None
        duplicates = late_candidates.join(
            self._seen.read_uncombined(partitions), ["username", "block"]
        ).filter(f"bits & {_BIT} != 0")
        return parsed_polls.join(
            duplicates, _POLL_KEYS, "left_anti"
        ), late_candidates.join(duplicates, _POLL_KEYS, "left_anti")


def _add_day_partition(events: DataFrame) -> DataFrame:
    return events.selectExpr("*", f"{utc_day('timestamp')} AS day")


def _to_late_rejects(polls: DataFrame) -> DataFrame:
    return polls.dropDuplicates(_POLL_KEYS).selectExpr(
        *_POLL_KEYS, "status", "'late' AS reason", "body AS detail", "polled_at"
    )


def _build_cursor_updates(
    parsed_polls: DataFrame, emitted_events: DataFrame
) -> DataFrame:
    updates = parsed_polls.selectExpr(
        "username",
        f"greatest(array_max(events.id), {NO_HIGH_WATER_MARK}) AS last_id",
        "poll_seq AS last_poll_seq",
        "unix_millis(timestamp) AS last_polled_ms",
        "0L AS emitted",
    )
    return updates.unionByName(
        emitted_events.selectExpr("username", "1L AS emitted"), allowMissingColumns=True
    )


def _merge_cursors(cursors: DataFrame) -> DataFrame:
    return cursors.groupBy("username").agg(
        *exprs(
            "max(last_id) AS last_id",
            "max(last_poll_seq) AS last_poll_seq",
            "max_by(last_polled_ms, last_poll_seq) AS last_polled_ms",
            "sum(emitted) AS emitted",
        )
    )


def _merge_seen_bitmaps(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("username", "block").agg(*exprs("bit_or(bits) AS bits"))
