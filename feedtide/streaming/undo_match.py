"""Streaming join of undos to their target edits, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions import exprs
from feedtide.functions.comments import get_revision_partition
from feedtide.operators.undos import (
    MATCH_SCHEMA,
    REVISION_KEYS,
    match_undos_to_targets,
    targets,
    undos,
    extract_revisions,
)
from feedtide.session import cached, run_concurrently
from feedtide.sinks.tables import AppendTable, MergeTable
from feedtide.streaming.queries import REFRESH_TRIGGER, Trigger, start_foreach_batch
from feedtide.streaming.window_state import COMPACT_EVERY

UNDO_SCHEMA = "channel STRING, revision STRING, page STRING, diff STRING, username STRING, timestamp TIMESTAMP"
TARGET_SCHEMA = "channel STRING, revision STRING, target_diff STRING, target_username STRING, target_at TIMESTAMP"

_REVISION_RANGE_EXPR = get_revision_partition("revision")


def start_undo_match(
    edits: DataFrame, table: str, checkpoint: str, trigger: Trigger = REFRESH_TRIGGER
) -> StreamingQuery:
    """Start a query that appends each distinct undo match to the Parquet ``table``, with no lateness limit."""
    return start_foreach_batch(
        edits,
        UndoMatcher(edits.sparkSession, table, checkpoint).update,
        checkpoint,
        trigger,
    )


class UndoMatcher:
    """Matches undos to candidate targets using two state tables partitioned by revision range.

    Each micro-batch reads only the ranges it references and matches its new rows to the other side with
    a batch join. Unlike a stream-stream join, this lets adaptive query execution handle skewed revisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        checkpoint: str,
        compact_every: int = COMPACT_EVERY,
    ):
        self.matches = AppendTable(spark, table, MATCH_SCHEMA)
        self._undos = MergeTable(
            spark,
            f"{checkpoint}/undos",
            UNDO_SCHEMA,
            _distinct,
            compact_every,
            _REVISION_RANGE_EXPR,
        )
        self._targets = MergeTable(
            spark,
            f"{checkpoint}/targets",
            TARGET_SCHEMA,
            _distinct,
            compact_every,
            _REVISION_RANGE_EXPR,
        )

    def update(self, edits: DataFrame, batch_id: int) -> None:
        """Append the batch's matches. State is updated last, so a replay treats the same rows as new."""
        with cached(extract_revisions(edits)) as incoming:
            batch_undos = undos(incoming, "undone")
            batch_targets = targets(incoming, "own")
            with cached(
                _deduplicate_with_new_flag(
                    _union_with_new_flag(batch_undos, self._waiting_undos(incoming))
                )
            ) as all_undos:
                self.matches.append(
                    batch_id, self.new_matches(all_undos, batch_targets)
                )
            merge_tasks = [
                partial(self._undos.merge, batch_id, batch_undos),
                partial(self._targets.merge, batch_id, batch_targets),
            ]
            run_concurrently(edits.sparkSession, merge_tasks)

    def new_matches(self, all_undos: DataFrame, batch_targets: DataFrame) -> DataFrame:
        """Join undos to incoming and stored targets, returning matches where at least one side ``is_new``."""
        undo_keys = all_undos.select(*REVISION_KEYS).distinct()
        stored_targets = self._targets.read_uncombined(
            _collect_revision_ranges(all_undos)
        )
        candidates = _union_with_new_flag(batch_targets, stored_targets).join(
            undo_keys, REVISION_KEYS
        )
        # New targets join to all undos and stored targets only to new undos, so earlier matches are not re-emitted.
        join_flag_expr = (
            "explode(if(is_new, array(true, false), array(true))) AS is_new"
        )
        all_targets = _deduplicate_with_new_flag(candidates).selectExpr(
            *batch_targets.columns, join_flag_expr
        )
        return match_undos_to_targets(all_undos, all_targets, further_keys=["is_new"])

    def _waiting_undos(self, incoming: DataFrame) -> DataFrame:
        """Return the stored undos for revisions that the incoming edits create or undo."""
        revisions = incoming.selectExpr(
            "channel", "explode(array(own, undone)) AS revision"
        ).filter("revision != ''")
        return self._undos.read_uncombined(_collect_revision_ranges(revisions)).join(
            revisions, REVISION_KEYS, "left_semi"
        )


def _collect_revision_ranges(rows: DataFrame) -> set[int]:
    return set(rows.selectExpr(f"collect_set({_REVISION_RANGE_EXPR})").first()[0])


def _union_with_new_flag(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    return incoming.selectExpr("*", "true AS is_new").unionByName(
        stored.selectExpr("*", "false AS is_new")
    )


def _deduplicate_with_new_flag(rows: DataFrame) -> DataFrame:
    """Deduplicate the output of `_union_with_new_flag`. A row ``is_new`` only if it is not already stored."""
    return rows.groupBy(*rows.drop("is_new").columns).agg(
        *exprs("bool_and(is_new) AS is_new")
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()
