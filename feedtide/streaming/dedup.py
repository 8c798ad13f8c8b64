"""Deduplicate edits that arrive more than once through multiple connections or resends."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.functions.notices import NOTICE_FIELDS
from feedtide.operators.notices import parse_notices
from feedtide.streaming.queries import REFRESH_TRIGGER, Trigger, start_append_query


def start_edit_dedup(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    trigger: Trigger = REFRESH_TRIGGER,
    max_delay: str | None = None,
) -> StreamingQuery:
    """Append each distinct edit from a stream of raw notices to the Parquet ``table``.

    By default duplicates are detected however late they arrive, so state grows with the number of edits.
    A ``max_delay`` such as '2 days' sets a watermark that bounds the state and drops rows arriving later.
    """
    edits_df = deduplicate_stream(
        parse_notices(lines), ["channel", *NOTICE_FIELDS], max_delay
    )
    return start_append_query(edits_df, table, checkpoint, trigger)


def deduplicate_stream(
    stream_df: DataFrame, key_columns: Sequence[str], max_delay: str | None = None
) -> DataFrame:
    """Emit one row per key, in the micro-batch where it first arrives. State stores only key hashes."""
    digest_expr = (
        f"unhex(sha2(to_json(struct({', '.join(key_columns)})), 256)) AS _digest"
    )
    hashed_df = deduplicate_locally(stream_df, key_columns).selectExpr("*", digest_expr)
    if max_delay:
        return (
            hashed_df.withWatermark("timestamp", max_delay)
            .dropDuplicatesWithinWatermark(["_digest"])
            .drop("_digest")
        )
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def deduplicate_locally(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow record batch, without state or a shuffle.

    Spark's stateful operators shuffle every row, so a burst of resends would otherwise cause skew in one task.
    """
    value_columns = [
        column for column in stream_df.columns if column not in key_columns
    ]
    reordered_df = stream_df.select(*key_columns, *value_columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(list(key_columns), use_threads=False)
            deduplicated = groups.aggregate(
                [(column, "one") for column in value_columns]
            )
            yield from deduplicated.rename_columns(batch.schema.names).to_batches()

    return reordered_df.mapInArrow(deduplicate_batches, reordered_df.schema)
