"""Replay historical data through an incremental job in batches, for backfills and test runs."""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.folders import AtomicDirectory
from feedtide.session import run_concurrently, new_scratch_path
from feedtide.sources.tables import stream_landed

DEFAULT_NUM_BATCHES = 3

# A row group is the smallest unit a task can read, so small row groups let a batch be parsed in parallel.
_ROW_GROUP_BYTES = 2 << 20


def split_by_range(
    df: DataFrame, column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into batches of roughly equal size by consecutive ranges of a timestamp or numeric ``column``.

    Every row is in exactly one batch, and rows with equal values stay together.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    numeric_expr, literal_template = (
        (f"unix_micros({column})", "timestamp_micros({}L)")
        if is_timestamp
        else (column, "{}L")
    )
    percentiles = ", ".join(f"{i / num_batches}D" for i in range(num_batches))
    lower_bounds = (
        df.selectExpr(
            f"approx_percentile({numeric_expr}, array({percentiles}), 100)"
        ).first()[0]
        or [0] * num_batches
    )
    split_points = [literal_template.format(bound) for bound in lower_bounds[1:]]
    bound_predicates = [
        "false",
        *(f"({column} < {point} OR {column} IS NULL)" for point in split_points),
        "true",
    ]
    return [
        df.filter(f"NOT {below_start} AND {below_end}")
        for below_start, below_end in pairwise(bound_predicates)
    ]


class ReplaySource:
    """Stages the given batches and lands them atomically at ``path``, one at a time."""

    def __init__(self, batches: list[DataFrame]):
        spark = batches[0].sparkSession
        self._folder = AtomicDirectory(spark, new_scratch_path(spark, "inbox"))
        writers = [
            df.write.format("parquet").option("parquet.block.size", _ROW_GROUP_BYTES)
            for df in batches
        ]
        self._waiting = enumerate(
            run_concurrently(
                spark, [partial(self._folder.stage, writer) for writer in writers]
            )
        )
        self.path = self._folder / "delivery-*"

    def land_next(self) -> None:
        """Commit the next staged batch to the landing directory."""
        batch_index, staged_path = next(self._waiting)
        self._folder.reveal(staged_path, f"delivery-{batch_index}")


def replay(
    batches: list[DataFrame],
    table: str,
    start_query: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Stream ``batches`` through the query created by ``start_query``, one micro-batch each."""
    source = ReplaySource(batches)
    feed(
        start_query(stream_landed(batches[0].sparkSession, source.path, table)),
        [source] * len(batches),
    )


def feed(query: StreamingQuery, sources: list[ReplaySource]) -> None:
    """Land one batch per entry in ``sources``, waiting for each to be processed, then stop the query."""
    try:
        for source in sources:
            source.land_next()
            query.processAllAvailable()
    finally:
        query.stop()
