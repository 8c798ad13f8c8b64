"""Shared helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions.times import epoch_ms
from feedtide.session import ensure_min_partitions
from feedtide.sources.tables import read_table

# Default as-of time for snapshot queries.
DEFAULT_AS_OF = epoch_ms("2024-01-02T04:00:00")


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table with enough partitions to parse its text in parallel."""
    return ensure_min_partitions(read_table(spark, data_dir, table))


def with_timestamp_ms(df: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Format rows for output: convert ``timestamp_col`` to epoch ``timestamp_ms`` and drop ``landed_at``."""
    output_cols = [name for name in df.columns if name != "landed_at"]
    return df.selectExpr(
        *(
            f"unix_millis({name}) AS timestamp_ms" if name == timestamp_col else name
            for name in output_cols
        )
    )
