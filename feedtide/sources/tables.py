"""Batch and streaming readers for the six landing tables, always with an explicit schema."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from feedtide.folders import AtomicDirectory
from feedtide.session import get_shuffle_partitions

SCHEMAS = {
    "edits": (
        "channel STRING, page STRING, diff STRING, username STRING, comment STRING,"
        " timestamp TIMESTAMP, landed_at TIMESTAMP"
    ),
    "edit_lines": "channel STRING, message STRING, received_at TIMESTAMP, landed_at TIMESTAMP",
    "channels": "channel STRING",
    "polls": "username STRING, poll_seq BIGINT, polled_at TIMESTAMP, status INT, body STRING",
    "activity": "id BIGINT, username STRING, event_type STRING, poll_seq BIGINT, timestamp TIMESTAMP",
    "member_pages": (
        "org STRING, page_no INT, status INT, body STRING, fetched_at TIMESTAMP,"
        " url STRING, link STRING"
    ),
}

_BATCH_BYTES_PER_TASK = 128 << 20
_ORDERED_TABLES = ("polls", "member_pages")


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_landed(spark, table_path(data_dir, table), table)


def read_landed(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` with the named table's schema."""
    return _load(spark.read, path, table, file_format)


def stream_landed(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new files from ``path``, which may also be a single file.

    ``max_bytes_per_batch`` splits a backlog into multiple micro-batches at file boundaries.
    """
    reader = spark.readStream
    if max_bytes_per_batch:
        if table in _ORDERED_TABLES:
            raise ValueError(
                f"Files of {table} may be stored out of order, so a backlog of them can't be cut."
            )
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    if AtomicDirectory(spark, path).is_file():
        # The file source requires a directory or a glob, so convert the file name to a glob.
        parent, separator, file_name = path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    return _load(reader, path, table, file_format)


def stream_notices(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream raw notices, splitting any backlog into micro-batches small enough for the cluster to cache."""
    # Executors may still be starting, in which case the shuffle partition count better reflects cluster size.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return stream_landed(
        spark,
        path,
        "edit_lines",
        file_format,
        max_bytes_per_batch or num_tasks * _BATCH_BYTES_PER_TASK,
    )


def _load(
    reader: DataFrameReader | DataStreamReader, path: str, table: str, file_format: str
) -> DataFrame:
    if (table, file_format) != ("edit_lines", "json"):
        return reader.schema(SCHEMAS[table]).format(file_format).load(path)
    # Use a corrupt JSON record as the message so that its raw text reaches the quarantine table.
    lines_df = reader.schema(f"{SCHEMAS[table]}, garbled STRING").json(
        path, columnNameOfCorruptRecord="garbled"
    )
    return lines_df.selectExpr(
        "channel", "coalesce(garbled, message) AS message", "received_at", "landed_at"
    )
