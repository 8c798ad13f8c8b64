"""Triggers and helpers for starting streaming queries."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedtide.session import local_settings, set_defaults

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, object]
REFRESH_TRIGGER: Trigger = {"processingTime": "10 seconds"}
IMMEDIATE_TRIGGER: Trigger = {"processingTime": "0 seconds"}
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

# State without a watermark outgrows the heap, so use RocksDB unless the session configures its own provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID."""
    writer = stream.writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", f"{checkpoint}/progress")
        .trigger(**trigger)
        .start()
    )


def start_append_query(
    stream: DataFrame, output_path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Start a query that appends a stateful stream to a Parquet table with exactly-once semantics."""
    spark = stream.sparkSession
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{checkpoint}/progress"
    )
    # A query copies the session config on start, so the temporary settings can be unset afterwards.
    with _query_start_lock:
        state_store_conf = (
            {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_SETTINGS
        )
        applied_keys = set_defaults(spark, state_store_conf | local_settings(spark))
        try:
            return writer.trigger(**trigger).start(output_path)
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even with no new input, without adding any rows."""
    rate_stream = (
        stream.sparkSession.readStream.format("rate").option("numPartitions", 1).load()
    )
    empty_stream = rate_stream.filter("value < 0").selectExpr(
        *(f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in stream.dtypes)
    )
    return stream.unionByName(empty_stream)
