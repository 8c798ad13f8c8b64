"""Spark session setup, shared scratch storage, and parallelism helpers."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# JSON allows duplicate keys, but by default Spark rejects the whole body. Results depend on this setting,
# so it is applied to any session the first time it parses a response, unless it is already set.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Additional settings applied by `build_session`.
SESSION_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce the partitions of a small cached batch, since each would be written as its own file.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.ui.enabled": "false",
    # The streaming jobs plan dozens of queries per refresh. These settings keep their generated code cached
    # and avoid the overhead of a class loader per stream and a stack trace per expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUN_ID = uuid.uuid4().hex
_scratch_dirs: set[str] = set()


def build_session(
    app_name: str = "feedtide",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=JSON_SETTINGS | SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, local_settings(spark))
    return spark


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core instead of Spark's 200. Empty on a cluster."""
    sc = spark.sparkContext
    return (
        {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def set_defaults(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a local session may leave it unset; it gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="feedtide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this process's scratch directory in shared storage."""
    scratch_dir = f"{get_shared_dir(spark)}/feedtide-{_RUN_ID}"
    _scratch_dirs.add(scratch_dir)
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


def remove_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only when no DataFrame still depends on them."""
    while _scratch_dirs:
        path = spark._jvm.org.apache.hadoop.fs.Path(_scratch_dirs.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing ``frame`` to shared storage. This also gives Spark accurate size statistics."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, label: str, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return named aggregates computed over the written data."""
    materialized = materialize(frame, label)
    return materialized, materialized.selectExpr(*metric_exprs).first().asDict()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def ensure_min_partitions(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has too few splits to utilize the cluster, before expensive parsing.

    Raw text compresses so well that a few files can take minutes to process. Input that already has
    enough partitions is not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(parallelism)
        if 0 < 2 * scan.rdd.getNumPartitions() < parallelism
        else scan
    )


def spread_by(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into the full number of shuffle partitions, before a step with a high per-row cost.

    AQE coalesces partitions by input size, which would leave such a step with too few tasks.
    """
    return frame.repartition(get_shuffle_partitions(frame.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, actions: list[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently and return their results. Waits for all, even if one fails.

    Each has its own scheduler pool, so under fair scheduling a small job doesn't queue behind a large one.
    """

    def run_in_pool(pool_id: int, action: Callable[[], object]) -> object:
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", f"feedtide-{pool_id}"
        )
        return action()

    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(run_in_pool), *args)
            for args in enumerate(actions)
        ]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")
