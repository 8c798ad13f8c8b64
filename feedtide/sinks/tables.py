"""Tables with idempotent writes keyed by load ID.

A load ID is a micro-batch ID or the sequence number of a scheduled run.
"""

import re
from collections.abc import Callable, Collection, Iterable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from feedtide.folders import AtomicDirectory

_SMALL_PARTITION_COUNT = 4

# Merge table directory name: load ID, load type and, optionally, the lowest partition a snapshot retains.
_MERGE_LOAD_PATTERN = re.compile(r"(\d{12})-(changes|snapshot)(?:@(-?\d+))?")


class AppendTable:
    """An append-only table with one ``load=<n>`` partition per load; any Spark job can read it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: tuple[str, ...] = (),
        file_format: str = "parquet",
    ):
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._schema = schema
        self._partition_by = partition_by
        self._file_format = file_format

    def append(self, load_id: int, df: DataFrame) -> None:
        """Write ``df`` as a new load. If the load already exists, ``df`` is not evaluated."""
        if f"load={load_id}" not in self._folder:
            writer = df.write.format(self._file_format).partitionBy(*self._partition_by)
            self._folder.write(f"load={load_id}", writer)

    def expire(self, load_id: int) -> None:
        """Delete a load if this instance wrote it."""
        self._folder.remove_own([f"load={load_id}"])

    def loads(self) -> list[int]:
        """Return the IDs of the stored loads."""
        return [int(name.removeprefix("load=")) for name in self._folder.entries()]

    def last_load(self) -> int:
        """Return the highest load ID, or -1 for an empty table."""
        return max(self.loads(), default=-1)

    def read(self, load_id: int | None = None) -> DataFrame:
        """Read one load or all loads, with the load ID in the ``load`` column."""
        reader = self._spark.read.schema(f"{self._schema}, load BIGINT")
        subdir = "" if load_id is None else f"load={load_id}"
        if not (subdir in self._folder if subdir else self._folder.entries()):
            return reader.parquet()
        return (
            reader.format(self._file_format)
            .option("basePath", self._folder.path)
            .load(self._folder / subdir)
        )


class MergeTable:
    """A keyed, merge-on-read Parquet table that supports upserts.

    ``combine`` reduces rows to one per key, and its result must not depend on how they were split into
    loads. Most loads write only their changes, which are merged with the snapshot on read, so write cost
    scales with the load rather than the table. Every ``compact_every``-th load compacts the changes into
    the snapshot; give tables that receive the same loads different ``head_start`` offsets to stagger this.

    A table that keeps growing should set ``partition``: a low-cardinality integer expression over the key,
    such as a day. Compaction then rewrites only the changed partitions, and readers can prune partitions.
    Keys that ``combine`` drops may then remain until their partition expires.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        compact_every: int,
        partition: str | None = None,
        head_start: int = 0,
    ):
        self._spark = spark
        self._folder = AtomicDirectory(spark, path)
        self._schema = schema
        self._combine = combine
        self._compact_every = compact_every
        self._partition = partition
        self._head_start = head_start
        self._next_load = 0
        self._latest: list[str] = []
        self._snapshot: dict[str, str] = {}
        self._changes: list[str] = []
        self._replaced: list[str] = []
        for name in self._folder.entries():
            self._adopt(name)

    def needs(self, load_id: int) -> bool:
        """Return whether the load has yet to be applied. Load IDs must be consecutive, starting at 0."""
        if load_id > self._next_load:
            raise ValueError(
                f"{self._folder.path} expects load {self._next_load} next, not load {load_id}."
            )
        return load_id == self._next_load

    def merge(
        self, load_id: int, df: DataFrame, expire_below: int | None = None
    ) -> None:
        """Upsert ``df``, which may have duplicate keys. On compaction, expire partitions below ``expire_below``."""
        if not self.needs(load_id):
            return
        if (load_id + 1 + self._head_start) % self._compact_every:
            name = f"{load_id:012d}-changes"
            writer = self._combine(df).write
        else:
            name = f"{load_id:012d}-snapshot" + (
                "" if expire_below is None else f"@{expire_below}"
            )
            writer = self._compaction(df.unionByName(self._scan(self._changes)))
        self._folder.write(name, writer.format("parquet"))
        self._adopt(name)

    def skip(self, load_id: int) -> None:
        """Commit an empty load."""
        self.merge(load_id, self._scan([]).limit(0))

    def read(self) -> DataFrame:
        """Read the table, with one row per key."""
        return (
            self._combine(self.read_uncombined())
            if self._changes
            else self.read_uncombined()
        )

    def read_matching(self, keys: DataFrame) -> DataFrame:
        """Read and combine only the rows that match ``keys``, whose columns must all be key columns."""
        return self._combine(
            self.read_uncombined().join(keys, keys.columns, "left_semi")
        )

    def read_uncombined(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the snapshot and later changes without merging them, for callers that aggregate anyway.

        ``partitions`` prunes only the snapshot; uncompacted changes are read for all partitions.
        """
        paths = [
            path
            for subdir, path in self._snapshot.items()
            if partitions is None or _value(subdir) in partitions
        ]
        return self._scan([*paths, *self._changes])

    def superseded_paths(self) -> list[str]:
        """List unreferenced directories for cleanup, since a run deletes only those it wrote itself."""
        in_use, names = self._in_use(), self._folder.entries()
        partitioned_snapshots = [
            name
            for name in names
            if self._partition and name in in_use and "snapshot" in name
        ]
        names += [
            f"{name}/{subdir}"
            for name in partitioned_snapshots
            for subdir in self._folder.entries(name)
        ]
        return [self._folder / name for name in names if name not in in_use]

    def _compaction(self, changes_df: DataFrame) -> DataFrameWriter:
        if not self._partition:
            return self._combine(
                changes_df.unionByName(self._scan(self._snapshot.values()))
            ).write
        partition_expr = f"{self._partition} AS part"
        changed_partitions = {
            f"part={row.part}"
            for row in changes_df.selectExpr(partition_expr).distinct().collect()
        }
        existing_df = self._scan(
            path for name, path in self._snapshot.items() if name in changed_partitions
        )
        merged_df = self._combine(changes_df.unionByName(existing_df)).selectExpr(
            "*", partition_expr
        )
        if len(changed_partitions) > _SMALL_PARTITION_COUNT:
            # Rebalance so that each task doesn't write a small file to every partition.
            merged_df = merged_df.hint("rebalance", "part")
        return merged_df.write.partitionBy("part")

    def _adopt(self, name: str) -> None:
        """Update the table state with a committed load."""
        previously_in_use = self._in_use()
        load_id, load_type, min_partition = _MERGE_LOAD_PATTERN.fullmatch(name).groups()
        self._latest, self._next_load = [name], int(load_id) + 1
        if load_type == "changes":
            self._changes.append(name)
            return
        self._changes = []
        if self._partition:
            self._snapshot |= {
                subdir: f"{name}/{subdir}" for subdir in self._folder.entries(name)
            }
            if min_partition:
                self._snapshot = {
                    subdir: path
                    for subdir, path in self._snapshot.items()
                    if _value(subdir) >= int(min_partition)
                }
        else:
            self._snapshot = {"all": name}
        # Defer deleting superseded files until the next compaction, as readers may still be using them.
        self._folder.remove_own(self._replaced)
        self._replaced = sorted(previously_in_use - self._in_use())

    def _parts(self) -> list[str]:
        return [*self._snapshot.values(), *self._changes]

    def _in_use(self) -> set[str]:
        """Return the active data paths, their parent snapshots and the latest load, which determines the next ID."""
        return {
            path
            for subdir in [*self._parts(), *self._latest]
            for path in (subdir, subdir.partition("/")[0])
        }

    def _scan(self, subdirs: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder / subdir for subdir in subdirs)
        )


def superseded_paths(spark: SparkSession, root: str) -> list[str]:
    """List the superseded paths of every `MergeTable` at or below ``root``, a store or checkpoint directory."""
    directory = AtomicDirectory(spark, root)
    names = directory.subfolders()
    if not any(map(_MERGE_LOAD_PATTERN.fullmatch, names)):
        return [
            path
            for name in names
            if "=" not in name
            for path in superseded_paths(spark, directory / name)
        ]
    is_partitioned = any(
        subdir.startswith("part=")
        for name in names
        if "snapshot" in name
        for subdir in directory.entries(name)
    )
    return MergeTable(
        spark, root, "", lambda df: df, 1, "part" if is_partitioned else None
    ).superseded_paths()


def _value(partition_dir: str) -> int:
    return int(partition_dir.removeprefix("part="))
