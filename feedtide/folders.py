"""Directory operations on any Hadoop-compatible file system available to the Spark session."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrameWriter, SparkSession


class AtomicDirectory:
    """A directory whose entries are committed atomically.

    Like a streaming checkpoint, it requires atomic renames and a single writer. It never overwrites
    an entry, and only deletes entries created by this instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._created: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def address(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._files.isFile(self._hadoop_path(self.path))

    def entries(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the committed entries in this directory or in ``subdir``."""
        return _get_committed_names(self._listing(subdir))

    def subfolders(self) -> list[str]:
        """Return the `entries` that are directories."""
        return _get_committed_names(
            status for status in self._listing("") if status.isDirectory()
        )

    def write(self, name: str, writer: DataFrameWriter) -> None:
        """Stage and commit a new entry."""
        self.reveal(self.stage(writer), name)

    def stage(self, writer: DataFrameWriter) -> str:
        """Write to a staging directory that readers ignore, and return its name."""
        staging_name = f"_staging-{uuid.uuid4().hex}"
        writer.save(self / staging_name)
        return staging_name

    def reveal(self, staging_name: str, name: str) -> None:
        """Commit a staging directory by renaming it to ``name``."""
        if name in self:
            raise FileExistsError(f"Another writer has created {self / name}.")
        if not self._files.rename(
            self._hadoop_path(self / staging_name), self._hadoop_path(self / name)
        ):
            raise OSError(f"Could not rename {self / staging_name} to {name}.")
        self._created.add(name)

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._hadoop_path(self / name), False).close()
        self._created.add(name)

    def remove_own(self, names: Iterable[str]) -> None:
        """Delete the given entries or subpaths, skipping entries that this instance did not create."""
        for name in names:
            if name.partition("/")[0] in self._created:
                self._files.delete(self._hadoop_path(self / name), True)
                self._created.discard(name)

    def _listing(self, subdir: str) -> Iterable:
        return (
            self._files.listStatus(self._hadoop_path(self / subdir))
            if subdir in self
            else []
        )


def _get_committed_names(statuses: Iterable) -> list[str]:
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))
