"""Write small named files from Spark tasks to a directory shared by all executors."""

import hashlib
import os
import uuid
from urllib.parse import quote, urlsplit

from pyarrow import fs
from pyspark.sql import SparkSession

from feedtide.folders import AtomicDirectory
from feedtide.session import is_local, get_shared_dir

_MAX_FILENAME_LENGTH = 200


class AtomicFileWriter:
    """Writes to a hidden temporary file and then renames it, so readers never see a partial file.

    Pass the URI from `resolve_shared_uri`: a path without a scheme is local to each machine.
    """

    def __init__(self, folder: str):
        if urlsplit(folder).scheme in ("", "file"):
            self._files = fs.LocalFileSystem()
            self._root = os.path.abspath(folder.removeprefix("file:"))
        else:
            self._files, self._root = fs.FileSystem.from_uri(
                folder.replace("s3a://", "s3://", 1)
            )
        self._files.create_dir(self._root)

    def exists(self, name: str) -> bool:
        """Return whether the file exists in the directory."""
        return self._files.get_file_info(f"{self._root}/{name}").is_file

    def read(self, name: str) -> str:
        """Return the contents of the file."""
        with self._files.open_input_stream(
            f"{self._root}/{name}", compression=None
        ) as stream:
            return stream.read().decode()

    def write(self, name: str, text: str) -> None:
        """Create or overwrite the file with ``text``."""
        temp_path = f"{self._root}/.draft-{uuid.uuid4().hex}"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(text.encode())
        self._files.move(temp_path, f"{self._root}/{name}")


def resolve_shared_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` to a URI that every executor can access.

    On a cluster, a ``file:`` URI is rejected because each executor would write to its own disk, unless it
    is under ``spark.checkpoint.dir``, which is known to be shared.
    """
    uri = AtomicDirectory(spark, folder).address()
    if uri.startswith("file:") and not is_local(spark):
        if not f"{uri}/".startswith(
            f"{AtomicDirectory(spark, get_shared_dir(spark)).address()}/"
        ):
            raise ValueError(
                f"{uri} is local to each machine. Name a folder that all executors share."
            )
    return uri


def safe_filename(text: str) -> str:
    """Encode arbitrary text as a filename, preventing path traversal and name collisions."""
    name = quote(text, safe="")
    if len(name) <= _MAX_FILENAME_LENGTH:
        return name
    return f"{name[:_MAX_FILENAME_LENGTH]}-{hashlib.sha256(text.encode()).hexdigest()[:32]}"
