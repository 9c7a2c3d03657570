"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not support."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

# For fact-grain tables. Others keep the session's codec because Spark chooses broadcast joins by on-disk size.
DENSE_PARQUET = {"compression": "zstd"}

_created_folders: set[str] = set()


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in `folder`, excluding hidden ones that Spark skips, or [] if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create `folder` if needed and return its fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    return file_system.resolvePath(hadoop_path).toUri().toASCIIString()


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_staging_path(folder: str) -> str:
    """Return a unique staging path in `folder` that readers skip until it is published."""
    return f"{folder}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, path: str) -> bool:
    """Atomically rename `staging_path` to `path`. Return False if `path` already exists or the rename fails."""
    file_system, target = _resolve_path(spark, path)
    return not file_system.exists(target) and file_system.rename(
        _resolve_path(spark, staging_path)[1], target
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_folder(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> None:
    """Call `write_fn` to create `folder`, which must not exist yet, and track it as created by this run."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    write_fn(folder)
    _created_folders.add(folder)


def remove_created_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete any of `folders` that `write_folder` created in this run, leaving the others untouched."""
    for folder in _created_folders.intersection(folders):
        file_system, hadoop_path = _resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)
        _created_folders.discard(folder)


class TempFolder:
    """A uniquely named temporary folder for intermediate data, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
