"""File system helpers that work with any Hadoop-compatible storage."""

import json
import tempfile
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker from a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_by_prefix(spark: SparkSession, folder: str, prefix: str) -> Sequence[Any]:
    """Return the Hadoop ``FileStatus`` of each folder entry whose name starts with ``prefix``.

    Getting the length of the result takes a single JVM call.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    return fs.listStatus(hadoop_path, glob_filter)


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries."""
    fs, hadoop_path = resolve_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, True).close()


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file to ``new_path``, which must not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.rename(hadoop_path, resolve_path(spark, new_path)[1]):
        raise OSError(f"could not move {path} to {new_path}")


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write small metadata, such as a model's mean or a stream's watermark, to a JSON file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by :func:`write_json`."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def is_local_session(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise ValueError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelstream-"))
    return sc.getCheckpointDir()


class WorkFolder:
    """A scratch folder under the shared folder, unique to this run.

    This is the only place where the library deletes files.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        make_folder(spark, self._path)

    @property
    def path(self) -> str:
        """The path of the work folder."""
        return self._path

    def remove(self, name: str) -> None:
        """Recursively delete an entry, given its path relative to the work folder."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name an entry of the work folder")
        fs, hadoop_path = resolve_path(self._spark, f"{self._path}/{name}")
        fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output: str | None, purpose: str) -> str:
    """Return ``output`` if provided, otherwise the path of a new work folder."""
    return output.rstrip("/") if output else WorkFolder(spark, purpose).path
