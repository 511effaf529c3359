"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from functools import cache, partial
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


@cache
def _get_java_class(context: SparkContext, name: str):
    return getattr(context._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    context = spark.sparkContext
    hadoop_path = _get_java_class(context, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern. A literal path matches itself if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Concatenate in the JVM, because fetching thousands of paths one by one over Py4J takes seconds.
    java_class = partial(_get_java_class, spark.sparkContext)
    paths = java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return sorted(
        java_class("scala.Predef").genericWrapArray(paths).mkString("\n").split("\n")
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a mounted file system rather than HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_visible_files(
    spark: SparkSession, folder: str, skipped: tuple[str, ...] = ()
) -> Iterator[tuple[str, datetime, int]]:
    """Recursively yield the path, modification time and size of each file, including empty files.

    Hidden files and directories are excluded, as are those whose names start with a ``skipped`` prefix.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/[^._]*")
    for status in fs.globStatus(hadoop_path) or ():
        path = status.getPath().toString()
        if path.rpartition("/")[2].startswith(skipped):
            continue
        if status.isDirectory():
            yield from list_visible_files(spark, path, skipped)
        else:
            modified_at = datetime.fromtimestamp(
                status.getModificationTime() / 1000, UTC
            )
            yield path, modified_at, status.getLen()


def list_partition_numbers(spark: SparkSession, parent: str, name: str) -> list[int]:
    """Return the integer values of the ``name=N`` partition directories, in ascending order."""
    return sorted(
        int(path.rpartition("=")[2]) for path in matching(spark, f"{parent}/{name}=*")
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory unless the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new, uniquely named directory in ``parent``, deleted on ``discard`` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a fully written file or directory. The target must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as output_stream:
        output_stream.write(text.encode())
    rename(spark, temp_path, path)


def get_or_create_number(
    spark: SparkSession, path: str, decide: Callable[[], int]
) -> int:
    """Return the integer stored at ``path``. If it is missing, compute it with ``decide`` and store it."""
    if exists(spark, path):
        return int(read_text(spark, path))
    number = decide()
    write_text(spark, path, str(number))
    return number
