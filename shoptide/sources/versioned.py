"""Versioned tables for streaming output, with one directory per micro-batch.

Every write is a plain Spark write to a new directory, ``<root>/version=<n>/write=<kind>-<id>/``, and
becomes visible only once Spark commits it with a ``_SUCCESS`` marker. Readers therefore never see a
partial batch, and batch retries are idempotent. Concurrent writers are not supported.
"""

import math
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field
from posixpath import basename, dirname
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.operators.ranking import latest_per_key
from shoptide.sources import files
from shoptide.sources.tables import create_empty_df, rebalance_for_write

# With a ten-second trigger interval, compaction runs every five minutes.
COMPACT_AFTER = 30

# Prefix of a compacted directory, which replaces all versions from a given one onward and adds no new data.
COMPACTED_PREFIX = "write=since"

# Compaction includes an older directory only if it is at most this many times the total size of newer ones.
_COMPACTION_RATIO = 2

_SUCCESS_MARKER_PATTERN = re.compile(
    rf"(.*/version=(\d+)/(?:write=append|{COMPACTED_PREFIX}(\d+))-\w+)/_SUCCESS"
)


class _Write(NamedTuple):
    since: int
    version: int
    is_append: bool
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A table of all committed batches under ``root``. Writes are idempotent per ``version``."""

    spark: SparkSession
    root: str
    schema: StructType | str | None = None
    partition_by: str | None = None
    file_format: str = "parquet"
    fold_after: int = COMPACT_AFTER
    _own_folders: set[str] = field(default_factory=set, init=False, compare=False)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append a batch to the table."""
        self._write(df, "write=append", version)

    def replace(
        self, df: DataFrame, version: int | None = None, since: int = 0
    ) -> None:
        """Supersede the versions from ``since`` up to and including ``version``.

        Directories superseded by an earlier call are deleted if this instance wrote them. This
        gives in-flight readers until the next replacement to finish.
        """
        superseded = set(map(basename, self.superseded_folders()))
        for write_dir in [
            path for path in self._own_folders if basename(path) in superseded
        ]:
            files.remove_own_folder(self.spark, write_dir)
            self._own_folders.remove(write_dir)
            if dirname(write_dir) in self._own_folders and not self._has_writes(
                dirname(write_dir)
            ):
                files.remove_own_folder(self.spark, dirname(write_dir))
                self._own_folders.remove(dirname(write_dir))
        self._write(df, f"{COMPACTED_PREFIX}{since}", version)

    def is_crowded(self) -> bool:
        return len(self._current()) > self.fold_after

    def fold(self, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Compact recent writes into one directory once active writes exceed ``fold_after``.

        If given, ``merge`` is applied to the compacted rows. A large older directory is skipped
        until newer writes total half its size, so the bytes rewritten scale with the volume of
        changes rather than the table size.
        """
        active_writes = self._current()
        if len(active_writes) <= self.fold_after:
            return
        sizes = [files.size(self.spark, write.folder) for write in active_writes]
        start = self.fold_after // 2
        while start and sizes[start - 1] <= _COMPACTION_RATIO * sum(sizes[start:]):
            start -= 1
        df = self._rows(active_writes[start:])
        merged_df = merge(df) if merge else df
        self.replace(
            merged_df.drop("version"),
            active_writes[-1].version,
            active_writes[start].since,
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, optionally limited to versions earlier than ``before``."""
        return self.read_with_version(before).drop("version")

    def read_with_version(self, before: int | None = None) -> DataFrame:
        """Read the same rows as ``read``, including the ``version`` of each row's directory."""
        return self._rows(self._current(before))

    def read_partitions(self, values: Collection[object]) -> DataFrame:
        """Read the current rows of the given partitions without listing files in other partitions."""
        partition_names = {f"{self.partition_by}={value}" for value in values}
        leaf_dirs = self._leaf_folders(self._current())
        return self._load(
            [path for path in leaf_dirs if basename(path) in partition_names]
        ).drop("version")

    def current_versions(self) -> list[int]:
        """Return the versions of the active writes, in ascending order."""
        return [write.version for write in self._current()]

    def next_version(self) -> int:
        """Return the version after the latest committed one."""
        return max(self.current_versions(), default=-1) + 1

    def has_version(self, version: int) -> bool:
        return files.exists(
            self.spark, f"{self.root}/version={version}/write=*/_SUCCESS"
        )

    def superseded_folders(self) -> list[str]:
        """Return the directories of committed writes that new readers no longer need."""
        writes = self._writes()
        return sorted(
            write.folder for write in set(writes) - set(_get_active_writes(writes))
        )

    def _writes(self) -> list[_Write]:
        markers = files.matching(self.spark, f"{self.root}/version=*/write=*/_SUCCESS")
        parsed_markers = (
            _SUCCESS_MARKER_PATTERN.fullmatch(marker).groups() for marker in markers
        )
        return [
            _Write(int(since or n), int(n), not since, path)
            for path, n, since in parsed_markers
        ]

    def _has_writes(self, version_dir: str) -> bool:
        return files.exists(self.spark, f"{version_dir}/*")

    def _current(self, before: int | None = None) -> list[_Write]:
        return _get_active_writes(
            [w for w in self._writes() if before is None or w.version < before]
        )

    def _leaf_folders(self, writes: list[_Write]) -> list[str]:
        """Return the directories containing the writes' data files, oldest write first."""
        if not self.partition_by:
            return [write.folder for write in writes]
        patterns = (f"{write.folder}/{self.partition_by}=*" for write in writes)
        return [
            path for pattern in patterns for path in files.matching(self.spark, pattern)
        ]

    def _rows(self, writes: list[_Write]) -> DataFrame:
        return self._load(self._leaf_folders(writes))

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            empty_df = create_empty_df(self.spark, self.schema)
            return empty_df.withColumn("version", F.lit(None).cast("bigint"))
        df = self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.root
        )
        versioned_df = df.withColumn("_version", F.col("version").cast("bigint"))
        return versioned_df.drop("version", "write").withColumnRenamed(
            "_version", "version"
        )

    def _write(self, df: DataFrame, prefix: str, version: int | None) -> None:
        version_dir = (
            f"{self.root}/version={self.next_version() if version is None else version}"
        )
        if not files.exists(self.spark, version_dir):
            self._own_folders.add(version_dir)
        elif files.exists(self.spark, f"{version_dir}/{prefix}-*/_SUCCESS"):
            return
        write_dir = f"{version_dir}/{prefix}-{uuid4().hex}"
        self._own_folders.add(write_dir)
        writer = rebalance_for_write(df, self.partition_by).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(write_dir, self.file_format, "append", self.partition_by)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(VersionedTable):
    """A versioned table in which each batch upserts rows by ``keys``."""

    keys: Sequence[str]

    def _rows(self, writes: list[_Write]) -> DataFrame:
        df = super()._rows(writes)
        return latest_per_key(df, self.keys, "version") if len(writes) > 1 else df


class PartitionedTable(VersionedTable):
    """A versioned table in which each batch overwrites only the partitions it contains."""

    def _leaf_folders(self, writes: list[_Write]) -> list[str]:
        return list(
            {basename(path): path for path in super()._leaf_folders(writes)}.values()
        )


def _get_active_writes(writes: list[_Write]) -> list[_Write]:
    active_writes, min_covered_version = [], math.inf
    for write in sorted(
        writes, key=lambda write: (-write.version, write.since, write.is_append)
    ):
        if write.since < min_covered_version:
            active_writes.append(write)
            min_covered_version = write.since
    return active_writes[::-1]
