"""Batch job output tables, stored as plain Parquet directories that any tool can read.

Spark's overwrite mode deletes the old files before writing, so a failed job loses the table and a
job cannot read the table it overwrites. This module writes to a staging directory and moves the
data into place once it is complete. Replaced data is archived under ``_replaced`` and never deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from posixpath import basename, dirname
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.sources import files
from shoptide.sources.tables import (
    list_partition_names,
    create_empty_df,
    rebalance_for_write,
)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``<folder>/<name>``. Reading a missing table requires a ``schema``."""

    spark: SparkSession
    folder: str
    name: str
    schema: StructType | str | None = None
    partition_by: str | None = None

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if self.schema is not None and not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.load(self.path, "parquet", self.schema)

    def in_partitions_of(self, df: DataFrame) -> Column:
        """Return a partition pruning predicate that matches the partitions present in ``df``."""
        return (
            F.col(self.partition_by)
            .cast("string")
            .isin(list_partition_names(df, self.partition_by))
        )

    def append(self, df: DataFrame) -> None:
        rebalance_for_write(df, self.partition_by).write.parquet(
            self.path, "append", self.partition_by
        )

    def replace(self, df: DataFrame) -> None:
        with self.draft(df) as staging_table:
            self.publish(staging_table)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        with self.draft(df) as staging_table:
            self.publish_partitions(staging_table)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[Self]:
        """Stage ``df`` for validation and publishing. Unpublished data is deleted on exit."""
        staging_dir = files.TemporaryFolder(self.spark, self.folder, "_incoming")
        try:
            staging_table = replace(self, folder=staging_dir.path, schema=df.schema)
            staging_table.append(df)
            yield staging_table
        finally:
            staging_dir.discard()

    def publish(self, staging_table: Self) -> None:
        self._move_in(staging_table, [self.name])

    def publish_partitions(self, staging_table: Self) -> None:
        partition_paths = files.matching(
            self.spark, f"{staging_table.path}/{self.partition_by}=*"
        )
        self._move_in(
            staging_table, [f"{self.name}/{basename(path)}" for path in partition_paths]
        )

    def _move_in(self, staging_table: Self, relative_paths: list[str]) -> None:
        archive_dir = f"{self.folder}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        for relative_path in relative_paths:
            if files.exists(self.spark, f"{self.folder}/{relative_path}"):
                self._move(relative_path, self.folder, archive_dir)
            self._move(relative_path, staging_table.folder, self.folder)

    def _move(self, relative_path: str, source_dir: str, target_dir: str) -> None:
        files.make_folder(self.spark, dirname(f"{target_dir}/{relative_path}"))
        files.rename(
            self.spark, f"{source_dir}/{relative_path}", f"{target_dir}/{relative_path}"
        )
