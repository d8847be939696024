"""Partitioned tables whose partitions are replaced without ever touching the files in use.

Each commit writes the partitions it replaces into a folder of its own and then publishes a
list that names, for every partition, the folder that holds it. Readers follow the newest
finished list. A job that dies at any point leaves the last list, and all files it names, as
they were; what it wrote is never read. One job writes to a table at a time.

Folders that the newest list no longer names can be removed once no reader uses them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yardline.sources.tables import path_exists

Partition = tuple
_NULL = "__HIVE_DEFAULT_PARTITION__"


def partitions_of(rows: DataFrame, partition_cols: Sequence[str]) -> list[Partition]:
    """The distinct partitions of ``rows``; with season and week, as many as the calendar has."""
    return [tuple(r) for r in rows.select(*partition_cols).distinct().collect()]


def in_partitions(rows: DataFrame, partition_cols: Sequence[str]) -> Column:
    """Whether a stored row lies in a partition that ``rows`` touch, in literals that prune the scan."""
    same = lambda partition: reduce(Column.__and__, (
        F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_cols, partition, strict=True)))
    return reduce(Column.__or__, map(same, partitions_of(rows, partition_cols)), F.lit(False))


class VersionedTable:
    """A table under ``path``, partitioned by calendar columns."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_cols: Sequence[str]):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.partition_cols = list(partition_cols)

    def _folder(self, partition: Partition) -> str:
        return "/".join(f"{c}={_NULL if v is None else v}" for c, v in zip(self.partition_cols, partition, strict=True))

    def _commits(self) -> list[int]:
        """Numbers of all lists begun, finished or not, newest first."""
        folder = f"{self.path}/_commits"
        if not path_exists(self.spark, folder):
            return []
        where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
        return sorted((int(f.getPath().getName()) for f in files), reverse=True)

    def current(self) -> dict[str, str]:
        """The folder that holds each partition, by the partition's own folder name."""
        for number in self._commits():
            folder = f"{self.path}/_commits/{number}"
            if path_exists(self.spark, f"{folder}/_SUCCESS"):
                return json.loads(self.spark.read.text(folder).first()[0])
        return {}

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """The current rows, or those of the given partitions alone; other folders are not opened."""
        current = self.current()
        wanted = current if partitions is None else [f for f in map(self._folder, partitions) if f in current]
        folders = [f"{self.path}/{current[f]}/{f}" for f in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return (self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
                .select(*self.schema.fieldNames()))

    def replace(self, rows: DataFrame, partitions: Iterable[Partition]) -> None:
        """Make ``rows`` the whole content of ``partitions``; one without rows becomes empty."""
        version = f"version={uuid.uuid4().hex}"
        (rows.select(*self.schema.fieldNames()).hint("rebalance", *self.partition_cols)
         .write.partitionBy(*self.partition_cols).parquet(f"{self.path}/{version}"))
        current = self.current()
        for folder in map(self._folder, partitions):
            if path_exists(self.spark, f"{self.path}/{version}/{folder}"):
                current[folder] = version
            else:
                current.pop(folder, None)
        number = next(iter(self._commits()), 0) + 1
        self.spark.createDataFrame([(json.dumps(current),)], "list string").coalesce(1).write.text(
            f"{self.path}/_commits/{number}")
