"""Read the landed raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yardline.schemas import LANDED


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table, one Parquet dataset per table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the columns one landed table really has, with their declared types.

    Absent columns stay absent, so that callers can tell them from null ones.
    """
    path = table_path(data_dir, name)
    declared = {field.name: field for field in LANDED[name]}
    present = StructType([declared.get(field.name, field) for field in spark.read.parquet(path).schema])
    return spark.read.schema(present).parquet(path)


class Landed:
    """Lazy accessors for the six landed tables under one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.data_dir, name)

    @property
    def stat_lines(self) -> DataFrame:
        return self.table("stat_lines")

    @property
    def roster_seasons(self) -> DataFrame:
        return self.table("roster_seasons")

    @property
    def projection_pages(self) -> DataFrame:
        return self.table("projection_pages")

    @property
    def adp_responses(self) -> DataFrame:
        return self.table("adp_responses")

    @property
    def league_responses(self) -> DataFrame:
        return self.table("league_responses")

    @property
    def directory_pages(self) -> DataFrame:
        return self.table("directory_pages")
