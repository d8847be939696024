"""Merge a micro-batch into a partitioned Parquet table.

Only the partitions a batch touches are read and written again, each time into
new files that take the old ones' place when they are complete. A batch can
therefore fail at any point and be replayed, with the same table as result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from yardline.operators.selection import desc, pick_first, semi_join_null_safe
from yardline.streaming.store import VersionedTable, partitions_of


def newest_rows(df: DataFrame, keys: Sequence[str], versions: Sequence[str]) -> DataFrame:
    """Rows of the newest version per key; versions compare in order, larger is newer.

    All rows of the winning version stay (a refetched week keeps all its
    entries). Winners are found on small columns, then semi-joined back.
    """
    def numeric(name: str):
        c = F.col(name)
        return F.unix_micros(c) if isinstance(df.schema[name].dataType, TimestampType) else c

    vs = df.select(*keys, *versions).distinct()
    ranked = vs.select(*keys, *versions, *[numeric(v).alias(f"_v{i}") for i, v in enumerate(versions)])
    winners = pick_first(ranked, list(keys), [desc(f"_v{i}") for i in range(len(versions))])
    return semi_join_null_safe(df, winners, [*keys, *versions])


def merge_into(batch: DataFrame, path: str, schema: StructType, partition_cols: Sequence[str],
               keys: Sequence[str], versions: Sequence[str] | None = None) -> None:
    """Upsert ``batch`` into the table at ``path``.

    With ``versions``, per key the rows of the newest version remain, stored
    or new. Without, the batch's rows replace the stored rows of their keys.
    """
    rows = batch.select(*schema.fieldNames())
    table = VersionedTable(batch.sparkSession, path, schema, partition_cols)
    touched = partitions_of(rows, partition_cols)
    if not touched:
        return
    # A replayed batch finds its own rows stored already; they give way like all it replaces.
    same = [*keys, *(versions or [])]
    merged = semi_join_null_safe(table.read(touched), rows.select(*same).distinct(), same, "left_anti").unionByName(rows)
    if versions:
        merged = newest_rows(merged, keys, versions)
    table.replace(merged, touched)


def merge_versioned(batch_rows: DataFrame, batch_versions: DataFrame, path: str, schema: StructType,
                    versions_schema: StructType, partition_cols: Sequence[str], keys: Sequence[str],
                    versions: Sequence[str]) -> None:
    """Upsert where a key's newest version decides its rows, even when that version has none.

    ``batch_versions`` lists every version the batch delivers per key (one
    row per response, empty ones included); the versions table under
    ``path/_versions`` keeps the newest per key. The data rows kept are those
    of each key's newest version, so a newer empty version clears the key.
    Between the two writes ``read_versioned`` leaves superseded rows out.
    """
    spark = batch_rows.sparkSession
    touched = partitions_of(batch_versions, partition_cols)
    if not touched:
        return
    versions_path = f"{path.rstrip('/')}/_versions"
    merge_into(batch_versions, versions_path, versions_schema, partition_cols, keys, versions)
    current = VersionedTable(spark, versions_path, versions_schema, partition_cols).read(touched)
    table = VersionedTable(spark, path, schema, partition_cols)
    same = [*keys, *versions]
    stored = semi_join_null_safe(table.read(touched), batch_versions.select(*same).distinct(), same, "left_anti")
    rows = stored.unionByName(batch_rows.select(*schema.fieldNames()))
    table.replace(semi_join_null_safe(rows, current, same), touched)


def read_versioned(spark: SparkSession, path: str, schema: StructType, versions_schema: StructType,
                   partition_cols: Sequence[str], keys: Sequence[str], versions: Sequence[str]) -> DataFrame:
    """The rows of each key's newest version in a table kept by ``merge_versioned``."""
    current = VersionedTable(spark, f"{path.rstrip('/')}/_versions", versions_schema, partition_cols).read()
    rows = VersionedTable(spark, path, schema, partition_cols).read()
    return semi_join_null_safe(rows, current, [*keys, *versions])
