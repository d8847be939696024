"""What the corpus operators share: table reads, text expressions and ordered partitions."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from yardline.session import scratch_folder

# White space as ASCII defines it: words are runs of anything else.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan the Parquet dataset ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder, computing it once, and read it back."""
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def utf8_bytes(text: str | Column) -> Column:
    """Length of a text in UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def lowest_draws(rows: DataFrame, groups: list[str], keys: list[str], most: int) -> DataFrame:
    """Up to ``most`` rows of each group, those whose ``keys`` hash lowest.

    ``groups`` are labels with few values, such as languages; there is a class or weight for
    each in the model that is trained, so their counts are sent to every task.
    Each group's count sets a bar that a few more rows than wanted pass, so that what is
    ranked stays small however many rows, or tasks, there are.
    """
    drawn = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53))
    sizes = rows.groupBy(*[F.col(g).alias(f"of_{g}") for g in groups]).agg(F.count("*").alias("rows_of_group"))
    enough = most + 8 * most ** 0.5 + 50
    same = reduce(Column.__and__, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups))
    few = drawn.join(F.broadcast(sizes), same).where(F.col("draw") * F.col("rows_of_group") <= enough)
    place = F.row_number().over(Window.partitionBy(*groups).orderBy("draw", *keys))
    return few.withColumn("place", place).where(F.col("place") <= most).select(*rows.columns)


def count_words(texts: pd.Series) -> np.ndarray:
    """Words of each text, split at ASCII white space; null has none."""
    return np.fromiter((0 if t is None else len(t.encode("utf-8", "surrogatepass").split()) for t in texts),
                       dtype=np.int64, count=len(texts))


def sorted_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup a stream of batches sorted by ``keys`` into one frame per key."""
    held: list[pd.DataFrame] = []
    last = None
    for batch in batches:
        if batch.empty:
            continue
        codes = batch[keys]
        starts = np.flatnonzero((codes != codes.shift()).any(axis=1).to_numpy())
        starts = np.append(starts, len(batch))
        for begin, end in zip(starts[:-1], starts[1:], strict=True):
            key = tuple(codes.iloc[begin])
            if last is not None and key != last:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
                held = []
            held.append(batch.iloc[begin:end])
            last = key
    if held:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def has_word(text: str) -> bool:
    """Whether a text holds any word."""
    return re.search(WORD_PATTERN, text) is not None


def digest_runs(rows: DataFrame, keys: list[str], text: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each key's texts joined by ``separator``, as column sha256.

    The rows of one key must lie together in one partition, in the order to be hashed. They
    are read as a stream, so a key may hold more text than memory.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            found = []
            for *key, value in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if key != last:
                    if state is not None:
                        found.append([*last, state.hexdigest()])
                    last, state = key, hashlib.sha256()
                else:
                    state.update(separator.encode())
                state.update(value.encode())
            yield arrow_batch(found, schema)
        if state is not None:
            yield arrow_batch([[*last, state.hexdigest()]], schema)

    picked = rows.select(*keys, text)
    spark_schema = StructType([*picked.schema.fields[:-1], StructField("sha256", StringType())])
    schema = to_arrow_schema(spark_schema)
    return picked.mapInArrow(digest, spark_schema)


def arrow_batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
