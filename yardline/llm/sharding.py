"""Shards that follow a Hilbert curve through document metadata.

Language, source and length are each quantised to a few bits, the cells are
numbered along a Hilbert curve, and the documents sorted by that number are cut
into runs of near-equal bytes. Neighbours on the curve agree in every
dimension, so the minimum and maximum a file keeps of each column let a reader
skip most shards, whichever column it filters on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from yardline.llm.corpus import read_table, utf8_bytes
from yardline.session import cut_lineage

ROW_OVERHEAD = 16


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``axes`` (dimensions x points)."""
    x = axes.astype(np.int64).copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> bit) & 1)
    return index


def _leading_number(column: str, shared: int) -> Column:
    """Seven bytes of a string after the prefix all values share, as an ordered number."""
    tail = F.rpad(F.hex(F.substring(F.encode(F.col(column), "UTF-8"), shared + 1, 7)), 14, "0")
    return F.coalesce(F.conv(tail, 16, 10).cast("long"), F.lit(-1))


def _shared_prefix(low: str | None, high: str | None) -> int:
    """Bytes that the smallest and the largest value, and so all values, begin with."""
    a, b = (low or "").encode(), (high or "").encode()
    return next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))


def _string_levels(docs: DataFrame, columns: list[str], levels: int) -> list[tuple[Column, list[int]]]:
    """For each string column its ordered number and the cuts between quantisation levels.

    The cuts are quantiles of the distinct values, so they do not depend on how rows are dealt.
    """
    kinds = docs.select(*columns).distinct()
    ends = kinds.agg(*[f(c).alias(f"{n}{i}") for i, c in enumerate(columns)
                       for n, f in (("low", F.min), ("high", F.max))]).first()
    numbers = [_leading_number(c, _shared_prefix(ends[f"low{i}"], ends[f"high{i}"]))
               for i, c in enumerate(columns)]
    shares = [i / levels for i in range(1, levels)]
    cuts = kinds.agg(*[F.percentile_approx(n, shares, 10000).alias(f"cuts{i}")
                       for i, n in enumerate(numbers)]).first()
    return [(n, sorted(set(cuts[f"cuts{i}"] or []))) for i, n in enumerate(numbers)]


def _running_totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the rows of a sorted partition and sum the sizes before each."""
    rows, size = 0, 0
    for batch in batches:
        batch = batch.copy()
        sums = batch["size"].to_numpy().cumsum()
        batch["row_in_part"] = np.arange(rows, rows + len(batch))
        batch["size_before"] = size + sums - batch["size"].to_numpy()
        rows += len(batch)
        size += int(sums[-1]) if len(sums) else 0
        yield batch


def hilbert_shards(docs: DataFrame, shards: int, bits: int = 6) -> DataFrame:
    """Deal documents to ``shards`` runs of the Hilbert curve over language, source and length.

    Returns doc_id, curve, size (UTF-8 bytes of the text plus a fixed overhead),
    text_crc32, shard and slot (position in the shard, from 0), one row per row of
    ``docs``. Shard sizes differ by less than the largest document. A null text is
    empty, a null language or source sorts first; rows equal in everything lie next to
    each other; other columns are ignored; no rows give no rows.
    """
    levels = 1 << bits
    (lang, lang_cuts), (source, source_cuts) = _string_levels(docs, ["lang", "source"], levels)

    @F.pandas_udf(LongType())
    def curve(lang: pd.Series, source: pd.Series, size: pd.Series) -> pd.Series:
        length = np.minimum(2 * np.log2(size.to_numpy() + 1.0), levels - 1).astype(np.int64)
        axes = np.stack([np.searchsorted(lang_cuts, lang, side="right"),
                         np.searchsorted(source_cuts, source, side="right"), length])
        return pd.Series(hilbert_index(axes, bits))

    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (utf8_bytes("text") + ROW_OVERHEAD).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        lang.alias("lang"), source.alias("source"))
    order = ["curve", "text_crc32", "doc_id"]
    placed = sized.select("doc_id", "size", "text_crc32", curve("lang", "source", "size").alias("curve"))
    dealt = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*dealt.schema.fields, StructField("row_in_part", LongType()),
                         StructField("size_before", LongType())])
    # Written once: sampled range boundaries may differ if the sort ran again.
    runs = cut_lineage(dealt.mapInPandas(_running_totals, schema).withColumn("part", F.spark_partition_id()))

    # One row per partition of the sort, so small enough for the driver.
    parts = runs.groupBy("part").agg(F.count("*").alias("n"), F.sum("size").alias("size")).orderBy("part").collect()
    offsets, rows, total = [], 0, 0
    for p in parts:
        offsets.append((p["part"], rows, total))
        rows, total = rows + p["n"], total + p["size"]
    starts = docs.sparkSession.createDataFrame(offsets, "part int, rows_ahead long, size_ahead long")
    middle = "2 * (size_before + size_ahead) + size"
    cut = (runs.join(F.broadcast(starts), "part")
           .withColumn("row", F.col("row_in_part") + F.col("rows_ahead"))
           .withColumn("shard", F.expr(f"cast({shards}L * ({middle}) div {2 * max(total, 1)}L as int)")))
    firsts = cut.groupBy("shard").agg(F.min("row").alias("first_row"))  # one row per shard
    return cut.join(F.broadcast(firsts), "shard").select(
        "doc_id", "curve", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of near-equal bytes along the Hilbert curve."""
    placed = hilbert_shards(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
