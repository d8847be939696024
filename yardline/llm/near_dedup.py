"""Near-duplicate groups by SimHash fingerprints that share pigeonhole blocks.

A fingerprint's bits are the majority votes of its shingles' hashes. Two fingerprints
that differ in at most r bits, cut into b blocks, agree on at least b - r of them; so
keying every fingerprint by each choice of b - r blocks brings each such pair together
under some key, and only fingerprints under one key are compared. Keys that still hold
too many are divided again over their remaining bits by the same rule, so that no
group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import read_table
from yardline.operators.components import connected_components
from yardline.session import cut_lineage

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42
BLOCKS = 6
BUCKET_ROWS = 50_000
_LANES = np.uint64(0x0101010101010101)


def simhash(text: str | None, shingle: int) -> int:
    """64-bit majority vote over the XXH64 hashes of a text's word shingles, as a signed number."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)],
                      dtype=np.uint64)
    # Eight bits at a time, summed side by side in the bytes of one number; 255 rows fit.
    blocks = np.arange(0, len(hashes), 255)
    votes = np.zeros((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, blocks)
        votes[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    majority = np.packbits((2 * votes > len(hashes)).astype(np.uint8), axis=1, bitorder="little")
    return int(majority.reshape(-1).view(np.int64)[0])


def block_masks(free_bits: int, blocks: int, radius: int) -> list[int]:
    """Bit masks of every choice of ``blocks - radius`` blocks out of the bits set in ``free_bits``."""
    free = [i for i in range(64) if free_bits >> i & 1]
    parts = [sum(1 << i for i in part.tolist()) for part in np.array_split(free, blocks)]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def local_roots(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the lowest one reachable in steps of at most ``radius`` bits."""
    roots = np.arange(len(prints))
    left = np.argsort(prints, kind="stable")
    bits = prints.view(np.uint64)  # bits of signed numbers would be counted without their sign
    while len(left):
        root, edge, left = left[0], [left[0]], left[1:]
        while edge and len(left):
            near = np.bitwise_count(bits[left] ^ bits[edge.pop()]) <= radius
            if near.any():
                reached = left[near]
                roots[reached] = root
                edge += reached.tolist()
                left = left[~near]
    return prints[roots]


def _link_buckets(batches: Iterator[pd.DataFrame], radius: int, most: int) -> Iterator[pd.DataFrame]:
    """Link the fingerprints of each key in a stream sorted by key; pass on keys with over ``most``."""
    held, key, over = [], None, False

    def links() -> pd.DataFrame:
        prints = np.concatenate(held)
        roots = local_roots(prints, radius)
        moved = roots != prints
        return pd.DataFrame({"a": prints[moved], "b": roots[moved], "fixed": 0})

    for batch in batches:
        out = []
        mask, bits, prints = (batch[c].to_numpy() for c in ("mask", "bits", "print"))
        starts = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])]) if len(batch) else []
        for begin, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if (mask[begin], bits[begin]) != key:
                if held and sum(map(len, held)) > 1:
                    out.append(links())
                held, key, over = [], (mask[begin], bits[begin]), False
            held.append(prints[begin:end])
            if over or sum(map(len, held)) > most:
                over = True
                rest = np.concatenate(held)
                out.append(pd.DataFrame({"a": rest, "b": rest, "fixed": key[0]}))
                held = []
        yield pd.concat(out, ignore_index=True) if out else pd.DataFrame({"a": [], "b": [], "fixed": []}, dtype="int64")
    if held and sum(map(len, held)) > 1:
        yield links()


def near_links(prints: DataFrame, radius: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links a, b that connect all distinct fingerprints of ``prints`` (print) within ``radius`` bits.

    Every pair that close is connected, if not always directly. ``bucket_rows`` bounds what
    one task compares at once, not what is compared.
    """
    pending = prints.select("print", F.lit(0).cast("long").alias("fixed"))
    fixed, links = [0], None
    while fixed:
        # Each round fixes more bits: the keys of a divided group are choices of its free bits.
        keys = F.lit(None)
        for done in fixed:
            masks = [_signed(m | done % (1 << 64)) for m in block_masks(~done % (1 << 64), BLOCKS, radius)]
            keys = F.when(F.col("fixed") == done, F.array(*[F.lit(m).cast("long") for m in masks])).otherwise(keys)
        keyed = (pending.select("print", F.explode(keys).alias("mask"))
                 .withColumn("bits", F.col("print").bitwiseAND(F.col("mask"))))
        if links is not None:
            keyed = keyed.distinct()
        found = cut_lineage(
            keyed.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInPandas(lambda b: _link_buckets(b, radius, bucket_rows), "a long, b long, fixed long"))
        pending = found.where("fixed <> 0").select(F.col("a").alias("print"), "fixed")
        fixed = [r["fixed"] for r in pending.select("fixed").distinct().collect()]  # choices of blocks, not of rows
        new = found.where("fixed = 0").select("a", "b")
        links = new if links is None else links.union(new)
    return links


def with_fingerprints(docs: DataFrame, shingle: int, *more: Column) -> DataFrame:
    """doc_id, fingerprint (print) and the columns ``more`` of every row of ``docs``."""
    fingerprint = F.pandas_udf(lambda texts: pd.Series([simhash(t, shingle) for t in texts], dtype="int64"), "long")
    return cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text").alias("print"), *more))


def with_roots(firsts: DataFrame, radius: int) -> DataFrame:
    """Name the group of each distinct fingerprint (print, first) by one of its fingerprints (root)."""
    roots = connected_components(near_links(firsts.select("print"), radius))
    return (firsts.join(roots, F.col("print") == F.col("node"), "left")
            .select("print", "first", F.coalesce("root", "print").alias("root")))


def near_duplicates(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id (the smallest doc_id of the
    group) per row of ``docs``. Texts without words, null ones too, have fingerprint zero;
    shorter texts than one shingle count as one. Repeated rows each get a row, a null doc_id
    never names a group unless it is alone, other columns are ignored, no rows give no rows.
    """
    marked = with_fingerprints(docs, shingle)
    placed = with_roots(marked.groupBy("print").agg(F.min("doc_id").alias("first")), radius)
    groups = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(groups, "root").select("print", "component_id")
    return marked.join(named, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, columns unchanged.

    A null doc_id comes last; among texts under one doc_id a hash decides, so that every
    group keeps exactly one row.
    """
    marked = with_fingerprints(docs, shingle, F.xxhash64("text").alias("text_hash"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    groups = with_roots(marked.groupBy("print").agg(F.min(rank).alias("first")), radius).groupBy("root")
    chosen = groups.agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("kept"), F.col("first.text_hash").alias("kept_hash"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    one = Window.partitionBy("id", "hash").orderBy("hash")
    return (rows.join(chosen, F.col("id").eqNullSafe(F.col("kept")) & (F.col("hash") == F.col("kept_hash")), "leftsemi")
            .withColumn("nth", F.row_number().over(one)).where("nth = 1").select("row.*"))


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of four words, four differing bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, radius=4)
