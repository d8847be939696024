"""SimHash document fingerprints, and the search for those within a Hamming radius.

Each word of a text casts its length in votes for or against every bit of a 64-bit
fingerprint, as the bits of the word's hash say. To find all fingerprints within a
radius, the bits are cut into blocks; every choice of blocks that may agree moves to
the front and keys one table, and only rows with equal keys are compared. All of it
is built-in expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import read_table
from yardline.session import cut_lineage

WORD_GAP = r"[\x20\x09-\x0D]+"
BUCKET_ROWS = 1000
# Up to this many bucket heads (three numbers each) are broadcast; more are joined by a shuffle.
BROADCAST_HEADS = 1_000_000
BITS = 64
# Two vote counters share one 64-bit sum, one in each half.
COUNTERS = (1 << 32) + 1


def word_votes(word: Column, weight: Column) -> list[Column]:
    """Sums over words that hold the votes for bits i and i + 32, and last the sum of all weights."""
    digest = F.xxhash64(word)
    both = [F.sum(F.shiftrightunsigned(digest, i).bitwiseAND(F.lit(COUNTERS)) * weight).alias(f"votes{i}")
            for i in range(BITS // 2)]
    return [*both, F.sum(weight).alias("all_votes")]


def majority_bits() -> Column:
    """The fingerprint from the sums of ``word_votes``: a bit is set if over half the votes are for it."""
    bits = F.lit(0).cast("long")
    for i in range(BITS // 2):
        low, high = F.col(f"votes{i}").bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(f"votes{i}", 32)
        for votes, place in ((low, i), (high, i + BITS // 2)):
            mask = 1 << place
            bits = bits.bitwiseOR(F.when(2 * votes > F.col("all_votes"), F.lit(mask - (1 << 64) if place == 63 else mask)
                                         .cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def fingerprint_texts(texts: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Fingerprint each of the text ``columns``, one row per distinct ``keys``.

    Returns the keys and, per column, its fingerprint as a long. Case does not count; null
    texts and texts without words have fingerprint 0.
    """
    words = (texts.select(*keys, F.posexplode(F.array(*columns)).alias("which", "whole"))
             .select(*keys, "which", F.explode(F.split(F.lower(F.coalesce("whole", F.lit(""))), WORD_GAP)).alias("word")))
    weight = F.char_length("word").cast("long")
    prints = words.groupBy(*keys, "which").agg(*word_votes(F.col("word"), weight)).select(
        *keys, "which", majority_bits().alias("print"))
    return prints.groupBy(*keys).agg(*[F.max(F.when(F.col("which") == i, F.col("print"))).alias(c)
                                       for i, c in enumerate(columns)])


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_fronts(radius: int, blocks: int) -> list[int]:
    """The bits of each table's leading blocks, as signed numbers."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - radius)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def block_tables(prints: DataFrame, column: str, radius: int, blocks: int) -> DataFrame:
    """Every fingerprint once per table, with the bits of that table's leading blocks as its key."""
    keyed = F.transform(F.array(*[F.lit(m).cast("long") for m in block_fronts(radius, blocks)]),
                        lambda m: F.struct(m.alias("front"), F.col(column).bitwiseAND(m).alias("key")))
    return prints.select("*", F.inline(keyed))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All pairs of a row of ``queries`` (query) and one of ``prints`` (print) that differ in at most ``radius`` bits."""
    blocks = blocks or radius + 3
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("print"))) <= radius
    return (block_tables(queries.select("query").distinct(), "query", radius, blocks)
            .join(block_tables(prints.select("print").distinct(), "print", radius, blocks), ["front", "key"])
            .where(near).select("query", "print").distinct())


def count_near(prints: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """Number of other rows of ``prints`` (print) within ``radius`` bits of each distinct fingerprint: copied, near_copies.

    Equal fingerprints are compared once, whatever their number. A pair counts in the first
    table that brings it together.
    """
    blocks = blocks or radius + 3
    counts = prints.groupBy("print").agg(F.count("*").alias("rows"))
    left = block_tables(counts.select("print"), "print", radius, blocks)
    right = block_tables(counts.select(F.col("print").alias("other"), F.col("rows").alias("copies")), "other", radius, blocks)
    differing = left["print"].bitwiseXOR(right["other"])
    first = F.coalesce(*[F.when(differing.bitwiseAND(F.lit(m).cast("long")) == 0, F.lit(m).cast("long"))
                         for m in block_fronts(radius, blocks)])
    near = (F.bit_count(differing) <= radius) & (left["print"] != right["other"]) & (left["front"] == first)
    found = left.join(right, (left["front"] == right["front"]) & (left["key"] == right["key"]) & near) \
        .groupBy("print").agg(F.sum("copies").alias("copies"))
    return counts.join(found, "print", "left").select(
        F.col("print").alias("copied"), (F.col("rows") - 1 + F.coalesce("copies", F.lit(0))).alias("near_copies"))


def with_following(docs: DataFrame) -> DataFrame:
    """Add the text of the next document in descending doc_id, the first one after the last.

    Returns bucket, place, guest, doc_id, text and following. Documents are dealt to
    buckets by id, so that one shuffle brings neighbours together; the first document of
    each bucket is also a guest at the end of the bucket before it.
    """
    ids = docs.agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    span = max(1, ((ids["high"] or 0) - (ids["low"] or 0) + 1) * BUCKET_ROWS // max(1, ids["n"]))
    bucketed = docs.withColumn("bucket", F.coalesce(F.expr(f"(doc_id - {ids['low'] or 0}L) div {span}L"), F.lit(-1)))
    # One row per bucket, a thousandth of the documents.
    heads = bucketed.groupBy("bucket").agg(F.max("doc_id").alias("head"))
    down = Window.orderBy(F.col("bucket").desc())
    heads = heads.select(F.col("bucket").alias("own"), "head", F.coalesce(
        F.lag("bucket").over(down), F.min("bucket").over(Window.partitionBy())).alias("host"))
    # Rounding the span down at most doubles the number of buckets.
    if 2 * ids["n"] // BUCKET_ROWS < BROADCAST_HEADS:
        heads = F.broadcast(heads)
    is_head = (F.col("bucket") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head"))
    seats = F.array(F.struct("bucket", F.lit(False).alias("guest")))
    invited = F.array(F.struct(F.col("host").alias("bucket"), F.lit(True).alias("guest")))
    seated = (bucketed.join(heads, is_head, "left")
              .select("doc_id", "text", F.inline(F.when(F.col("host").isNull(), seats).otherwise(F.concat(seats, invited)))))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text"))
    return seated.select("bucket", F.row_number().over(order).alias("place"), "guest", "doc_id", "text",
                         F.lead("text").over(order).alias("following"))


def compare_edited(docs: DataFrame, radius: int) -> DataFrame:
    """Fingerprint every text, and again with its second half taken from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (16 hex digits),
    near_edited and near_next (share of equal bits, to the edited text and to the next
    document), has_near_copy (another document within ``radius`` bits) and near_copies (how
    many there are), per row of ``docs``. Null texts are empty, repeated rows each get a row in an order fixed by their
    text, a null doc_id comes last, other columns are ignored, no rows give no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = with_following(texts).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("following", F.lit(1), half)))
    keys = ["bucket", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    measured = edited.select("bucket", "place", "guest", "doc_id", "text", F.coalesce("edited", "text").alias("edited"),
                             F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    prints = fingerprint_texts(measured, keys, ["text", "edited"])
    in_order = Window.partitionBy("bucket").orderBy("place")
    compared = cut_lineage(prints.withColumn("next", F.lead("text").over(in_order)).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", F.col("text").alias("print"), "edited", likeness("text", "edited").alias("near_edited"),
        likeness("text", "next").alias("near_next")))
    near = count_near(compared.select("print"), radius)
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return compared.join(near, F.col("print") == F.col("copied")).select(
        "doc_id", "n_chars", "edited_sha256", digits("print").alias("fingerprint"),
        digits("edited").alias("edited_fingerprint"), "near_edited", "near_next",
        (F.col("near_copies") > 0).alias("has_near_copy"), "near_copies")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their half-replaced texts, and the number of near copies within three bits."""
    return compare_edited(read_table(spark, data_dir, "documents"), radius=3)
