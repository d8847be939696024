"""Mix sources to target token counts by entropy balancing.

Of all document rates up to a largest number of copies whose tokens sum to each
source's target, entropy balancing takes those closest to one in relative entropy.
They have the form exp(tilt * size), so a source that gives up tokens gives up long
documents first, and one that repeats them repeats long ones first. The tilts, one per
source, solve a convex dual problem by Newton iterations, each a sum over all documents.
The rates are then rounded to whole copies so that the rounding errors cancel out within
every source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import count_words, read_table
from yardline.session import cut_lineage

NEWTON_STEPS = 64
# Relative distance from a source's target at which its tilt is settled.
TOLERANCE = 1e-6
BLOCK_ROWS = 1000


def capped_targets(sources: DataFrame, weights: list[float], total_share: float, max_repeats: float) -> DataFrame:
    """Share ``total_share`` times all tokens among sources by weight, none above ``max_repeats`` its size.

    ``sources`` has source and source_size. Weights repeat in the sources' order (code
    points, null last). What a source cannot take is shared again by weight among the
    others. Adds target. The table has one row per source, so one task sorts it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    # The sources that fill up first have the least room per weight. With the first j of
    # them full, one unit of weight gets `unit`; the first j for which the next source stays
    # within its limit gives the answer.
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("most").over(ahead), F.lit(0.0))
    solved = weighed.withColumn("unit", left / F.sum("weight").over(onwards))
    fits = F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.col("unit"))
    unit = F.max(fits).over(everything)
    return (solved.withColumn("unit", unit)
            .withColumn("target", F.least("most", F.coalesce(F.col("unit") * F.col("weight"), "most")))
            .select("source", "source_size", "target"))


def document_rate(most: float) -> Column:
    """Copies that a document's ``size`` and its source's ``tilt`` ask for; none without a tilt."""
    tilted = F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size")))
    return F.when(F.col("tilt").isNotNull(), tilted).otherwise(0.0)


def entropy_tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Add tilt, for which the rates of a source's documents sum to its target.

    ``sizes``: source, size and n, the number of its documents of that size, which stand for
    the documents in every sum; ``targets``: source, source_size and target. A Newton step
    that leaves the interval known to hold the tilt is replaced by its middle. A source
    without tokens or target gets a null tilt.
    """
    sizes = sizes.where("size > 0").withColumnRenamed("source", "name")
    same_source = F.col("source").eqNullSafe(F.col("name"))
    size, n = F.col("size").cast("double"), F.col("n")
    spread = sizes.groupBy("name").agg((F.sum(size * size * n) / F.sum(size * n)).alias("typical"))
    # No document is shorter than one word, so the tilt lies between 0 and this.
    edge = F.log(F.col("target") / F.col("source_size"))
    full = F.col("target") >= F.col("source_size") * most * (1 - 1e-9)
    state = cut_lineage(targets.where("source_size > 0 and target > 0").join(spread, same_source).select(
        "source", "source_size", "target", F.when(full, F.log(F.lit(float(most)))).otherwise(edge / F.col("typical")).alias("tilt"),
        F.least(edge, F.lit(0.0)).alias("low"), F.greatest(edge, F.lit(0.0)).alias("high"), F.lit(None).cast("double").alias("gap")))
    rate = document_rate(most)
    for _ in range(NEWTON_STEPS):
        sums = sizes.join(state.select("source", "tilt"), same_source).groupBy("name").agg(
            F.greatest(F.sum(n * size * rate), F.lit(1e-300)).alias("tokens"),
            F.sum(F.when(rate < most, n * size * size * rate).otherwise(0.0)).alias("slope"))
        measured = state.drop("gap").join(sums, same_source).withColumn("gap", F.log(F.col("target") / F.col("tokens")))
        measured = measured.withColumn("low", F.when(F.col("gap") >= 0, F.col("tilt")).otherwise(F.col("low"))) \
            .withColumn("high", F.when(F.col("gap") <= 0, F.col("tilt")).otherwise(F.col("high")))
        newton = F.col("tilt") + F.try_divide(F.col("gap") * F.col("tokens"), F.col("slope"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = cut_lineage(measured.select(
            "source", "source_size", "target",
            F.when(F.abs("gap") <= TOLERANCE, F.col("tilt")).when(inside, newton)
            .otherwise((F.col("low") + F.col("high")) / 2).alias("tilt"), "low", "high", "gap"))
        if (state.agg(F.max(F.abs("gap"))).first()[0] or 0.0) <= TOLERANCE:
            break
    tilts = state.select(F.col("source").alias("name"), "tilt")
    return targets.join(tilts, same_source, "left").drop("name")


def _round_block(block: pd.DataFrame) -> pd.DataFrame:
    """Whole copies per document, largest first; each takes over the error left so far."""
    block = block.sort_values(["size", "doc_id", "text_hash"], ascending=[False, True, True], kind="stable")
    copies = np.zeros(len(block), dtype=np.int64)
    error = 0.0
    for i, (size, rate, most) in enumerate(zip(block["size"], block["rate"], block["most_copies"], strict=True)):
        if size > 0:
            due = error + rate * size
            copies[i] = min(most, max(0, int(np.floor(due / size + 0.5))))
            error = due - copies[i] * size
    return block.assign(copies=copies)[
        ["doc_id", "text_hash", "source", "size", "source_size", "target", "rate", "copies"]]


def mix_sources(docs: DataFrame, weights: list[float], total_share: float, max_repeats: int) -> DataFrame:
    """Choose how many copies of each document a mix of sources takes.

    Returns doc_id, text_hash, source, size (words), source_size, target, rate and copies (0
    to ``max_repeats``) per row of ``docs``.
    Copies depend on the rows alone, so reruns agree. Null and empty texts have size 0 and
    no copies, a null source is a source of its own, repeated rows count one by one, other
    columns are ignored, and no rows give no rows.
    """
    words = F.pandas_udf(lambda t: pd.Series(count_words(t)), "long")
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", words("text").alias("size"),
                        F.xxhash64("text").alias("text_hash"))
    sizes = cut_lineage(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("n_docs"))
    targets = capped_targets(sources.drop("n_docs"), weights, total_share, max_repeats)
    tilts = entropy_tilts(sizes, targets, max_repeats)
    rates = tilts.join(sources.select(F.col("source").alias("name"), "n_docs"), F.col("source").eqNullSafe(F.col("name")))
    rates = rates.select("name", "source_size", "target", "tilt", "n_docs")
    planned = (sized.join(rates, F.col("source").eqNullSafe(F.col("name")))
               .withColumn("rate", document_rate(max_repeats)).drop("tilt")
               .withColumn("most_copies", F.lit(max_repeats))
               # Blocks of about BLOCK_ROWS documents, so that no source lands in one task.
               .withColumn("block", F.pmod(F.xxhash64("doc_id", "text_hash"),
                                           F.ceil(F.col("n_docs") / BLOCK_ROWS))))
    schema = (f"doc_id long, text_hash long, source {dict(planned.dtypes)['source']}, size long, source_size long, "
              "target double, rate double, copies long")
    return planned.groupBy("name", "block").applyInPandas(_round_block, schema)


def repeat_documents(docs: DataFrame, weights: list[float], total_share: float, max_repeats: int) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as ``mix_sources`` takes it, columns unchanged.

    Rows alike in doc_id and text are taken equally often, as near as whole copies come to
    what the mix takes of them together.
    """
    copies = (mix_sources(docs, weights, total_share, max_repeats).where("copies > 0")
              .groupBy("doc_id", "text_hash").agg(F.round(F.avg("copies")).cast("int").alias("copies")))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), F.struct("*").alias("row"))
    taken = rows.join(copies, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    return taken.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, sources weighing 5, 2, 1."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), weights=[5, 2, 1], total_share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                        "source", "rate", "copies")
