"""Score documents by a unigram language model whose words are lattices of subword pieces.

The model is a mixture of components, one per language label (rows without a label are
one too). A component gives a word its share of the component's training tokens, plus a
share kept for novelty that goes to spellings: the probability of the word summed over all
its segmentations into pieces of an existing vocabulary. A document's probability is the
product over its words and its end, summed over components.

Word counts grow with the corpus and stay distributed. Only words with more than one in
``FREQUENT`` of all training tokens are sent to every task, so there are fewer than
``FREQUENT`` of them; all other words meet their counts in a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.corpus import read_table, stored
from yardline.llm.word_lattice import Vocabulary

FREQUENT = 1_000_000
MOST_COMPONENTS = 8
HELD_WORDS = 500_000
LOG_10 = math.log(10)


def split_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case (A to Z only), split at ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary per worker process."""
    return Vocabulary(model)


def _spelling(word: bytes) -> str:
    return word.decode("utf-8", "replace")


def component_of(learn: DataFrame, label: str) -> tuple[Column, list[int]]:
    """Component number of a row's label, and the training documents of each component.

    The most frequent labels have a component each; all further ones share the last.
    """
    sizes = learn.groupBy(label).agg(F.count("*").alias("n"))
    top = sizes.orderBy(F.desc("n"), F.col(label).asc_nulls_last()).limit(MOST_COMPONENTS - 1).collect()
    rest = (sizes.agg(F.sum("n")).first()[0] or 0) - sum(r["n"] for r in top)
    number = F.lit(len(top) if rest or not top else len(top) - 1)
    for i, r in enumerate(top):
        number = F.when(F.col(label).eqNullSafe(F.lit(r[label])), i).otherwise(number)
    return number, [r["n"] for r in top] + ([rest] if rest or not top else [])


def count_training_words(docs: DataFrame, n_components: int) -> DataFrame:
    """Every word of all documents with its count in each component's training texts (c0, c1, ...).

    ``docs`` has text and component, -1 for rows that are not learned from.
    """
    schema = pa.schema([("word", pa.binary()), ("component", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for component, counts in held.items():
                numbers = [0] * len(counts) if component < 0 else list(counts.values())
                yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array([component] * len(counts), pa.int32()),
                                       pa.array(numbers, pa.int64())], schema=schema)
            held.clear()

        for batch in batches:
            for text, component in zip(batch["text"].to_pylist(), batch["component"].to_pylist(), strict=True):
                held.setdefault(component, Counter()).update(split_words(text))
                if len(held[component]) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    counted = docs.select("text", "component").mapInArrow(count, "word binary, component int, n long")
    return counted.groupBy("word").agg(*[F.sum(F.when(F.col("component") == k, F.col("n")).otherwise(0)).alias(f"c{k}")
                                         for k in range(n_components)])


def piece_weights(counts: DataFrame, vocabulary: bytes, n_components: int) -> np.ndarray:
    """How many different training words of each component hold each piece."""
    schema = pa.schema([("component", pa.int32()), ("piece", pa.int32()), ("n", pa.int64())])
    names = [f"c{k}" for k in range(n_components)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(vocabulary)
        sums = np.zeros((n_components, known.size), np.int64)
        for batch in batches:
            pieces, of = known.piece_counts([_spelling(w) for w in batch["word"].to_pylist()])
            for k, name in enumerate(names):
                learned = batch[name].to_numpy(zero_copy_only=False) > 0
                sums[k] += np.bincount(pieces[learned[of]], minlength=known.size)
        component, piece = np.nonzero(sums)
        yield pa.record_batch([component.astype(np.int32), piece.astype(np.int32), sums[component, piece]], schema=schema)

    found = (counts.mapInArrow(count, "component int, piece int, n long")
             .groupBy("component", "piece").agg(F.sum("n").alias("n")).toPandas())  # bounded by the vocabulary
    sums = np.zeros((n_components, _vocabulary(vocabulary).size))
    sums[found["component"], found["piece"]] = found["n"]
    return sums


class Model:
    """What every task needs to turn a word's counts into log10 probabilities."""

    def __init__(self, vocabulary: bytes, pieces: np.ndarray, words: np.ndarray, distinct: np.ndarray, docs: np.ndarray):
        self.vocabulary, self.pieces = vocabulary, pieces
        self.novel = np.log(np.maximum(distinct, 1))
        self.total = np.log(words + docs + np.maximum(distinct, 1) + 1)
        self.end = (np.log(docs + 1) - self.total) / LOG_10
        self.prior = np.log10((docs + 1) / (docs + 1).sum())

    def score(self, words: list[bytes], counts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word, one column per component."""
        known = _vocabulary(self.vocabulary)
        spelled = known.log_probabilities([_spelling(w) for w in words], *known.weights(self.pieces))
        with np.errstate(divide="ignore"):
            return (np.logaddexp(np.log(counts), self.novel + spelled) - self.total) / LOG_10


def score_words(counts: DataFrame, model: Model, n_components: int) -> DataFrame:
    """Add to every word its count over all components and its log10 probabilities (s0, s1, ...)."""
    schema = pa.schema([("word", pa.binary()), ("c", pa.int64()), *[(f"s{k}", pa.float64()) for k in range(n_components)]])
    shared = counts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = np.stack([batch[f"c{k}"].to_numpy(zero_copy_only=False) for k in range(n_components)], axis=1)
                scores = shared.value.score(batch["word"].to_pylist(), table)
                yield pa.record_batch([batch["word"], table.sum(axis=1), *scores.T.copy()], schema=schema)

    columns = ", ".join(f"s{k} double" for k in range(n_components))
    return counts.mapInArrow(score, f"word binary, c long, {columns}")


def _add_up_frequent(docs: DataFrame, words: list[bytes], table: np.ndarray) -> DataFrame:
    """Per document one row of sums over frequent words, and one row for each of its other words.

    ``table`` has a row per frequent word, of summands. The sums' row has a key of its own in
    place of a word, so that the join spreads these rows.
    """
    width = table.shape[1]
    shared = docs.sparkSession.sparkContext.broadcast((words, table))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
                        ("n_tokens", pa.int64()), *[(f"f{i}", pa.float64()) for i in range(width)]])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, summands = shared.value
        place = {w: i for i, w in enumerate(names)}
        other = len(names)
        summands = np.vstack([summands, np.zeros((1, width))])
        for batch in batches:
            rows, ids = batch["row"].to_pylist(), batch["doc_id"].to_pylist()
            sums, tokens, at, rare, times = np.zeros((len(rows), width)), [], [], [], []
            for i, text in enumerate(batch["text"].to_pylist()):
                found = split_words(text)
                places = [place.get(w, other) for w in found]
                tokens.append(len(found))
                sums[i] = np.bincount(places, minlength=other + 1) @ summands if len(places) > other \
                    else summands[places].sum(axis=0)
                for word, n in Counter([w for w, p in zip(found, places, strict=True) if p == other]).items():
                    at.append(rows[i])
                    rare.append(word)
                    times.append(n)
            blank = [None] * len(rare)
            yield pa.record_batch([
                pa.array(rows + at, pa.int64()), pa.array(ids + blank, pa.int64()),
                pa.array([b" %d" % r for r in rows] + rare, pa.binary()), pa.array([None] * len(rows) + times, pa.int64()),
                pa.array(tokens + blank, pa.int64()),
                *[pa.array(column.tolist() + blank, pa.float64()) for column in sums.T]], schema=schema)

    columns = ", ".join(f"f{i} double" for i in range(width))
    return docs.mapInArrow(add, f"row long, doc_id long, word binary, n long, n_tokens long, {columns}")


def score_texts(docs: DataFrame, learn: Column, vocabulary: bytes, label: str = "lang") -> DataFrame:
    """Score every text under a model learned from the rows for which ``learn`` is true.

    ``vocabulary`` is a SentencePiece model with byte pieces. Returns doc_id, n_tokens
    (words and one end), n_known (tokens seen in training), train_tokens, base_score (log10
    probability under add-one smoothed token counts) and score (log10 probability under the
    mixture) per row of ``docs``.

    Null and empty texts are an end alone; repeated rows are scored, and learned from, one by
    one; null labels are a label; other columns are ignored; no rows give no rows. Without
    rows to learn from, pieces are equally likely.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.col(label).alias("label"), F.coalesce(learn, F.lit(False)).alias("learn"))
    number, sizes = component_of(rows.where("learn"), "label")
    k = len(sizes)
    counts = stored(count_training_words(
        rows.select("text", F.when(F.col("learn"), number).otherwise(-1).alias("component")), k), "word-counts")
    every = sum((F.col(f"c{i}") for i in range(k)), F.lit(0))
    totals = counts.agg(*[F.sum(f"c{i}") for i in range(k)], *[F.count_if(F.col(f"c{i}") > 0) for i in range(k)],
                        F.count_if(every > 0)).first()
    totals = [t or 0 for t in totals]
    ends = sum(sizes)
    train_tokens, distinct = sum(totals[:k]) + ends, totals[-1] + (ends > 0)
    model = Model(vocabulary, piece_weights(counts, vocabulary, k), np.array(totals[:k]), np.array(totals[k:2 * k]),
                  np.array(sizes))

    often = every > train_tokens / FREQUENT
    frequent = score_words(counts.where(often), model, k).toPandas()
    # Summands of a word: whether it is known, its share of the base score, then of each component's.
    table = np.column_stack([np.ones(len(frequent)), np.log10(frequent["c"] + 1), frequent[[f"s{i}" for i in range(k)]]])
    parts = _add_up_frequent(rows.select("row", "doc_id", "text"), frequent["word"].tolist(), table)
    rare = score_words(counts.where(~often), model, k)
    met = parts.join(rare, "word", "left")
    summed = lambda here, there: F.sum(F.coalesce(F.col(here), F.col("n") * there, F.lit(0.0)))
    sums = met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("words"),
        summed("f0", (F.col("c") > 0).cast("int")).alias("known"), summed("f1", F.log10(F.col("c") + 1)).alias("base"),
        *[summed(f"f{i + 2}", F.col(f"s{i}")).alias(f"s{i}") for i in range(k)])
    by_component = F.array(*[F.col(f"s{i}") + float(model.end[i] + model.prior[i]) for i in range(k)])
    best = F.array_max("by_component")
    mixed = F.aggregate("by_component", F.lit(0.0), lambda total, s: total + F.pow(F.lit(10.0), s - best))
    n_tokens = F.col("words") + 1
    return sums.withColumn("by_component", by_component).select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("known").cast("long") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + math.log10(ends + 1) - n_tokens * math.log10(train_tokens + distinct + 1)).alias("base_score"),
        (best + F.log10(mixed)).alias("score"))


def score_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score all documents, learning from six in seven of them by the hash of their id."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        vocabulary = file.read()
    held_out = F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 7 == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out, vocabulary)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
