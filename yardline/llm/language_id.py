"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes; each
filter's highest response in a window feeds a softmax over the languages. A filter is
a table with one weight per position and byte value, so a response is a sum of table
rows. The network is trained with numpy on a bounded sample of labelled text, then
applied to every window of every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.corpus import lowest_draws, read_table
from yardline.session import cut_lineage

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_CHARS = 1024


def byte_windows(data: bytes) -> np.ndarray:
    """All fixed-length windows of ``data``, each with the bytes its last filters reach into; zeros pad the end."""
    count = max(1, -(-len(data) // WINDOW))
    padded = np.zeros(count * WINDOW + max(WIDTHS) - 1, dtype=np.uint8)
    padded[:len(data)] = np.frombuffer(data, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW + max(WIDTHS) - 1)[::WINDOW]


class ByteConvNet:
    """Multi-width byte filters, max pooling and softmax."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)
        self.pairs: list[np.ndarray] | None = None

    def _responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        total = np.take(table[0], windows[:, :WINDOW], axis=0)
        for j in range(1, len(table)):
            total += np.take(table[j], windows[:, j:j + WINDOW], axis=0)
        return total

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = np.maximum(pooled, 0) @ self.dense + self.bias
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def _pair_tables(self) -> list[np.ndarray]:
        """The filters' weights summed for each two bytes in a row, all filters side by side."""
        tables = []
        for first in range(0, max(WIDTHS), 2):
            sides = [[t[first + k] if first + k < len(t) else np.zeros((256, FILTERS), np.float32)
                      for t in self.filters] for k in (0, 1)]
            left, right = (np.concatenate(side, axis=1) for side in sides)
            tables.append((left[:, None] + right[None]).reshape(256 * 256, -1))
        return tables

    def predict(self, windows: np.ndarray, batch: int = 32) -> np.ndarray:
        """Probability of each language for each window."""
        if self.pairs is None:
            self.pairs = self._pair_tables()
        found = [np.zeros((0, len(self.languages)), dtype=np.float32)]
        for i in range(0, len(windows), batch):
            part = windows[i:i + batch].astype(np.intp)
            pair = part[:, :-1] * 256 + part[:, 1:]
            total = np.take(self.pairs[0], pair[:, :WINDOW], axis=0)
            for k, table in enumerate(self.pairs[1:], 1):
                total += np.take(table, pair[:, 2 * k:2 * k + WINDOW], axis=0)
            found.append(self._softmax(total.max(axis=1)))
        return np.concatenate(found)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.01) -> None:
        """Train by Adam on the cross-entropy, all languages weighing the same."""
        rng = np.random.default_rng(1)
        weights = 1 / np.maximum(np.bincount(labels, minlength=len(self.languages)), 1)
        weights = (weights / weights[labels].mean())[labels].astype(np.float32)
        params = [*self.filters, self.dense, self.bias]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                at = order[i:i + batch]
                x, step = windows[at], step + 1
                responses = [self._responses(x, t) for t in self.filters]
                peaks = [r.argmax(axis=1) for r in responses]
                pooled = np.concatenate([r.max(axis=1) for r in responses], axis=1)
                error = self._softmax(pooled)
                error[np.arange(len(at)), labels[at]] -= 1
                error *= weights[at, None] / len(at)
                back = (error @ self.dense.T) * (pooled > 0)
                grads = []
                for k, table in enumerate(self.filters):
                    # Only the byte positions at a filter's peak move its weights.
                    grad = np.zeros_like(table)
                    share = back[:, k * FILTERS:(k + 1) * FILTERS]
                    for j in range(len(table)):
                        seen = np.take_along_axis(x, peaks[k] + j, axis=1)
                        np.add.at(grad[j], (seen, np.arange(FILTERS)[None, :]), share)
                    grads.append(grad)
                grads += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
                for p, g, m, v in zip(params, grads, first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def labelled_pieces(labelled: DataFrame, docs_per_language: int) -> pd.DataFrame:
    """Up to ``docs_per_language`` texts with a letter (piece) of each value of lang.

    ``labelled`` has doc_id, text and lang. The texts are those whose doc_id hashes lowest;
    of each, up to ``SAMPLE_CHARS`` characters from its middle are used.
    """
    middle = F.greatest(F.lit(1), ((F.char_length("text") - SAMPLE_CHARS) / 2).cast("int"))
    known = labelled.where("lang is not null and text is not null").select("lang", "doc_id", F.substring(
        F.col("text"), middle, F.lit(SAMPLE_CHARS)).alias("piece"))
    sample = lowest_draws(known, ["lang"], ["doc_id", "piece"], docs_per_language) \
        .select("lang", "piece").toPandas().sort_values(["lang", "piece"])
    return sample[[LETTER.search(t) is not None for t in sample["piece"]]]


def garbled(pieces: pd.Series) -> pd.DataFrame:
    """Text of no language made from ``pieces``: in turn their characters shuffled, and random ASCII characters."""
    rng = np.random.default_rng(2)
    made = []
    for i, piece in enumerate(pieces):
        if i % 2:
            made.append("".join(rng.permutation(list(piece))))
        else:
            # Half of the spaces stay, so that runs are of all lengths.
            noise = rng.integers(33, 127, len(piece))
            made.append("".join(" " if c == " " and n % 2 else chr(n) for c, n in zip(piece, noise, strict=True)))
    return pd.DataFrame({"lang": UNKNOWN, "piece": made})


def train_language_model(labelled: DataFrame, docs_per_language: int = 600, with_garbled: bool = False) -> ByteConvNet | None:
    """Fit the network on the ``labelled_pieces``; None if there are none.

    ``with_garbled`` adds as much text of no language, which the network learns as ``und``.
    """
    sample = labelled_pieces(labelled, docs_per_language)
    if sample.empty:
        return None
    if with_garbled:
        sample = pd.concat([sample, garbled(sample["piece"])], ignore_index=True)
    languages = sorted(sample["lang"].unique())
    windows = [byte_windows(t.encode()) for t in sample["piece"]]
    labels = np.repeat([languages.index(x) for x in sample["lang"]], [len(w) for w in windows])
    model = ByteConvNet(languages)
    model.fit(np.concatenate(windows), labels)
    return model


def mean_odds(model: ByteConvNet, texts: list[str]) -> np.ndarray:
    """Probability of each language for each text, the mean over all its windows."""
    if not texts:
        return np.zeros((0, len(model.languages)))
    groups = [byte_windows(t.encode()) for t in texts]
    odds = model.predict(np.concatenate(groups))
    starts = np.cumsum([0, *map(len, groups)])[:-1]
    return np.add.reduceat(odds, starts, axis=0) / np.array([[len(g)] for g in groups])


def predict_language(model: ByteConvNet | None, texts: pd.Series) -> pd.DataFrame:
    """Language and its mean probability over all windows of each text."""
    found = [(UNKNOWN, 0.0)] * len(texts)
    known = [i for i, t in enumerate(texts) if model is not None and t is not None and LETTER.search(t)]
    if known:
        for i, mean in zip(known, mean_odds(model, [texts.iloc[i] for i in known]), strict=True):
            best = int(mean.argmax())
            found[i] = (model.languages[best], float(min(1.0, mean[best])))
    return pd.DataFrame(found, columns=["lang_pred", "score"])


def identify_languages(docs: DataFrame, model: ByteConvNet | None, text: str = "text") -> DataFrame:
    """Add lang_pred and score, as the struct ``language``, to every row of ``docs``.

    Texts that are null or hold no letter get ``und`` and score 0, as does every text if
    there is no model. Whole texts are read, however long; other columns stay as they are.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [predict_language(model, texts.iloc[i:i + 200]) for i in range(0, len(texts), 200)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang_pred": [], "score": []})

    return docs.withColumn("language", predict(text))


def held_out(doc_id: str | Column) -> Column:
    """One document in four, by its id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, by a model trained on three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out("doc_id")))
    bare = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return identify_languages(bare, model).select("doc_id", held_out("doc_id").alias("held_out"), "language.*")


def readable_score(model: ByteConvNet, texts: list[str]) -> np.ndarray:
    """Probability that each text is in any of the model's languages rather than garbled."""
    return 1 - mean_odds(model, texts)[:, model.languages.index(UNKNOWN)]


def least_readable_score(model: ByteConvNet, labelled: DataFrame) -> float:
    """The score below which texts count as garbled: a half, or less if over one in a thousand of ``labelled`` would go.

    Every labelled text with a letter is scored whole. Without any, no text counts as garbled.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.full(len(texts), np.nan)
            known = np.flatnonzero([LETTER.search(t) is not None for t in texts])
            for i in range(0, len(known), 200):
                part = known[i:i + 200]
                found[part] = readable_score(model, texts.iloc[part].tolist())
            yield pd.Series(found)

    known = labelled.where((F.col("lang") != UNKNOWN) & F.col("text").isNotNull())
    scores = cut_lineage(known.select(score("text").alias("score"))).where(F.col("score").isNotNull() & ~F.isnan("score"))
    texts = scores.count()
    # The texts that may go, and the first that must stay: one in a thousand at most are looked at.
    lowest = scores.where("score < 0.5").orderBy("score").limit((texts - 1) // 1000 + 1) if texts else scores.limit(0)
    found = lowest.agg(F.count("*").alias("n"), F.max("score").alias("last")).first()
    return (found["last"] if found["n"] > (texts - 1) // 1000 else 0.5) if texts else 0.0


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop documents without a recognisable language, all else unchanged.

    Those are null texts, texts without a letter, and texts that a network trained on three
    quarters of the labelled documents, and checked on the others, takes for garbled. If
    there is nothing to train on, all texts with a letter stay.
    """
    model = train_language_model(docs.where(~held_out("doc_id")), with_garbled=True)
    least = 0.0 if model is None else least_readable_score(model, docs.where(held_out("doc_id")))

    def readable(texts: pd.Series) -> np.ndarray:
        keep = np.array([t is not None and LETTER.search(t) is not None for t in texts], dtype=bool)
        if least > 0:
            keep[keep] = readable_score(model, texts[keep].tolist()) >= least
        return keep

    @F.pandas_udf("boolean")
    def recognised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [readable(texts.iloc[i:i + 200]) for i in range(0, len(texts), 200)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=bool)

    rows = docs.select("text", F.struct("*").alias("row"))
    return rows.withColumn("recognised", recognised("text")).where("recognised").select("row.*")
