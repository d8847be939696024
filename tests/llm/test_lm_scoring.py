"""Document scores against plain Python that walks every segmentation, on texts made up here."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from yardline.llm import lm_scoring
from yardline.llm.word_lattice import UNSEEN_PIECE, WORD_START, Vocabulary

SCHEMA = "doc_id long, text string, lang string, row long, word string, learn int, train boolean"


@pytest.fixture(scope="module")
def model_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary(model_file)


def spelled(vocabulary, word, counts):
    """Probability of a word: the sum over all its segmentations, one by one."""
    names = vocabulary.processor.id_to_piece(list(range(vocabulary.size)))
    ids = {n: i for i, n in enumerate(names) if not vocabulary.processor.is_byte(i) and i > 2}
    counts = counts + UNSEEN_PIECE
    words = counts[vocabulary.first].sum()
    steps = words + counts[~vocabulary.first].sum()

    def weight(piece):
        return counts[piece] / (words if vocabulary.first[piece] else steps)

    def ways(rest):
        if not rest:
            return 1.0
        total = sum(weight(ids[rest[:n]]) * ways(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in ids)
        if rest[0] not in ids:
            total += math.prod(weight(vocabulary.bytes[b]) for b in rest[0].encode()) * ways(rest[1:])
        return total

    return ways(WORD_START + word) * words / steps


def test_lattice_sums_all_segmentations(vocabulary):
    words = ["the", "other", "a", "Ñandú", "x🦜y", "日本語", "....", "▁"]
    counts = np.random.default_rng(1).integers(0, 50, (2, vocabulary.size)).astype(float)
    got = vocabulary.log_probabilities(words, *vocabulary.weights(counts))
    for i, word in enumerate(words):
        for k in (0, 1):
            assert got[i, k] == pytest.approx(math.log(spelled(vocabulary, word, counts[k])), abs=1e-9)


def test_scores_match_plain_python(spark, vocabulary, model_file, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 20)  # so that both frequent and other words occur
    texts = ["The cat sat. the CAT", "le chat\nest là", None, "", " ", "The cat sat. the CAT", "the dog ate the cat",
             "unseen wörds here", "le le le", "the " * 3000]
    rows = [(i, t, ["en", "fr", None][i % 3], 1, "w", 0, i not in (6, 7)) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in lm_scoring.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("train"), model_file)
           .collect()}
    assert len(got) == len(texts)
    counts, docs = defaultdict(Counter), Counter()
    for _, text, lang, *_, train in rows:
        if train:
            counts[lang].update((text or "").lower().split())
            docs[lang] += 1
    every = sum(counts.values(), Counter())
    total, distinct = sum(every.values()) + sum(docs.values()), len(every) + 1
    pieces = {}
    for lang, words in counts.items():
        pieces[lang] = np.bincount(np.concatenate([*vocabulary.processor.encode(list(words)), []]).astype(int),
                                   minlength=vocabulary.size).astype(float)
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        base = sum(math.log10((every[w] + 1) / (total + distinct + 1)) for w in words)
        base += math.log10((sum(docs.values()) + 1) / (total + distinct + 1))
        mixed = 0.0
        for lang, n_docs in docs.items():
            own, novel = counts[lang], max(len(counts[lang]), 1)
            mass = sum(own.values()) + n_docs + novel + 1
            log = math.log10((n_docs + 1) / mass * (n_docs + 1) / (sum(docs.values()) + len(docs)))
            log += sum(n * math.log10((own[w] + novel * spelled(vocabulary, w, pieces[lang])) / mass)
                       for w, n in Counter(words).items())
            mixed = log if not mixed else max(mixed, log) + math.log10(1 + 10 ** -abs(mixed - log))
        row = got[i]
        assert (row.n_tokens, row.train_tokens) == (len(words) + 1, total)
        assert row.n_known == 1 + sum(every[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(mixed)


def test_no_rows_and_nothing_to_learn_from(spark, model_file):
    none = spark.createDataFrame([], SCHEMA)
    assert lm_scoring.score_texts(none, F.lit(True), model_file).count() == 0
    rows = spark.createDataFrame([(1, "some words", "en", 1, "w", 0, None), (None, None, None, 1, "w", 0, None)], SCHEMA)
    scores = lm_scoring.score_texts(rows, F.col("train"), model_file).collect()
    assert sorted(r.n_tokens for r in scores) == [1, 3]
    assert all(r.n_known == r.train_tokens == 0 and r.base_score == 0 and r.score < 0 for r in scores)


def test_scores_beat_the_base_on_held_out_texts(spark, data_root):
    scores = lm_scoring.score_documents(spark, str(data_root / "sf0.1"))
    held = scores.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
