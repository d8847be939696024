"""The forest against its labelling rule on held-out findings, all of them made up here."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

from yardline.llm import secret_scan
from yardline.llm.corpus import lowest_draws
from yardline.llm.secret_examples import labelled_examples


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train_secret_forest(labelled_examples(spark))


def held_out():
    """Invented lines with words, names and values that the examples do not use."""
    rng = random.Random(12)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    for _ in range(60):
        yield f'my_auth_token = "{draw(letters, 28)}"', True
        yield f"SMTP_PASSWORD={rng.choice(['tiger', 'apple', 'castle', 'rocket'])}{rng.randrange(10, 999)}", True
        yield f'password = "{rng.choice(["Planet", "Forest"])}${rng.randrange(10, 999)}"', True
        yield f"reverts commit {draw('0123456789abcdef', 40)} of last week", False
        yield f"the archive has sha256 {draw('0123456789abcdef', 64)} now", False
        yield f"trace id {uuid.UUID(int=rng.getrandbits(128))} was slow", False
        yield f"password: <your-{rng.choice(['own', 'new'])}-password1>", False
        yield f"token = config.get_token{rng.randrange(9)}(user)", False


def test_forest_beats_its_rule_on_held_out_lines(spark, forest):
    lines = list(held_out())
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lines)], "doc_id long, text string")
    found = {r.doc_id for r in docs.select("doc_id", F.explode(secret_scan.secrets("text", forest))).collect()}
    ruled = {r.doc_id for r in secret_scan.label_findings(docs.select("doc_id", F.inline(secret_scan.candidates("text"))))
             .where("label = 1").collect()}
    right = lambda said: sum((i in said) == secret for i, (_, secret) in enumerate(lines)) / len(lines)
    assert right(found) >= 0.9 > right(ruled)
    hashes = {i for i, (text, _) in enumerate(lines) if text.startswith(("reverts", "the archive", "trace"))}
    assert len(found & hashes) <= 0.05 * len(hashes)


def test_lowest_draws_equal_ranking_every_row(spark):
    rows = spark.range(30_000).selectExpr("if(id % 10 < 7, 'hot', if(id % 10 = 9, null, 'rare')) g", "id", "1 rank")
    got = lowest_draws(rows, ["g"], ["id"], 100)
    assert got.columns == rows.columns
    ranked = rows.withColumn("d", F.shiftrightunsigned(F.xxhash64("id"), 11)).toPandas().sort_values("d")
    want = {i for _, group in ranked.groupby("g", dropna=False) for i in group["id"][:100]}
    assert {r.id for r in got.collect()} == want and len(want) == 300
    assert lowest_draws(rows.where("id < 5"), ["g"], ["id"], 100).count() == 5
