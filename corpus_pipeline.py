"""From raw documents to training tokens: the corpus operators one after the other.

Each stage reads what the one before it kept. Documents without a recognisable
language go, then all but one of each near-duplicate group; secrets are masked; the
sources are mixed to their target weights, which drops and repeats documents; and what
remains is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.llm.bpe_codec import encode_corpus
from yardline.llm.corpus import read_table
from yardline.llm.language_id import keep_known_languages
from yardline.llm.mixing import repeat_documents
from yardline.llm.near_dedup import keep_one_of_each
from yardline.llm.secret_scan import redact_secrets
from yardline.session import scratch_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs, shingle=4, radius=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeat_documents(docs, weights=[5, 2, 1], total_share=1.5, max_repeats=2)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return encode_corpus(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` under ``sf_dir``; each result is written and read again."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
