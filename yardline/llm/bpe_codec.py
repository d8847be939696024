"""BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over the last bytes cuts each text where the hash says so, so the same
passage is cut alike in every document it occurs in, whatever stands before it. Each
distinct chunk is encoded once and its token ids are kept. A cut may fall inside a
word; there the ends of both chunks are encoded again as one piece, out to the next
white space on either side, beyond which no merge can reach. The ids are therefore
exactly those of encoding the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from yardline.llm.corpus import read_table

TEXTS_AT_ONCE = 200
WINDOW_DOUBLINGS = 4  # the hash covers 2 ** 4 bytes
# How the vocabulary takes words apart, and the same for words of Latin letters, digits and
# punctuation. Special tokens begin with "<", so words with it are left out.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LATIN_TEXT = re.compile(r"[ -;=-~À-ÖØ-öø-ÿ]+")
LATIN_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[!-/:-@\[-`{-~]+")
_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint64).astype(np.uint32)


def chunk_cuts(data: bytes, mean_size: int) -> list[int]:
    """Where to cut UTF-8 ``data``: on average every ``mean_size`` bytes, never inside a character."""
    raw = np.frombuffer(data, dtype=np.uint8)
    rolled = _GEAR[raw]
    for k in range(WINDOW_DOUBLINGS):
        step = 1 << k
        older = rolled[:-step] * np.uint32(31 ** step & 0xFFFFFFFF)
        rolled = rolled.copy()
        rolled[step:] += older
    # High bits: the low ones depend on few bytes.
    hits = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(mean_size) == 0)
    hits = hits[(hits > 0) & (raw[hits] & 0xC0 != 0x80)]
    return [0, *hits.tolist(), len(data)]


class Encoded(NamedTuple):
    """Ids in decimal, joined by spaces, what they decode to, and how many there are."""

    ids: str
    text: str
    count: int



def join_encoded(ids: Iterable[str], texts: Iterable[str]) -> Encoded:
    """One encoding of parts that stand apart; parts without tokens add nothing."""
    joined = " ".join(filter(None, ids))
    return Encoded(joined, " ".join(filter(None, texts)), joined.count(" ") + 1 if joined else 0)


class Chunk(NamedTuple):
    """The encoded whole words of a chunk between its first and last, perhaps partial, word."""

    head: str
    inner: Encoded | None
    tail: str


def splits_latin_words(tokenizer_json: str) -> bool:
    """Whether a vocabulary lower-cases words and takes them apart as ``LATIN_PARTS`` does."""
    spec = json.loads(tokenizer_json)
    steps = lambda part, kinds: [s["type"] for s in (spec[part] or {}).get(kinds, [])]
    return (steps("normalizer", "normalizers") == ["NFC", "Replace", "Lowercase"]
            and steps("pre_tokenizer", "pretokenizers") == ["Split", "ByteLevel"]
            and spec["pre_tokenizer"]["pretokenizers"][0]["pattern"] == {"Regex": WORD_SPLIT}
            and all("<" in token["content"] for token in spec["added_tokens"]))


class ChunkEncoder:
    """Encodes and decodes texts with a vocabulary that never merges across white space.

    Most words differ only in case and punctuation from one met before. So words in Latin
    letters are taken apart as the vocabulary does it, and each distinct part is merged once.
    All other words, and all words of a vocabulary with other rules, go to the library whole.
    """

    def __init__(self, tokenizer_json: str, mean_size: int = 256, most_words: int = 150_000,
                 most_chunks: int = 10_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # The same merges, for parts that are lower-cased and apart already.
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.splits_alike = splits_latin_words(tokenizer_json)
        self.mean_size, self.most_words, self.most_chunks = mean_size, most_words, most_chunks
        # Ids and decoded text of each word or part of one; empty where it has no tokens.
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, str] = {}
        self.chunks: dict[bytes, Chunk] = {}

    def _apart(self, text: str) -> list[str]:
        """The parts of Latin words, and other words whole."""
        if not self.splits_alike:
            return text.split(" ")
        if LATIN_TEXT.fullmatch(text):
            return LATIN_PARTS.findall(text.lower())
        return [p for w in text.split(" ") for p in (LATIN_PARTS.findall(w.lower()) if LATIN_TEXT.fullmatch(w) else [w])]

    def _learn(self, words: set[str]) -> None:
        """Encode and decode words not met before."""
        new = words.difference(self.ids)
        latin = [w for w in new if LATIN_TEXT.fullmatch(w)] if self.splits_alike else []
        for tokenizer, group in ((self.merger, latin), (self.tokenizer, list(new.difference(latin)))):
            for start in range(0, len(group), 1000):
                some = group[start:start + 1000]
                ids = [made.ids for made in tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                self.ids.update(zip(some, [" ".join(map(str, i)) for i in ids], strict=True))
                self.decoded.update(zip(some, self.tokenizer.decode_batch(ids, skip_special_tokens=False), strict=True))

    def _join(self, words: list[str]) -> Encoded:
        """Encoding of words that stand apart."""
        return join_encoded(map(self.ids.__getitem__, words), map(self.decoded.__getitem__, words))

    def encode(self, texts: list[str]) -> list[Encoded]:
        """Encode and decode each text."""
        if len(self.ids) > self.most_words:
            self.ids.clear()
            self.decoded.clear()
        if len(self.chunks) > self.most_chunks:
            self.chunks.clear()
        cut, fresh = [], {}
        for text in texts:
            data = text.encode()
            at = chunk_cuts(data, self.mean_size) if data else [0]
            pieces = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
            cut.append(pieces)
            for piece in pieces:
                if piece not in self.chunks and piece not in fresh:
                    head, space, rest = piece.decode().replace("\n", " ").partition(" ")
                    inner, _, tail = rest.rpartition(" ")
                    fresh[piece] = head, self._apart(inner) if space else None, tail
        self._learn({w for _, inner, _ in fresh.values() for w in inner or ()})
        for piece, (head, inner, tail) in fresh.items():
            self.chunks[piece] = Chunk(head, None if inner is None else self._join(inner), tail)
        # Repair the joins: words that were cut are encoded again as a whole.
        plans: list[list[list[str] | Encoded]] = []
        for pieces in cut:
            plan, open_word = [], ""
            for chunk in map(self.chunks.__getitem__, pieces):
                open_word += chunk.head
                if chunk.inner is not None:
                    plan += [self._apart(open_word), chunk.inner]
                    open_word = chunk.tail
            plans.append([*plan, self._apart(open_word)])
        self._learn({w for plan in plans for x in plan if isinstance(x, list) for w in x})
        found = []
        for plan in plans:
            made = [self._join(x) if isinstance(x, list) else x for x in plan]
            found.append(join_encoded([e.ids for e in made], [e.text for e in made]))
        return found


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder per worker process, so that its chunks serve many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task a core
    return ChunkEncoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, full: bool = True) -> DataFrame:
    """Encode every text, and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 per row of ``docs``; with ``full`` also ids (an array) and decoded. Null
    and empty texts have no tokens; repeated rows each get a row; other columns are
    ignored; no rows give no rows. The vocabulary must drop white space.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of a few MB
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    columns = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>, decoded string" * full
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(vocabulary.value)
        for batch in batches:
            # Few texts at a time: a batch holds thousands, and each is several times as large while it is encoded.
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(start, TEXTS_AT_ONCE).columns
                made = encoder.encode([t or "" for t in texts.to_pylist()])
                out = [ids, [e.count for e in made], [digest(e.ids) for e in made], [digest(e.text) for e in made]]
                if full:
                    out += [[np.fromstring(e.ids, np.int32, sep=" ") for e in made], [e.text for e in made]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, columns)


def _vocabulary(tokenizer_dir: str | None) -> str:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of all documents, with the 49k word vocabulary."""
    return encode_texts(read_table(spark, data_dir, "documents"), _vocabulary(tokenizer_dir), full=False)


def encode_corpus(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of ``docs`` with the 49k word vocabulary, ready for training."""
    return encode_texts(docs, _vocabulary(tokenizer_dir)).select("doc_id", "n_tokens", "ids")
