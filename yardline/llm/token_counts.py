"""Exact token counts of every text prefix under a byte-level BPE vocabulary.

The encoding of a prefix ends in one token, and what stands before that token is
again the encoding of a shorter prefix. So one table, filled from short to long,
holds for each prefix of a word its last token and its number of tokens: the next
entry needs only the longest vocabulary entry that ends there and stays apart from
the token before it. Words share most of their beginnings, so the table is shared
by all words and grows slowly. Counts of whole texts, and where a text passes a
token budget, are then sums over words; nothing is encoded twice.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from yardline.llm.corpus import read_table

# How the byte-level vocabulary splits text into words before merging.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A word always begins at the last white space before a visible character.
LINE_START = re.compile(r"\n(?=\S)")
WORD_START = re.compile(r" (?=\S)")
LONG_WORD = 64


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens of texts and of all their prefixes."""

    def __init__(self, tokenizer_json: str, most_words: int = 500_000):
        spec = json.loads(tokenizer_json)
        byte_of = {s: b for b, s in byte_symbols().items()}
        as_bytes = lambda token: bytes(byte_of[c] for c in token)
        vocab = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        added = set(self.special)
        self.ids = {as_bytes(t): i for t, i in vocab.items() if t not in added}
        # The longest vocabulary entry for each ending of four bytes; other entries are shorter.
        self.reach: dict[bytes, int] = {}
        for token in self.ids:
            if len(token) >= 4:
                self.reach[token[-4:]] = max(len(token), self.reach.get(token[-4:], 0))
        # Merges by rank: the pair, what it makes, and what each token was made from.
        self.rank, self.parts = {}, {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (vocab[x] for x in (merge.split(" ") if isinstance(merge, str) else merge))
            made = vocab[(merge.replace(" ", "") if isinstance(merge, str) else "".join(merge))]
            self.rank[left, right] = rank
            self.parts.setdefault(made, (rank, left, right))
        self.most_words = most_words
        self.apart: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, tuple[int, int]] = {}
        self.inner: dict[str, int] = {}
        self.first: dict[str, int] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side are encoded as just these two.

        Undo the merges of both from the latest on; at every stage the tokens that touch
        must not have a merge that would have come before the ones undone.
        """
        known = self.apart.get((left, right))
        if known is None:
            a, b, undone = left, right, float("inf")
            known = True
            while True:
                rank = self.rank.get((a, b))
                if rank is not None and rank < undone:
                    known = False
                    break
                made_a, made_b = self.parts.get(a), self.parts.get(b)
                if made_a is None and made_b is None:
                    break
                if made_b is None or (made_a is not None and made_a[0] > made_b[0]):
                    undone, a = made_a[0], made_a[2]
                else:
                    # The left token's merges come first where ranks are equal.
                    undone, b = made_b[0] + 1, made_b[1]
            self.apart[left, right] = known
        return known

    def _fill(self, word: bytes, table: list[tuple[int, int]]) -> None:
        """Extend ``table``, the last token and count of each prefix so far, to all of ``word``."""
        ids, reach, apart = self.ids, self.reach, self.apart
        for end in range(len(table), len(word) + 1):
            for start in range(max(0, end - reach.get(word[end - 4:end], 3)) if end >= 4 else 0, end):
                token = ids.get(word[start:end])
                if token is not None:
                    last, count = table[start]
                    fits = start == 0 or apart.get((last, token))
                    if fits or (fits is None and self._stay_apart(last, token)):
                        table.append((token, count + 1))
                        break

    def word_prefixes(self, word: bytes) -> list[int]:
        """Token count of each prefix of one word, from the empty one to all of it."""
        table = [(-1, 0)]
        self._fill(word, table)
        return [count for _, count in table]

    def _word(self, word: bytes) -> int:
        if len(word) > LONG_WORD:
            return self.word_prefixes(word)[-1]
        known = self.prefixes
        table = [(-1, 0)]
        for end in range(1, len(word) + 1):
            state = known.get(word[:end])
            if state is None:
                break
            table.append(state)
        begun = len(table)
        self._fill(word, table)
        for end in range(begun, len(table)):
            known[word[:end]] = table[end]
        return table[-1][1]

    def _piece(self, piece: str) -> int:
        if piece.isalpha():
            return self._word(piece.encode())
        return sum(self._word(w.encode()) for w in WORDS.findall(piece))

    def _inner(self, piece: str) -> int:
        if piece.isalpha():
            return self._word(b" " + piece.encode())
        return self._piece(" " + piece)

    def _pieces(self, text: str) -> tuple[list[int], list[str]]:
        """Counts and texts of the pieces that meet where a word always begins."""
        counts, pieces = [], []
        inner, first = self.inner, self.first
        for n, line in enumerate(LINE_START.split(text)):
            head, *rest = line.split(" ")
            if len(rest) + 1 != len(line.split()) or not line.isprintable():
                head, *rest = WORD_START.split(line)
            head = "\n" + head if n else head
            if head not in first:
                first[head] = self._piece(head)
            counts.append(first[head])
            for p in rest:
                if p not in inner:
                    inner[p] = self._inner(p)
            counts += map(inner.__getitem__, rest)
            pieces.append(head)
            pieces += rest
        return counts, pieces

    def _tidy(self) -> None:
        """Forget words that were seen, to bound memory; they are worked out again when met."""
        if len(self.inner) + len(self.first) > self.most_words:
            self.inner.clear()
            self.first.clear()
        if len(self.prefixes) > 2 * self.most_words:
            self.prefixes.clear()

    def measure(self, text: str, budget: int) -> tuple[int, int]:
        """Tokens of ``text``, and the characters of its longest run of whole words within ``budget`` tokens."""
        self._tidy()
        total, chars, cut = 0, 0, None
        segments = [text]
        for special in self.special:
            segments = [x for s in segments for part in s.split(special) for x in (part, special)][: -1] \
                if special in text else segments
        for segment in segments:
            counts, pieces = ([1], [segment]) if segment in self.special else self._pieces(segment)
            held = sum(counts)
            if cut is None and total + held > budget:
                fit = bisect_right(list(accumulate(counts, initial=total)), budget) - 1
                starts = len("".join(pieces[:fit])) + sum(not p.startswith("\n") for p in pieces[1:fit])
                cut = chars + starts
            total += held
            chars += len(segment)
        return total, chars if cut is None else cut


@lru_cache(maxsize=1)
def prefix_counter(tokenizer_json: str) -> PrefixCounter:
    """One counter per worker process, so that its tables serve many tasks."""
    return PrefixCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int) -> DataFrame:
    """Count the tokens of every text, and find where it passes ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit and fitting_chars (characters of the
    longest run of whole words from the start that stays within the limit) per row of
    ``docs``. Special tokens written out in a text count as one, as the vocabulary's own
    library reads them. Null and empty texts have no tokens; repeated rows each get a row;
    other columns are ignored; no rows give no rows.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a file of a few MB

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(vocabulary.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            found = [counter.measure(t, limit) for t in texts]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode()) for t in texts],
                                "n_tokens": [n for n, _ in found], "over_limit": [n > limit for n, _ in found],
                                "fitting_chars": [c for _, c in found]})

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(measure, schema)


def token_count_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents against a limit of 512, with the 50k byte-level vocabulary."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(read_table(spark, data_dir, "documents"), file.read(), limit=512)
