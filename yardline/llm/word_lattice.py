"""Probability of a word, summed over all its segmentations into subword pieces.

A word is spelled by a first piece, marked as such in the vocabulary, and further pieces
until it stops. Forward recursion in log space adds up every way through the lattice of
pieces; it runs over many words and several sets of piece weights at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import sentencepiece

WORD_START = "▁"
UNSEEN_PIECE = 0.01
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = np.uint64(20)
CELLS = 200_000


class Vocabulary:
    """The pieces of a SentencePiece model, found by the hash of their characters."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        names = self.processor.id_to_piece(list(range(size)))
        self.bytes = np.full(256, -1)
        plain = []
        for i, name in enumerate(names):
            if self.processor.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
            elif not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_unused(i)):
                plain.append(i)
        self.size = size
        self.first = np.array([n.startswith(WORD_START) for n in names])
        self.longest = max(len(names[i]) for i in plain)
        hashes = np.array([self._prefixes(np.array([[ord(c) for c in names[i]]], np.uint64))[0, -1] for i in plain])
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain)[order]
        self.maybe = np.zeros(1 << int(_FILTER_BITS), bool)
        self.maybe[self.hashes >> (np.uint64(64) - _FILTER_BITS)] = True

    @staticmethod
    def _prefixes(characters: np.ndarray) -> np.ndarray:
        """Hash of every row's first 0, 1, ... characters."""
        hashes = np.zeros((len(characters), characters.shape[1] + 1), np.uint64)
        for j in range(characters.shape[1]):
            hashes[:, j + 1] = hashes[:, j] * _BASE + characters[:, j] + np.uint64(1)
        return hashes

    def piece_counts(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces that the vocabulary's own encoder gives, and the word that each belongs to."""
        pieces = self.processor.encode(words, num_threads=1)
        return (np.fromiter((p for word in pieces for p in word), np.int64),
                np.repeat(np.arange(len(words)), [len(word) for word in pieces]))

    def weights(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of pieces and of stopping, from counts with one row per set of weights."""
        smoothed = counts + UNSEEN_PIECE
        first, later = smoothed * self.first, smoothed * ~self.first
        words = first.sum(axis=1, keepdims=True)
        steps = words + later.sum(axis=1, keepdims=True)
        return np.log(np.where(self.first, first / words, later / steps)), np.log(words / steps)[:, 0]

    def _places(self, words: list[str]) -> Iterator[np.ndarray]:
        """Places of words of like length, few enough at a time to bound memory."""
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (lengths[order[end]] + 1) * (end - start + 1) <= CELLS \
                    and lengths[order[end]] == lengths[order[start]]:
                end += 1
            yield order[start:end]
            start = end

    def log_probabilities(self, words: list[str], pieces: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability under each set of weights, one row per word."""
        found = np.empty((len(words), len(stop)))
        for places in self._places(words):
            found[places] = self._forward([WORD_START + words[i] for i in places], pieces) + stop
        return found

    def _forward(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        length = len(words[0])
        characters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        characters = characters.reshape(len(words), length).astype(np.uint64)
        prefixes = self._prefixes(characters)
        longest = min(self.longest, length)
        # Piece that ends at each place, by its length; the last piece id stands for none.
        none = weights.shape[1]
        padded = np.concatenate([weights, np.full((len(weights), 1), -np.inf)], axis=1).T
        ends = np.full((longest, length + 1, len(words)), none)
        power = np.ones(1, np.uint64)
        for n in range(1, longest + 1):
            power = power * _BASE
            hashes = (prefixes[:, n:] - prefixes[:, :-n] * power).T
            j, row = np.nonzero(self.maybe[hashes >> (np.uint64(64) - _FILTER_BITS)])
            wanted = hashes[j, row]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            hit = self.hashes[at] == wanted
            ends[n - 1, j[hit] + n, row[hit]] = self.ids[at[hit]]
        reached = np.full((length + 1, len(words), len(weights)), -np.inf)
        reached[0] = 0
        for j in range(1, length + 1):
            most = min(longest, j)
            ways = padded[ends[:most, j]] + reached[j - most:j][::-1]
            unknown = np.flatnonzero(ends[0, j] == none)
            if len(unknown):  # spelled by its bytes
                ways[0, unknown] = reached[j - 1, unknown] + self._spelled(characters[unknown, j - 1], weights)
            best = ways.max(axis=0)
            reached[j] = best + np.log(np.exp(ways - best).sum(axis=0))
        return reached[length]

    def _spelled(self, characters: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.array([weights[:, self.bytes[list(chr(c).encode("utf-8", "surrogatepass"))]].sum(axis=1)
                         for c in characters.tolist()])
