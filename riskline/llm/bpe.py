"""Byte-pair encoding and decoding of whole documents with a given vocabulary.

Merging byte pairs one by one takes more than linear time on long pieces. The
encoder here finds the same tokens without merging. A sequence of tokens is the
result of merging exactly when every two neighbours are, so it takes the
longest token at each position that fits the one before, and goes back to a
shorter one where nothing fits any more. An Aho-Corasick automaton finds the
longest tokens; no position is tried twice.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import inf
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: The pattern that cuts a text into the pieces that merges stay within.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces and token pairs whose results a worker remembers. This bounds memory and changes no result.
REMEMBERED = 1 << 18
DECODED_AT_ONCE = 1 << 16


def _printed_bytes() -> dict[int, int]:
    """Vocabulary files print each byte as one visible character: this maps the characters back to bytes."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in set(visible)]
    return {byte: byte for byte in visible} | {0x100 + k: byte for k, byte in enumerate(hidden)}


def _token_ids(spec: dict) -> dict[str, int]:
    """Ids of the tokens of a vocabulary file, each token a string with one character below 256 for each byte."""
    to_bytes = _printed_bytes()
    return {token.translate(to_bytes): number for token, number in spec["model"]["vocab"].items()}


class TokenDecoder:
    """Decodes ids with a vocabulary in the JSON format of the ``tokenizers`` library.

    An offset table tells where the bytes of each id lie in one row of the bytes of all tokens.
    """

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        spelled = {number: token.encode("latin-1") for token, number in _token_ids(spec).items()}
        spelled |= {token["id"]: token["content"].encode() for token in spec["added_tokens"]}
        sizes = [len(spelled.get(number, b"")) for number in range(max(spelled) + 1)]
        self.offsets = np.cumsum([0, *sizes])
        self.bytes = np.frombuffer(b"".join(spelled[number] for number in sorted(spelled)), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for, with U+FFFD in place of bytes that are not UTF-8."""
        found = []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            part = ids[at:at + DECODED_AT_ONCE]
            starts, sizes = self.offsets[part], self.offsets[part + 1] - self.offsets[part]
            ends = np.cumsum(sizes)
            found.append(self.bytes[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes())
        return b"".join(found).decode("utf-8", "replace")


class _Remembered(dict):
    """Results of a function by its argument; starts afresh when full."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.function(key)
        return value


class BytePairEncoder:
    """Encodes texts with a byte-level vocabulary in the JSON format of the ``tokenizers`` library."""

    def __init__(self, spec: bytes):
        spec = json.loads(spec)
        to_bytes = _printed_bytes()
        ids = _token_ids(spec)
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._index_merges(ids, [[ids[half.translate(to_bytes)] for half in pair] for pair in spec["model"]["merges"]])
        self._index_tokens(ids)
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.known_pieces = _Remembered(self._encode_piece)

    def _index_merges(self, ids: dict[str, int], merges: list[list[int]]) -> None:
        names = {number: token for token, number in ids.items()}
        self.ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        # What stands at the edges of a token while it is being merged: each part with the rank of the merge that
        # takes it up. The token itself stays.
        self.first_parts = {number: [(number, inf)] for number in names}
        self.last_parts = {number: [(number, inf)] for number in names}
        self.reached = {token for token in ids if len(token) == 1}
        for rank, (left, right) in enumerate(merges):
            whole = ids[names[left] + names[right]]
            self.first_parts[whole] += [(part, min(end, rank)) for part, end in self.first_parts[left]]
            self.last_parts[whole] += [(part, min(end, rank)) for part, end in self.last_parts[right]]
            if names[left] in self.reached and names[right] in self.reached and self._fits(left, right, rank):
                self.reached.add(names[whole])

    def _index_tokens(self, ids: dict[str, int]) -> None:
        self.tokens = {token: ids[token] for token in self.reached}
        self.matcher = ahocorasick.Automaton()
        self.size, self.shorter = {}, {}
        for token, number in self.tokens.items():
            self.matcher.add_word(token, number)
            self.size[number] = len(token)
            self.shorter[number] = next(
                (self.tokens[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in self.tokens), None)
        self.matcher.make_automaton()

    def _fits(self, left: int, right: int, before: float = inf) -> bool:
        """Whether merging keeps two tokens apart: no merge ranked under ``before`` joins parts that meet between them.

        Goes back in time from the whole tokens, taking apart whichever was merged last. Equal merges run from the
        left, so of two by the same rule the right one is the later.
        """
        ranks, lasts, firsts = self.ranks, self.last_parts[left], self.first_parts[right]
        (a, a_end), (b, b_end) = lasts[0], firsts[0]
        i = j = 1
        while True:
            rank = ranks.get((a, b))
            if rank is not None and rank < a_end and rank < before and rank <= b_end:
                return False
            if j < len(firsts) and (i == len(lasts) or firsts[j][1] >= lasts[i][1]):
                b, b_end = firsts[j]
                j += 1
            elif i < len(lasts):
                a, a_end = lasts[i]
                i += 1
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of the tokens of a piece as 32-bit numbers in one string of bytes."""
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if data in self.tokens:
            return pack("i", self.tokens[data])
        longest = [None] * (len(data) + 1)
        for last, token in self.matcher.iter(data):  # by end, so a longer match replaces a shorter one
            longest[last + 1 - self.size[token]] = token
        found: list[int] = []
        closed, at, token = set(), 0, longest[0]
        while at < len(data):
            while token is not None and (
                    at + self.size[token] in closed or found and not self.fits(found[-1], token)):
                token = self.shorter[token]
            if token is None:  # no token leads on from here
                closed.add(at)
                token = found.pop()
                at -= self.size[token]
            else:
                found.append(token)
                at += self.size[token]
                token = longest[at]
        return array("i", found).tobytes()

    def _pieces(self, text: str) -> Iterator[bytes]:
        at = 0
        for marker in self.cut.finditer(text):
            yield from map(self.known_pieces.__getitem__, SPLIT.findall(text, at, marker.start()))
            yield pack("i", self.special[marker.group()])
            at = marker.end()
        yield from map(self.known_pieces.__getitem__, SPLIT.findall(text[at:] if at else text))

    def encode(self, text: str) -> np.ndarray:
        """Ids of the tokens of ``text``; markers such as ``<|endoftext|>`` are one token each."""
        return np.frombuffer(b"".join(self._pieces(text)), dtype=np.int32)


@lru_cache(maxsize=1)
def _encoder(spec: bytes) -> BytePairEncoder:
    return BytePairEncoder(spec)


@lru_cache(maxsize=1)
def _decoder(spec: bytes) -> TokenDecoder:
    return TokenDecoder(spec)


class Vocabulary:
    """A tokenizer file that the driver has read and sends along; workers build encoder and decoder once.

    ``path`` is by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names. Functions that run on the
    workers can use ``encoder`` and ``decoder``, so that ids they only summarise never leave the worker.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
            self._spec = spark.sparkContext.broadcast(file.read())

    def encoder(self) -> BytePairEncoder:
        return _encoder(self._spec.value)

    def decoder(self) -> TokenDecoder:
        return _decoder(self._spec.value)

    def encode(self, text: Column) -> Column:
        """Array of the ids of a text. Null counts as an empty text, which has none; long texts are encoded whole."""
        @F.pandas_udf("array<int>")
        def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.encoder().encode(text) for text in texts], dtype=object)

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text that an array of ids stands for; null counts as an empty array."""
        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series([self.decoder().decode(row) for row in rows], dtype=object)

        return decoded(F.coalesce(ids, F.array().cast("array<int>")))
