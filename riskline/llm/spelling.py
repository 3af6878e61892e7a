"""Grouping spelling variants: words of a corpus one letter apart, and the usual form of each."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.tables import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "a-zÀ-ÿ"
#: Words whose index one task builds, about. More words make more tasks.
WORDS_PER_INDEX = 50_000


def _suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of the text from there on, as far as ``depth`` symbols; doubles what is sorted."""
    rank, sorted_to = text.astype(np.int64), 1
    while True:
        later = np.concatenate([rank[sorted_to:] + 1, np.zeros(min(sorted_to, len(rank)), dtype=np.int64)])
        both = rank * (len(text) + 1) + later
        order = np.argsort(both, kind="stable")
        sorted_to *= 2
        if sorted_to >= depth:
            return order
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.diff(both[order], prepend=both[order[0]]) != 0)


class WordIndex:
    """FM-index over distinct words with a delimiter around each, searched for many words at once.

    A pattern's occurrences are an interval of ranks in the sorted suffixes. Putting a symbol in front of the pattern
    maps both ends of the interval to new ranks, found by binary search among the (symbol, rank) pairs of the symbols
    that come before the suffixes.
    """

    def __init__(self, words: Sequence[str]):
        symbols = np.frombuffer(f"\0{chr(0).join(words)}\0".encode("utf-32-le"), dtype=np.uint32)
        letters, text = np.unique(symbols, return_inverse=True)
        self.letters, self.text = range(1, len(letters)), text.astype(np.int64)
        self.delimiters = np.flatnonzero(text == 0)
        order = _suffix_order(self.text, int(np.diff(self.delimiters).max()) + 3)
        before = self.text[order - 1]
        rows = np.argsort(before, kind="stable")
        self.base = len(text) + 1
        self.steps = before[rows] * self.base + rows
        self.word_at = np.cumsum(text == 0)[order] - 1

    def _put_before(self, symbol, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = symbol * self.base
        return np.searchsorted(self.steps, start + low), np.searchsorted(self.steps, start + high)

    def near(self, asked: np.ndarray) -> np.ndarray:
        """Pairs (asked word, word one edit away) of word numbers, where the edit spares the asked word's last half.

        Matches that half exactly from its end, then goes on to the start with one letter inserted, deleted or
        replaced. Some pairs come more than once.
        """
        end = self.delimiters[asked + 1]
        size = end - self.delimiters[asked] - 1
        low, high = self._put_before(0, np.zeros_like(asked), np.full_like(asked, len(self.text)))
        matched, searches = 0, [np.empty((4, 0), dtype=np.int64)]
        while True:
            shared = high - low > 1  # an interval of one holds the asked word alone
            asked, end, size, low, high = (x[shared] for x in (asked, end, size, low, high))
            if not len(asked):
                return self._finish(*np.concatenate(searches, axis=1))
            free = matched >= size // 2
            searches += self._edited(matched, *(x[free] for x in (asked, end, size, low, high)))
            more = matched < size
            asked, end, size, low, high = (x[more] for x in (asked, end, size, low, high))
            matched += 1
            low, high = self._put_before(self.text[end - matched], low, high)

    def _edited(self, matched: int, asked, end, size, low, high) -> list[np.ndarray]:
        """Searches (asked word, position of its next symbol, low, high) with one edit after ``matched`` symbols."""
        here = end - matched - 1
        inner = matched < size
        searches = [np.stack([asked, here - 1, low, high])[:, inner]]
        for letter in self.letters:
            new_low, new_high = self._put_before(letter, low, high)
            hit = new_low < new_high
            searches.append(np.stack([asked, here, new_low, new_high])[:, hit])
            hit &= inner & (self.text[here] != letter)
            searches.append(np.stack([asked, here - 1, new_low, new_high])[:, hit])
        return searches

    def _finish(self, asked, here, low, high) -> np.ndarray:
        """Match the rest of each asked word and the delimiter before it."""
        found = [np.empty((2, 0), dtype=np.int64)]
        while len(asked):
            symbol = self.text[here]
            low, high = self._put_before(symbol, low, high)
            ended = (symbol == 0) & (low < high)
            found.append(np.stack([asked[ended], self.word_at[low[ended]]]))
            more = (symbol != 0) & (low < high)
            asked, here, low, high = asked[more], here[more] - 1, low[more], high[more]
        return np.concatenate(found, axis=1)


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    words = rows.groupby("word")["asks"].any()
    pairs = np.unique(WordIndex(words.index).near(np.flatnonzero(words.to_numpy())), axis=1)
    names = words.index.to_numpy()
    return pd.DataFrame({"mirrored": rows["mirrored"].iloc[0], "word": names[pairs[0]], "near": names[pairs[1]]})


def similar_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` in which one code point is inserted, deleted or replaced; both ways round.

    ``words`` has distinct, non-null strings in a column ``word``, none with a NUL character; it is counted and read
    again, so it should be a stored table.

    An edit spares the first or the last half of a word. Each word is searched for once as it is and once mirrored,
    among the words that share the half that then stands last; a hash of that half and of the length asked for deals
    the words out, so the words one task indexes stay few however many there are.
    """
    tasks = 1 + words.count() // WORDS_PER_INDEX
    faces = words.select(F.inline(F.array(
        F.struct(F.lit(False).alias("mirrored"), F.col("word")),
        F.struct(F.lit(True).alias("mirrored"), F.reverse("word").alias("word")))))
    size = F.length("word")
    dealt = (
        faces.select("*", F.explode(F.array(size - 1, size, size + 1)).alias("asked"))
        .select("mirrored", "word", (F.col("asked") == size).alias("asks"),
                F.pmod(F.xxhash64("asked", F.expr("right(word, asked div 2)")), F.lit(tasks)).alias("task"))
    )
    found = dealt.groupBy("mirrored", "task").applyInPandas(_search, "mirrored boolean, word string, near string")
    turned = [F.when(F.col("mirrored"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    return found.select(*turned).distinct()


def _roots(links: DataFrame) -> DataFrame:
    """Follow ``root`` from each ``word`` to the end; every round doubles the links followed."""
    roots = stored(links, "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        roots = stored(roots.select("word", "root").join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its number ``n`` of occurrences, for runs of Latin letters with A-Z in lower case."""
    text = F.translate(F.col(text_col), CAPITALS, CAPITALS.lower())
    return (
        docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), 0)).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_count)
    )


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_count: int = 5,
                      dominance: int = 5) -> DataFrame:
    """The usual form of each word: the most frequent word one letter away, if ``dominance`` times as frequent.

    Returns ``word``, ``form`` (null if there is none), ``root`` (where following forms ends; the word itself without
    a form), ``n`` occurrences, ``n_near`` words one letter away and ``form_n`` of the form. Of equally frequent
    neighbours, the first in code-point order counts. Words of fewer than ``min_length`` letters or ``min_count``
    occurrences take no part. Every occurrence counts, in repeated rows too; null texts have no words, and without
    words the result is empty.
    """
    counts = stored(count_words(docs, text_col, min_length, min_count), "words")
    neighbours = counts.select(F.col("word").alias("near"), (-F.col("n")).alias("order"))
    best = similar_words(counts).join(neighbours, "near").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("order", "near")).alias("best"))
    usual = -F.col("best.order") >= dominance * F.col("n")
    forms = stored(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
