"""A character n-gram language model with modified Kneser-Ney smoothing, counted by Spark.

An n-gram is packed into one 64-bit number, twelve bits a character, so its
context and its shorter forms are bit shifts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskline.llm.tables import stored

ORDER = 5
SYMBOL_BITS = 12
PLAIN_SYMBOLS = 3072
SLOT_BITS = 20
PAIR = (1 << (2 * SYMBOL_BITS)) - 1
PART_ENTRIES = 1 << 23
CHARS_AT_ONCE = 1 << 20


def pack_ngrams(text: str, order: int = ORDER) -> Iterator[np.ndarray]:
    """The n-gram that ends at each character, in chunks; the text is preceded by empty symbols.

    Characters below U+0C00 are symbols of their own, others share 1,024 symbols.
    """
    context = np.zeros(order - 1, dtype=np.uint64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        codes = np.frombuffer(text[at:at + CHARS_AT_ONCE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        symbols = np.where(codes < PLAIN_SYMBOLS, codes, PLAIN_SYMBOLS + codes % 1021).astype(np.uint64)
        symbols = np.concatenate((context, symbols))
        context = symbols[len(symbols) - order + 1:]
        packed = symbols[:len(symbols) - order + 1].copy()
        for k in range(1, order):
            packed <<= np.uint64(SYMBOL_BITS)
            packed |= symbols[k:len(symbols) - order + 1 + k]
        yield packed


def in_blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams of many texts with the position of the text each belongs to, about a million at a time."""
    grams, owners, held = [], [], 0
    for k, text in enumerate(texts):
        for packed in pack_ngrams(text or ""):
            grams.append(packed)
            owners.append(np.full(len(packed), k, dtype=np.int64))
            held += len(packed)
            if held >= CHARS_AT_ONCE:
                yield np.concatenate(grams), np.concatenate(owners)
                grams, owners, held = [], [], 0
    if held:
        yield np.concatenate(grams), np.concatenate(owners)


def slots(keys: np.ndarray) -> np.ndarray:
    """Hash packed n-grams to ``2**SLOT_BITS`` slots."""
    mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``count`` over the column ``text``: every character of every text counts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grams, _ in in_blocks(batch["text"]):
                found, counts = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"gram": found.astype(np.int64), "count": counts})

    return texts.select("text").mapInPandas(count, "gram long, count long").groupBy("gram").agg(
        F.sum("count").alias("count"))


def _discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and 3 or more (Chen and Goodman, 1998)."""
    n = tuple(counts.agg(*[F.count(F.when(F.col("count") == k, 1)) for k in (1, 2, 3, 4)]).first())
    if 0 in n:
        return [0.5, 0.75, 1.0]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3)]


def _suffix(gram: Column, order: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << (SYMBOL_BITS * order)) - 1))


def fit_probabilities(counts: DataFrame) -> DataFrame:
    """Log probabilities and back-off weights of all counted n-grams and their shorter forms.

    Returns ``order``, ``key`` and ``value``: for a positive order the natural
    log probability of the n-gram's last character after the others; for a
    negative one the log weight with which that context defers to a shorter
    one. Shorter forms are counted by the number of different characters that
    precede them.
    """
    levels = {ORDER: stored(counts, "ngram-counts")}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = stored(
            levels[n + 1].groupBy(_suffix(F.col("gram"), n).alias("gram")).agg(F.count("*").alias("count")),
            "ngram-counts")
    uniform = 1.0 / (levels[1].count() + 1)
    tables, shorter = [], None
    for n in range(1, ORDER + 1):
        taken = F.element_at(F.array(*map(F.lit, _discounts(levels[n]))), F.least("count", F.lit(3)).cast("int"))
        same = Window.partitionBy("context")
        rows = (
            levels[n].withColumn("context", F.shiftright("gram", SYMBOL_BITS)).withColumn("taken", taken)
            .withColumn("total", F.sum("count").over(same))
            .withColumn("deferred", F.sum("taken").over(same) / F.col("total")))
        if shorter is None:
            rows = rows.withColumn("below", F.lit(uniform))
        else:
            rows = rows.withColumn("suffix", _suffix(F.col("gram"), n - 1)).join(shorter, "suffix")
        rows = stored(rows.select(
            "gram", "context", "deferred",
            ((F.col("count") - F.col("taken")) / F.col("total") + F.col("deferred") * F.col("below")).alias("p")),
            "ngram-levels")
        shorter = rows.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        tables.append(rows.select(F.lit(n).alias("order"), F.col("gram").alias("key"), F.ln("p").alias("value")))
        tables.append(rows.select(F.lit(-n), "context", F.ln("deferred")).distinct())
    return reduce(DataFrame.union, tables)


def count_parts(probabilities: DataFrame) -> int:
    """In how many parts a model is used, so that each has about ``PART_ENTRIES`` entries.

    The number is odd, so that both characters of a pair decide on its part.
    """
    return probabilities.count() // PART_ENTRIES | 1


class NgramModel:
    """One part of the model: the n-grams of each order as a sorted array, with their values beside it.

    All that is looked up for a character shares the two characters before it,
    so n-grams are dealt to parts by that pair; those too short to hold it are
    in every part. The results of all parts add up to those of the whole model.
    """

    def __init__(self, probabilities: DataFrame, part: int = 0, parts: int = 1):
        self.part, self.parts, self.orders = part, parts, {}
        order, key = F.col("order"), F.col("key")
        pair = F.when(order >= 3, F.shiftright(key, SYMBOL_BITS)).when(order <= -3, key).bitwiseAND(F.lit(PAIR))
        here = probabilities.where(F.coalesce(pair % parts == part, F.lit(True)))
        for n in (*range(-ORDER, 0), *range(1, ORDER + 1)):
            rows = here.where(order == n).select("key", F.col("value").cast("float")).toArrow()
            keys, values = rows["key"].to_numpy().astype(np.uint64), rows["value"].to_numpy()
            by_key = np.argsort(keys)
            self.orders[n] = keys[by_key], values[by_key]
        self.unknown = -float(np.log(len(self.orders[1][0]) + 1))

    def _find(self, order: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = self.orders[order]
        if not len(known):
            return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.float32)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, values[at]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log probability of the last character of each packed n-gram, backing off where it is unseen.

        It is 0 for n-grams that belong to another part.
        """
        result = np.zeros(len(grams), dtype=np.float32)
        pairs = (grams >> np.uint64(SYMBOL_BITS)) & np.uint64(PAIR)
        open_at = np.flatnonzero(pairs % np.uint64(self.parts) == self.part)
        for n in range(ORDER, 0, -1):
            keys = grams[open_at] & np.uint64((1 << (SYMBOL_BITS * n)) - 1)
            found, values = self._find(n, keys)
            result[open_at[found]] += values[found]
            open_at, keys = open_at[~found], keys[~found]
            if not len(open_at):
                return result
            seen, weights = self._find(-n, keys >> np.uint64(SYMBOL_BITS))
            result[open_at] += np.where(seen, weights, 0)
        result[open_at] += self.unknown
        return result

    def bits_per_character(self, texts: Iterable[str | None]) -> np.ndarray:
        """Cross-entropy of each text, the base-2 logarithm of its perplexity; NaN for empty texts."""
        texts = list(texts)
        total = np.zeros(len(texts))
        for grams, owners in in_blocks(texts):
            total += np.bincount(owners, weights=self.log_probabilities(grams), minlength=len(texts))
        lengths = np.array([len(t or "") for t in texts], dtype=float)
        return np.divide(-total / np.log(2), lengths, out=np.full(len(texts), np.nan), where=lengths > 0)
