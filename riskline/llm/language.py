"""Languages of a document as a mixture inferred from character trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.ngrams import SLOT_BITS, in_blocks, slots

GRAM = 3
BINS = 1 << 16
STEPS = 12
MOST_LANGUAGES = 3
PENALTY = 2.0
UNKNOWN = "und"


def _bins(grams: np.ndarray) -> np.ndarray:
    return (slots(grams & np.uint64((1 << (12 * GRAM)) - 1)) >> (SLOT_BITS - 16)).astype(np.int64)


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageMixture:
    """Trigram likelihoods per language, and the mixture that explains a text best."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has ``lang``, ``bin`` and ``count``."""
        self.languages = sorted(counts["lang"].unique())
        table = np.full((BINS, len(self.languages)), 0.1)
        table[counts["bin"], np.searchsorted(self.languages, counts["lang"])] += counts["count"]
        self.likelihoods = (table / table.sum(axis=0) if len(self.languages) else table).astype(np.float32)

    def _shares(self, owners: np.ndarray, weights: np.ndarray, likely: np.ndarray,
                allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expectation-maximisation of every text's language shares, and the log likelihood they reach."""
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        shares = (allowed / allowed.sum(axis=1, keepdims=True)).astype(np.float32)
        total = np.add.reduceat(weights, starts)[:, None]
        for _ in range(STEPS):
            joint = likely * shares[owners]
            joint *= (weights / joint.sum(axis=1))[:, None]
            shares = np.add.reduceat(joint, starts, axis=0) / total
        fit = np.add.reduceat(weights * np.log((likely * shares[owners]).sum(axis=1)), starts)
        return shares, fit

    def infer(self, texts: Iterable[str | None]) -> np.ndarray:
        """Language shares of each text (rows of zeros for texts without a letter).

        All languages compete first. Then the one, two and three strongest are
        fitted alone, and the set with the best log likelihood stays, less a
        penalty per language that grows with the log of the text's length.
        """
        texts = [t if _has_letter(t) else "" for t in texts]
        result = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return result
        bags = [(owners * BINS + _bins(grams)) for grams, owners in in_blocks(texts)]
        for keys in self._whole_texts(bags):
            found, counts = np.unique(keys, return_counts=True)
            present, owners = np.unique(found // BINS, return_inverse=True)
            weights = counts.astype(np.float32)
            likely = self.likelihoods[found % BINS]
            likely = likely / likely.max(axis=1, keepdims=True)
            lengths = np.bincount(owners, weights=weights)
            everything = np.ones((len(present), len(self.languages)), dtype=np.float32)
            shares, _ = self._shares(owners, weights, likely, everything)
            rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
            best = np.full(len(present), -np.inf)
            for size in range(1, min(MOST_LANGUAGES, len(self.languages)) + 1):
                shares, fit = self._shares(owners, weights, likely, (rank < size).astype(np.float32))
                fit = fit - PENALTY * size * np.log(lengths + 1)
                better = fit > best
                result[present[better]] = shares[better]
                best[better] = fit[better]
        return result

    @staticmethod
    def _whole_texts(bags: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Regroup blocks so that no text is split between two."""
        held: list[np.ndarray] = []
        for k, keys in enumerate(bags):
            held.append(keys)
            if k + 1 == len(bags) or keys[-1] // BINS != bags[k + 1][0] // BINS:
                yield np.concatenate(held)
                held = []


def fit_languages(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageMixture:
    """Count trigrams per language over all rows with a language.

    The result has at most 65,536 bins for each language, whatever the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, part in batch.groupby("lang"):
                total = np.zeros(BINS, dtype=np.int64)
                for grams, _ in in_blocks(part["text"]):
                    total += np.bincount(_bins(grams), minlength=BINS)
                seen = np.flatnonzero(total)
                yield pd.DataFrame({"lang": lang, "bin": seen, "count": total[seen]})

    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"),
                                                              F.col(text_col).alias("text"))
    return LanguageMixture(rows.mapInPandas(count, "lang string, bin int, count long")
                           .groupBy("lang", "bin").agg(F.sum("count").alias("count")).toArrow().to_pandas())


def languages(text: Column, model: LanguageMixture) -> Column:
    """Struct of ``lang`` (the largest share), ``score`` (that share) and ``shares`` (all above 0, by language).

    A null text, one without a letter, and any text when no language was
    learned are ``und`` with score 0 and no shares.
    """
    @F.pandas_udf("lang string, score double, shares map<string, double>")
    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            rows = []
            for shares in model.infer(texts):
                kept = {lang: float(s) for lang, s in zip(model.languages, shares) if s > 0}
                top = max(kept, key=kept.get, default=UNKNOWN)
                rows.append((top, min(kept.get(top, 0.0), 1.0), kept))
            yield pd.DataFrame(rows, columns=["lang", "score", "shares"])

    return batches(text)
