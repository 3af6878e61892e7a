"""Toxic documents by compression distance.

Two zstandard dictionaries are trained on labelled text: one on words that
only toxic documents repeat, one on words that only ordinary documents repeat.
A word that compresses better with the toxic dictionary speaks against a text.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DICTIONARY_BYTES = 8000
SEGMENT_BYTES = 64
LEVEL = 13
SAMPLE_WORDS = 8
LEAST_DOCUMENTS = 4
THRESHOLDS = (4, 5, 6, 7, 8, 10)
REMEMBERED_WORDS = 600_000
#: Starts every window and is in both dictionaries, so that even short windows are compressed.
LEAD = random.Random(9).randbytes(32)


def _wide(text: str) -> bytes:
    """Two bytes a character: a match of a few letters then pays for itself."""
    return text.encode("utf-16-le", "surrogatepass")


def _dictionary(words: list[str]) -> bytes:
    """Content of a dictionary trained on ``words``, or the words themselves if they are too few to train on."""
    samples = [_wide(f" {'  '.join(words[k:k + SAMPLE_WORDS])} ") for k in range(0, len(words), SAMPLE_WORDS)]
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=SEGMENT_BYTES, d=8).as_bytes()
        return trained[-DICTIONARY_BYTES * 9 // 10:]
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class CompressionClassifier:
    """Toxicity from the compressed lengths of a text's words under two dictionaries."""

    def __init__(self, texts: Iterable[str | None], toxic: Iterable[int], seed: int = 5):
        """Train dictionaries on two thirds of the texts and calibrate the thresholds on the rest."""
        shuffler = random.Random(seed)
        docs = [((text or "").lower().split(), int(label)) for text, label in zip(texts, toxic)]
        shuffler.shuffle(docs)
        cut = len(docs) * 2 // 3
        spread = [Counter(w for words, label in docs[:cut] if label == side for w in set(words)) for side in (0, 1)]
        self.dictionaries = []
        for side in (0, 1):
            own = [w for words, label in docs[:cut] if label == side for w in words
                   if w not in spread[1 - side] and spread[side][w] >= LEAST_DOCUMENTS]
            shuffler.shuffle(own)
            self.dictionaries.append(LEAD + _dictionary(own) + LEAD)
        self._compressors, self._gains = None, {}
        self.mean, self.scale, self.weights = np.zeros(1), np.ones(1), None
        labels = np.array([label for _, label in docs[cut:]], dtype=float)
        if 0 < labels.sum() < len(labels):
            self._calibrate(np.array([self._summary(words) for words, _ in docs[cut:]]), labels)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_compressors": None, "_gains": {}}

    def _gain(self, word: str) -> int:
        """How many bytes shorter the word is with the toxic dictionary than with the ordinary one."""
        if self._compressors is None:
            self._compressors = []
            for content in self.dictionaries:
                data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=LEVEL)
                self._compressors.append(zstandard.ZstdCompressor(
                    level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False))
        window = LEAD + _wide(f" {word} ")
        ordinary, toxic = (len(c.compress(window)) for c in self._compressors)
        return ordinary - toxic

    def _summary(self, words: list[str]) -> list[float]:
        """Share of words that gain each threshold, the largest gain, and the number of words."""
        gains = np.empty(len(words) or 1)
        gains[0] = 0
        for k, word in enumerate(words):
            gain = self._gains.get(word)
            if gain is None:
                if len(self._gains) >= REMEMBERED_WORDS:
                    self._gains.clear()
                gain = self._gains[word] = self._gain(word)
            gains[k] = gain
        return [*(np.sqrt((gains >= t).mean()) for t in THRESHOLDS), gains.max(), np.log(len(gains))]

    def _calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Weigh the thresholds by logistic regression, both labels counting the same."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = np.column_stack([(features - self.mean) / self.scale, np.ones(len(features))])
        balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        self.weights = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ self.weights))
            slope = x.T @ (balance * (labels - p)) - self.weights
            curve = (x * (balance * p * (1 - p))[:, None]).T @ x + np.eye(x.shape[1])
            self.weights += np.linalg.solve(curve, slope)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic, were both kinds equally common; 0 if a label was missing in training."""
        if self.weights is None:
            return 0.0
        features = (np.array(self._summary((text or "").lower().split())) - self.mean) / self.scale
        return float(1 / (1 + np.exp(-(features @ self.weights[:-1] + self.weights[-1]))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 3000, max_ordinary: int = 6000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> CompressionClassifier:
    """Fit a classifier on at most ``max_toxic`` and ``max_ordinary`` labelled documents, chosen by hashed id.

    ``labels`` has the ids and labels to learn from; null ones are left out, and repeated ones count once. The sample
    is drawn from it alone, so only the texts drawn are ever moved. It is the same in every run over the same rows.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic")).distinct()
    drawn = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("id")).limit(most)
             for label, most in ((1, max_toxic), (0, max_ordinary))]
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(drawn[0].union(drawn[1])), "id")
        .orderBy(F.desc("toxic"), F.xxhash64("id"), F.xxhash64("text"))
        .select("text", "toxic").toArrow().to_pandas()
    )
    return CompressionClassifier(sample["text"], sample["toxic"])


def toxicity(text: Column, classifier: CompressionClassifier) -> Column:
    """The classifier's score of a text column, between 0 and 1; null texts are scored as empty ones."""
    @F.pandas_udf("double")
    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([classifier.score(t) for t in texts], dtype="float64")

    return batches(text)
