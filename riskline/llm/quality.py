"""Rejecting documents by simple text rules and by n-gram perplexity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskline.llm.ngrams import NgramModel, count_ngrams, count_parts, fit_probabilities
from riskline.llm.tables import stored

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts in ``MEASURES``: words are runs without ASCII white space.

    ``n_dup_lines`` are lines with a word that equal an earlier line;
    ``n_repeat_words`` are the words covered by three-word windows that occur
    at least twice in the text.
    """
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, covered = Counter(windows), 0
        for k, window in enumerate(windows):
            if times[window] > 1:
                repeated += k + 3 - max(k, covered)
                covered = k + 3
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def with_bits(rows: DataFrame) -> DataFrame:
    """``rows`` with ``bits``, the cross-entropy per character of ``text`` under a model counted over all rows.

    A model too large for one broadcast is applied part by part, and the
    results of the parts are added up for each row.
    """
    probabilities = stored(fit_probabilities(count_ngrams(rows)), "ngram-model")
    parts = count_parts(probabilities)

    def bits(part: int) -> Column:
        model = rows.sparkSession.sparkContext.broadcast(NgramModel(probabilities, part, parts))

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series(model.value.bits_per_character(texts))

        return score("text").alias("bits")

    if parts == 1:
        return rows.select("*", bits(0))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "quality-texts")
    scored = [stored(rows.select("row", bits(part)), "quality-bits") for part in range(parts)]
    return rows.join(reduce(DataFrame.union, scored).groupBy("row").agg(F.sum("bits").alias("bits")), "row").drop("row")


def assess_quality(docs: DataFrame, width: float = 3.0, min_words: int = 50, max_repeat_share: float = 0.5,
                   carry: Sequence[str] | None = None, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Text measures, perplexity and verdict of every document.

    A document fails the base rules with fewer than ``min_words`` words, or
    with more than ``max_repeat_share`` of them in repeated three-word windows.
    The others are judged by ``bits``, the base-2 logarithm of their perplexity
    per character under a modified Kneser-Ney model counted over all
    documents. Each language has a band: its middle half, widened on both
    sides by ``width`` times its range. Text below the band is boilerplate,
    text above it is noise.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default), the
    five counts, ``bits``, ``lower``, ``upper``, ``base_failed`` and ``kept``.
    Null text counts as empty and fails the base rules. Documents with null
    language form a group of their own. Repeated rows are judged alike.
    """
    names = docs.columns if carry is None else carry
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("doc"), F.col(lang_col).alias("lang"),
                       F.col(text_col).alias("text"))

    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[c.split()[0] for c in MEASURES.split(", ")],
                            dtype="int64")

    measured = stored(
        with_bits(rows).withColumn("found", measures("text")).select("doc", "lang", "found.*", "bits")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))),
        "quality")
    quarters = F.percentile_approx("bits", [0.25, 0.75], 10_000)
    bands = (
        measured.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(quarters.alias("q"))
        .withColumn("margin", (F.col("q")[1] - F.col("q")[0]) * width)
        .select("band_lang", (F.col("q")[0] - F.col("margin")).alias("lower"),
                (F.col("q")[1] + F.col("margin")).alias("upper")))
    inside = F.col("bits").between(F.col("lower"), F.col("upper"))
    return (
        measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False)))
        .drop("lang", "band_lang")
    )


def keep_good_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``assess_quality`` keeps, with the same columns."""
    return assess_quality(docs, **options).where("kept").select("doc.*")
