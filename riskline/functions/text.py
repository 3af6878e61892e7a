"""Text parsing and normalisation expressions."""

from pyspark.sql import Column, functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal_text(text: Column, sentinels=("N/A",)) -> Column:
    """Read numeric text as a double without ever failing the job.

    A value equal to one of ``sentinels`` is null. Otherwise the text, with
    surrounding spaces removed, is read when it is a plain decimal number or
    exactly ``NaN``; anything else (``27,5``, ``-``, ``''``, ``unknown``) is
    null. The decimal check runs before the cast, so the cast cannot raise
    under ANSI mode and Java-only spellings such as ``1d`` are not accepted.
    """
    trimmed = F.trim(text)
    is_sentinel = F.lit(False)
    for s in sentinels:
        is_sentinel = is_sentinel | (text == F.lit(s))
    return (F.when(is_sentinel, F.lit(None).cast("double"))
            .when(trimmed.rlike(DECIMAL_NUMBER), trimmed.cast("double"))
            .when(trimmed == F.lit("NaN"), F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))


def is_missing(c: Column) -> Column:
    """True for null or NaN."""
    return c.isNull() | F.isnan(c)


def normalize_label(label: Column) -> Column:
    """Trim white space, collapse inner runs to one space and lower-case."""
    trimmed = F.regexp_replace(label, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))
