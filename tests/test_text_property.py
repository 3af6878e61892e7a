"""Text parsing and label normalisation agree with plain Python versions on generated text."""

import math
import re

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from riskline.functions.text import normalize_label, parse_decimal_text

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_parse(text):
    if text is None or text == "N/A":
        return None
    core = text.strip(" ")
    if DECIMAL.fullmatch(core):
        return float(core)
    return float("nan") if core == "NaN" else None


def python_normalize(label):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", label.strip(" \t\n\x0b\f\r")).lower()


numeric_like = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(str),
    st.integers(-10 ** 6, 10 ** 6).map(str),
    st.sampled_from(["N/A", "NaN", "nan", "Infinity", "27,5", "-", "", " 31.2 ", "1d", "+1.5", ".5", "1.",
                     "1e3", "0x10", "n/a", "unknown", " 2.5e-1 "]),
    st.text(alphabet=" 0123456789.eE+-NaI/", max_size=8))
labels = st.text(alphabet=st.sampled_from(list("aBcÉé Ü\t\n smoked")), min_size=1, max_size=12)


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b or math.isclose(a, b, rel_tol=1e-15)
    return a == b


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.one_of(st.none(), numeric_like), min_size=1, max_size=80))
def test_bmi_parse_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_decimal_text(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert _eq(got[i], python_parse(t)), (t, got[i])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(labels, min_size=1, max_size=80))
def test_label_normalisation_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(values)], "i int, t string")
    got = {r["i"]: r["n"] for r in df.select("i", normalize_label(F.col("t")).alias("n")).collect()}
    for i, t in enumerate(values):
        assert got[i] == python_normalize(t), (t, got[i])
