"""The message decoder agrees with a plain Python decoder on generated messages.

Every message below is made up for the test: generated JSON objects with
right and wrong field types, odd keys, and some values cut short or broken
into invalid UTF-8.
"""

import datetime as dt
import json
import math
import re

from hypothesis import HealthCheck, given, settings, strategies as st

from riskline.operators import intake as I
from riskline.schemas import TOPIC_ROWS

FIELDS = ["age", "hypertension", "heart_disease", "avg_glucose_level", "bmi", "smoking_status", "gender"]
INTS = {"age", "hypertension", "heart_disease"}


def python_decode(value):
    """The decoding rules written out in Python."""
    empty = {f: None for f in FIELDS}
    if value is None:
        return empty
    try:
        text = value.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for f in FIELDS:
        x = obj.get(f)
        if x is None:
            out[f] = None
        elif f in INTS:
            ok = isinstance(x, int) and not isinstance(x, bool) and -2 ** 31 <= x < 2 ** 31
            out[f] = x if ok else None
        elif f == "avg_glucose_level":
            out[f] = float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        else:
            out[f] = x if isinstance(x, str) else json.dumps(x, separators=(",", ":"), ensure_ascii=False)
    return out


scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-3_000_000_000, 3_000_000_000),
    st.integers(-5, 130).map(lambda i: i + 0.5), st.sampled_from([0.0, 27.9, 63.0, 105.25, -1.0]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12),
    st.sampled_from(["N/A", "Unknown", " unknown ", "Féminin", "54", "NaN"]))
values = st.one_of(scalars, st.lists(st.integers(0, 9), max_size=3),
                   st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 9), max_size=2))
keys = st.sampled_from(FIELDS + ["AGE", "Gender", "note", "schema_version"])
objects = st.dictionaries(keys, values, max_size=9)


def _encode(obj, how):
    text = json.dumps(obj, separators=(",", ":") if how % 2 else (", ", ": "), ensure_ascii=bool(how % 3))
    raw = text.encode("utf-8")
    if how == 7:
        return raw[: max(1, len(raw) // 2)]
    if how == 8:
        return raw[:1] + b"\xff" + raw[1:]
    return raw


messages = st.lists(st.tuples(objects, st.integers(0, 9)).map(lambda t: _encode(*t)), min_size=1, max_size=60)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(messages)
def test_decoder_matches_plain_python(spark, batch):
    ts = dt.datetime(2026, 9, 1)
    rows = [(None, v, "risk-intake", 0, i, ts, 0) for i, v in enumerate(batch)]
    decoded = {r["offset"]: r for r in I.decode(spark.createDataFrame(rows, TOPIC_ROWS)).collect()}
    for i, v in enumerate(batch):
        expected = python_decode(v)
        got = decoded[i]
        for f in FIELDS:
            assert _same(got[f], expected[f]), (v, f, got[f], expected[f])


def python_status(value, field):
    """valid, null_value, absent or wrong_type; None when the value is not a UTF-8 JSON object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (AttributeError, UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    if field not in obj:
        return "absent"
    if obj[field] is None:
        return "null_value"
    return "valid" if python_decode(value)[field] is not None else "wrong_type"


def python_reason(value):
    if value is None:
        return "not_utf8"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    if python_status(value, "age") is None:
        return "not_object"
    if any(python_status(value, f) == "wrong_type" for f in FIELDS):
        return "bad_type"
    d = python_decode(value)
    bmi = d["bmi"]
    parsed = None
    if bmi is not None and bmi != "N/A":
        core = bmi.strip(" ")
        if re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?", core):
            parsed = float(core)
        elif core == "NaN":
            parsed = float("nan")
    missing = (d["age"] is None or d["avg_glucose_level"] is None or math.isnan(d["avg_glucose_level"])
               or parsed is None or math.isnan(parsed) or d["hypertension"] is None or d["heart_disease"] is None)
    return "missing_value" if missing else None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(messages)
def test_field_status_and_reasons_match_plain_python(spark, batch):
    ts = dt.datetime(2026, 9, 1)
    rows = [(None, v, "risk-intake", 0, i, ts, 0) for i, v in enumerate(batch)]
    capture = spark.createDataFrame(rows, TOPIC_ROWS)
    statuses = {r["offset"]: r for r in I.field_statuses(capture).collect()}
    reasons = {r["offset"]: r["reason"] for r in I.rejection_reasons(capture).collect()}
    for i, v in enumerate(batch):
        for f in FIELDS:
            assert statuses[i][f"{f}__status"] == python_status(v, f), (v, f)
        assert reasons.get(i) == python_reason(v), v
