"""Edge cases on small tables built inside the tests.

All records, messages and log rows here are made up for the tests, including
the deliberately malformed JSON and invalid UTF-8 message values.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from riskline.functions.text import parse_decimal_text
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators import intake as I
from riskline.operators import records as rec
from riskline.operators import reports as R
from riskline.operators.ordering import number_rows
from riskline.schemas import PATIENT_RECORDS, PREDICTION_LOG, TOPIC_ROWS


def _records(spark, rows):
    full = []
    for r in rows:
        base = dict(patient_id=1, gender="Female", age=50.0, hypertension=0, heart_disease=0, ever_married="Yes",
                    work_type="private", residence_type="Urban", avg_glucose_level=100.0, bmi="25.0",
                    smoking_status="never smoked", stroke=0)
        base.update(r)
        full.append(tuple(base[f.name] for f in PATIENT_RECORDS.fields))
    return spark.createDataFrame(full, PATIENT_RECORDS)


def _messages(spark, values):
    ts = dt.datetime(2026, 9, 1)
    rows = [(None, v, "risk-intake", 0, i, ts, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_ROWS)


def test_bmi_text_parsing(spark):
    texts = ["abc", "N/A", "", " 2.5 ", "NaN", "Infinity", "27,5", "-", "N/a", "1d", "+1.5", ".5", "1.", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_text(F.col("t"))).collect()]
    expected = [None, None, None, 2.5, "nan", None, None, None, None, None, 1.5, 0.5, 1.0, 1000.0, None]
    got = ["nan" if isinstance(g, float) and math.isnan(g) else g for g in got]
    assert got == expected


def test_wire_coercion_defaults(spark):
    df = _records(spark, [dict(age=1.75), dict(age=-1.75), dict(age=float("nan"), avg_glucose_level=float("nan")),
                          dict(age=None, hypertension=None, heart_disease=None, avg_glucose_level=None, bmi=None,
                               smoking_status=None, gender=None)])
    rows = rec.to_wire(df).collect()
    assert [r["age"] for r in rows] == [1, -1, 0, 0]
    assert math.isnan(rows[2]["avg_glucose_level"])
    assert tuple(rows[3]) == (0, 0, 0, 0.0, "N/A", "unknown", "unknown")


def test_wire_json_round_trip_keeps_every_field(spark, odd_dir):
    from riskline.sources.tables import read_patient_records
    records = read_patient_records(spark, f"{odd_dir}/patient_records.parquet")
    coerced = rec.to_wire(records, keep=["patient_id"])
    encoded = rec.to_wire_json(records, keep=["patient_id"])
    decoded = I.decode(encoded, keep=["patient_id"])
    assert coerced.exceptAll(decoded).count() == 0
    assert decoded.exceptAll(coerced).count() == 0


def test_decoding_is_permissive_per_field(spark):
    values = [b'{"age": 6.5, "avg_glucose_level": 1, "bmi": 28.1, "gender": "F"}',
              b'{"age": "6", "hypertension": true, "avg_glucose_level": 2}',
              b'nope', b'[1, 2]', b'null', b'',
              b'{"gender": "Fe\xc3male", "age": 3}',
              b'{"AGE": 6, "Gender": "x"}',
              b'{"avg_glucose_level": NaN}', b'{"avg_glucose_level": "NaN"}',
              b'{"age": 2147483648, "heart_disease": -3}', None]
    rows = I.decode(_messages(spark, values)).orderBy("offset").collect()
    assert (rows[0]["age"], rows[0]["avg_glucose_level"], rows[0]["bmi"], rows[0]["gender"]) == (None, 1.0, "28.1", "F")
    assert (rows[1]["age"], rows[1]["hypertension"], rows[1]["avg_glucose_level"]) == (None, None, 2.0)
    for i in (2, 3, 4, 5, 6, 7, 11):
        assert all(rows[i][f] is None for f in ("age", "hypertension", "avg_glucose_level", "bmi", "gender")), i
    assert math.isnan(rows[8]["avg_glucose_level"])
    assert rows[9]["avg_glucose_level"] is None
    assert rows[10]["age"] is None and rows[10]["heart_disease"] == -3


def test_rejection_reasons_take_the_first_that_applies(spark):
    values = [b'{"age": 6\xff}', b'[1]', b'{"age": "6", "avg_glucose_level": 1, "bmi": "20"}',
              b'{"age": 6, "avg_glucose_level": 1, "bmi": "N/A", "hypertension": 0, "heart_disease": 0}',
              b'{"age": 6, "avg_glucose_level": 1, "bmi": "20", "hypertension": 0}',
              b'{"age": 6, "avg_glucose_level": 1, "bmi": "20", "hypertension": 0, "heart_disease": 1}', None]
    got = {r["offset"]: r["reason"] for r in I.rejection_reasons(_messages(spark, values)).collect()}
    assert got == {0: "not_utf8", 1: "not_object", 2: "bad_type", 3: "missing_value", 4: "missing_value",
                   6: "not_utf8"}


def test_imputation_uses_known_values_only(spark):
    df = _records(spark, [dict(patient_id=i, bmi=b) for i, b in enumerate(["1", "2", "NaN", None, "6"])])
    got = [r["bmi"] for r in rec.impute_bmi(df).orderBy("patient_id").collect()]
    assert got == [1.0, 2.0, 3.0, 3.0, 6.0]
    with pytest.raises(ValueError):
        rec.impute_bmi(_records(spark, [dict(bmi=None), dict(bmi="N/A")]))


def test_label_index_and_one_hot(spark):
    df = _records(spark, [dict(patient_id=i, gender=g) for i, g in enumerate(["b", "a", "c", "c", None])])
    idx = {r["label"]: r["idx"] for r in feat.category_index(df, ["gender"]).collect()}
    assert idx == {"c": 0, "a": 1, "b": 2}
    enc = {r["patient_id"]: r["gender_enc"] for r in feat.one_hot_all_rows(df, ["gender"]).collect()}
    assert enc == {0: [0.0, 0.0, 1.0], 1: [0.0, 1.0, 0.0], 2: [1.0, 0.0, 0.0], 3: [1.0, 0.0, 0.0],
                   4: [0.0, 0.0, 0.0]}


def test_standardize_and_constant_columns(spark):
    df = _records(spark, [dict(patient_id=i, age=a, avg_glucose_level=5.0) for i, a in enumerate([1.0, 2.0, 6.0])])
    rows = feat.standardize(df).orderBy("patient_id").collect()
    assert [round(r["age_z"], 4) for r in rows] == [-0.7559, -0.378, 1.1339]
    assert [r["glucose_z"] for r in rows] == [0.0, 0.0, 0.0]


def test_fitted_state_keeps_null_and_unseen_labels_apart(spark):
    kept, _ = feat.split_usable(_records(spark, [dict(patient_id=i, smoking_status=s, gender="Female")
                                                for i, s in enumerate(["Unknown", "Unknown", "smokes", None])]))
    state = feat.fit_state(kept)
    probe = _records(spark, [dict(smoking_status="unknown"), dict(smoking_status=None), dict(smoking_status="smokes")])
    parsed, _ = feat.split_usable(probe)
    enc = [r["smoking_status_enc"] for r in feat.as_arrays(feat.apply_state(state, parsed), ["smoking_status_enc"]).collect()]
    assert enc == [[0.0, 0.0], [0.0, 0.0], [0.0, 1.0]]


def _log(spark, rows):
    full = []
    for r in rows:
        base = dict(age=50, hypertension=0, heart_disease=0, avg_glucose_level=100.0, bmi=25.0,
                    smoking_status="never smoked", gender="Female", prediction=0.0,
                    timestamp=dt.datetime(2026, 9, 1), stroke=0)
        base.update(r)
        full.append(tuple(base[f.name] for f in PREDICTION_LOG.fields))
    return spark.createDataFrame(full, PREDICTION_LOG)


def test_class_weights(spark):
    df = _records(spark, [dict(stroke=0)] * 8 + [dict(stroke=1)] * 2 + [dict(stroke=None)])
    got = {r["stroke"]: (r["rows"], r["weight"]) for r in rf.balance_weights(df).collect()}
    assert got == {0: (8, 0.625), 1: (2, 2.5)}
    with pytest.raises(ValueError):
        rf.weight_column(_records(spark, [dict(stroke=0)] * 3))


def test_cohort_bounds_and_empty_classes(spark):
    log = _log(spark, [dict(age=0), dict(age=100), dict(age=101), dict(age=None)])
    assert sorted(r["age"] for r in R.cohort(log).collect()) == [0, 100]
    kpi = R.kpis(R.cohort(log, classes=())).first()
    assert (kpi["predictions"], kpi["avg_risk_percent"], kpi["mean_age"]) == (0, None, None)


def test_latest_uses_the_tie_break(spark):
    rows = [dict(age=a) for a in range(11, 0, -1)]
    got = [(r["rank"], r["age"]) for r in R.latest(_log(spark, rows)).collect()]
    assert got == [(i, i) for i in range(1, 11)]


def test_row_numbering_covers_every_row_once(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", (F.col("id") * 7919) % 1000)
    numbered = number_rows(df, [F.col("k").desc(), F.col("id")], "pos").collect()
    assert sorted(r["pos"] for r in numbered) == list(range(1, 5001))
    ordered = [(r["k"], r["id"]) for r in sorted(numbered, key=lambda r: r["pos"])]
    assert ordered == sorted(ordered, key=lambda t: (-t[0], t[1]))


def test_keyed_split_is_disjoint_complete_and_partition_independent(spark, tables_dir):
    from riskline.sources.tables import read_patient_records
    records = read_patient_records(spark, f"{tables_dir}/patient_records.parquet")
    train, test = rec.split_train_test(records, key="patient_id")
    assert train.count() + test.count() == records.count()
    assert train.select("patient_id").intersect(test.select("patient_id")).count() == 0
    train2, _ = rec.split_train_test(records.repartition(13), key="patient_id")
    assert train.exceptAll(train2).count() == 0 and train2.exceptAll(train).count() == 0


def test_preview_respects_order(spark):
    df = spark.range(100).withColumn("v", 100 - F.col("id"))
    assert [r["v"] for r in rec.preview(df, ["v"], n=3, order_by=["v"]).collect()] == [1, 2, 3]
