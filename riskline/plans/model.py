"""Jobs of the model life cycle: prepare features, fit state, train, evaluate, score.

Preparing and training fit anew and save a new version; every other job loads
the latest one (see :mod:`riskline.plans.artifacts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskline.functions.text import is_missing, parse_decimal_text
from riskline.functions.wire import coerce_wire, decode_wire, encode_wire, wire_fields
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators import intake as I
from riskline.operators import metrics as M
from riskline.operators import profile, scoring
from riskline.operators.importance import input_importance
from riskline.operators.records import preview, with_holdout
from riskline.operators.reshape import melt
from riskline.plans import intake as intake_plans
from riskline.plans.artifacts import Artifacts, feature_rows, prepare, prepared, saved_forest, train, trained
from riskline.schemas import CATEGORIES, FEATURE_TABLE_COLUMNS, FLAGS, NUMERIC, WIRE_FIELDS
from riskline.sources.tables import read_patient_records, read_prediction_log, read_topic_capture, table_path
from riskline.sources.versions import finish_version, new_version


def _feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_rows(spark, tables_dir, prepared(spark, tables_dir))


def prepare_patient_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's feature table built from the raw records, features as arrays."""
    table = spark.read.parquet(prepare(spark, tables_dir).feature_table)
    return feat.as_arrays(table.select(*FEATURE_TABLE_COLUMNS), ["features"])


def fitted_feature_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted imputation mean, scaling moments and label indexes."""
    return feat.state_table(spark, feat.load_state(prepared(spark, tables_dir).state))


def profile_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the cleaned feature table."""
    table = _feature_table(spark, tables_dir).select(*FEATURE_TABLE_COLUMNS)
    return profile.profile_sections(table, NUMERIC, FLAGS, CATEGORIES)


def _labelled_split(table: DataFrame) -> DataFrame:
    return with_holdout(table.where(F.col("stroke").isin(0, 1)))


def holdout_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, strokes and stroke rate on each side of the keyed split."""
    side = F.when(F.col("holdout"), F.lit("holdout")).otherwise(F.lit("train"))
    return (_labelled_split(_feature_table(spark, tables_dir)).groupBy(side.alias("side"))
            .agg(F.count("*").alias("rows"), F.count_if(F.col("stroke") == 1).alias("strokes"))
            .withColumn("stroke_rate", F.col("strokes") / F.col("rows")))


def train_stroke_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the weighted forest; rows and weight per training class."""
    _, rows = train(spark, tables_dir)
    return spark.createDataFrame(rows, "stroke int, rows bigint, weight double")


def _holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    art = trained(spark, tables_dir)
    return _scored_holdout(spark, tables_dir, art)


def _scored_holdout(spark: SparkSession, tables_dir: str, art: Artifacts) -> DataFrame:
    rows = _labelled_split(feature_rows(spark, tables_dir, art)).where("holdout")
    return rf.score(rf.load_forest(art.forest), rows.select("patient_id", "stroke", "features"))


def assess_saved_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the forest that was saved last does on the hold-out share of these records.

    One row: the ``version``, its ``training_rows``, ``holdout_rows``, ``recall`` and ``specificity``. Nothing is
    fitted, so after retraining, or from another application, versions can be compared on the same rows.
    """
    art = saved_forest(spark, tables_dir)
    if art is None:
        raise FileNotFoundError("no forest has been saved yet")
    trained_on = spark.read.parquet(art.training_classes).agg(F.sum("rows").alias("training_rows"))
    return trained_on.crossJoin(M.confusion(_scored_holdout(spark, tables_dir, art))).select(
        F.lit(art.version).alias("version"), "training_rows", F.col("rows").alias("holdout_rows"),
        M.recall().alias("recall"), M.specificity().alias("specificity"))


def forest_input_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the saved forest loses on the hold-out when one of its inputs is exchanged among the rows."""
    art = trained(spark, tables_dir)
    rows = _labelled_split(feature_rows(spark, tables_dir, art)).where("holdout")
    return input_importance(rows, feat.load_state(art.state), rf.load_forest(art.forest))


def tune_stroke_forest(spark: SparkSession, tables_dir: str, depths: Sequence[int] = (3, 5, 8), folds: int = 4) -> DataFrame:
    """Cross-validate the depth of the forest on the training rows, by folds of the patients.

    A forest of the best depth is trained on all of these rows and saved under ``tuned`` beside the forests in use,
    which stay. ``auc`` is the chance that a stroke row of the fold ranks above another row.
    """
    art = prepared(spark, tables_dir)
    rows = _labelled_split(feature_rows(spark, tables_dir, art)).where("not holdout").select(
        "stroke", "features", (F.col("bucket") % folds).cast("int").alias("fold"))
    results = rf.cross_validate(rows, depths, folds)
    chosen = rf.best_depth(results)
    if chosen is not None:
        version = new_version(spark, f"{art.root}/tuned", f"depth{chosen}")
        rf.save_forest(rf.train(rf.weight_column(rows)[0], max_depth=chosen), f"{version}/forest")
        finish_version(spark, version)
    return spark.createDataFrame([(*result, result[0] == chosen) for result in results],
                                 "max_depth int, fold int, trained_rows bigint, scored_rows bigint, auc double, chosen boolean")


def holdout_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, recall, specificity and precision on the hold-out at each probability threshold in percent."""
    return M.threshold_curve(_holdout_scores(spark, tables_dir))


def forest_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every hold-out record."""
    return _holdout_scores(spark, tables_dir).select("patient_id", "stroke", "probability", "prediction")


def evaluate_stroke_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five metrics of the saved forest on the hold-out share."""
    return M.metrics_table(_holdout_scores(spark, tables_dir))


def holdout_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed stroke rate against predicted probability, per probability decile of the hold-out.

    A well calibrated forest has stroke rates that rise with the decile; the
    class weights push probabilities up, so the rates sit below the decile
    midpoints.
    """
    scores = _holdout_scores(spark, tables_dir)
    decile = F.least(F.floor(F.col("probability") * 10), F.lit(9)).cast("int")
    return (scores.groupBy(decile.alias("decile"))
            .agg(F.count("*").alias("rows"), F.avg("probability").alias("mean_probability"),
                 F.avg(F.col("stroke").cast("double")).alias("stroke_rate")))


def score_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability and predicted class of every prepared record."""
    art = trained(spark, tables_dir)
    rows = feature_rows(spark, tables_dir, art).select("patient_id", "features")
    return rf.score(rf.load_forest(art.forest), rows).select("patient_id", "probability", "prediction")


def rescore_prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction log with the class that the forest saved last gives each row now."""
    art = trained(spark, tables_dir)
    log = read_prediction_log(spark, table_path(tables_dir, "prediction_log"))
    return scoring.rescore(log, feat.load_state(art.state), rf.load_forest(art.forest))


def preview_patient_records(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """``n`` records as stored and ``n`` as cleaned for the model, for a check by eye."""
    same = ["age", "hypertension", "heart_disease", "avg_glucose_level"]
    before = read_patient_records(spark, table_path(tables_dir, "patient_records")).select(
        F.lit("before").alias("stage"), *same, F.col("bmi").alias("bmi_text"), F.lit(None).cast("double").alias("bmi"),
        *CATEGORIES)
    after = _feature_table(spark, tables_dir).select(
        F.lit("after").alias("stage"), *same, F.lit(None).cast("string").alias("bmi_text"), "bmi", *CATEGORIES)
    return preview(before, before.columns, n).union(preview(after, after.columns, n))


def _capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_topic_capture(spark, table_path(tables_dir, "intake_messages"))


def message_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final feature vector of every scorable intake message."""
    state = feat.load_state(prepared(spark, tables_dir).state)
    rows = I.scorable(I.decode_capture(_capture(spark, tables_dir)))
    return feat.as_arrays(feat.apply_state(state, rows), ["features"]).select(
        "topic", "partition", "offset", "features")


def unseen_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded messages whose smoking status or gender is null or outside the vocabulary."""
    state_rows = fitted_feature_state(spark, tables_dir).where(F.col("kind") == "label") \
        .select("column", "label")
    rows = I.fill_smoking(I.complete_numerics(I.decode_capture(_capture(spark, tables_dir))))
    labels = melt(rows, CATEGORIES)
    unseen = labels.join(state_rows, ["column", "label"], "left_anti")
    return unseen.groupBy("column", "label").agg(F.count("*").alias("messages"))


def glucose_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of scorable message numerics against the training glucose mean."""
    state = feat.load_state(prepared(spark, tables_dir).state)
    return I.daily_numeric_means(_capture(spark, tables_dir), feat.scale_mean(state, "avg_glucose_level"))


def batch_stream_feature_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which records get different features after publishing and stream decoding.

    Once the state is fitted both paths are row-wise, so they run side by
    side in one pass: each record is encoded as its JSON message and decoded
    again into a struct carried beside it; the batch features are computed
    from the record, then the decoded fields go through the same state. No
    join is needed to pair the two results.
    """
    state = feat.load_state(prepared(spark, tables_dir).state)
    records = read_patient_records(spark, table_path(tables_dir, "patient_records"))
    return feature_parity(state, records)


def feature_parity(state, records: DataFrame) -> DataFrame:
    """``patient_id``, ``in_stream`` and the sorted names of inputs whose slots differ."""
    fields = coerce_wire({n: F.col(n) for n in WIRE_FIELDS})
    msg = records.select("*", encode_wire(fields).alias("_value"))
    msg = msg.select("*", decode_wire(F.col("_value")).alias("_w"))
    paired = msg.select(*records.columns, F.struct(*wire_fields(F.col("_w"), F.col("_value"))).alias("_s"))

    batch = paired.withColumn("bmi", parse_decimal_text(F.col("bmi"))).where(feat.usable())
    with_batch = feat.apply_state(state, batch).select(
        "patient_id", vector_to_array(F.col("features")).alias("_fb"), "_s")

    s = F.col("_s")
    s_bmi = parse_decimal_text(s["bmi"])
    in_stream = (~is_missing(s["age"]) & ~is_missing(s["avg_glucose_level"]) & ~is_missing(s_bmi)
                 & s["hypertension"].isNotNull() & s["heart_disease"].isNotNull())
    stream_inputs = with_batch.select(
        "patient_id", "_fb", in_stream.alias("in_stream"),
        F.when(in_stream, s["age"]).otherwise(F.lit(0)).cast("double").alias("age"),
        F.when(in_stream, s["hypertension"]).otherwise(F.lit(0)).alias("hypertension"),
        F.when(in_stream, s["heart_disease"]).otherwise(F.lit(0)).alias("heart_disease"),
        F.when(in_stream, s["avg_glucose_level"]).otherwise(F.lit(0.0)).alias("avg_glucose_level"),
        F.when(in_stream, s_bmi).otherwise(F.lit(0.0)).alias("bmi"),
        F.coalesce(s["smoking_status"], F.lit("unknown")).alias("smoking_status"),
        s["gender"].alias("gender"))
    with_stream = feat.apply_state(state, stream_inputs).select(
        "patient_id", "in_stream", "_fb", vector_to_array(F.col("features")).alias("_fs"))

    vocab = feat.vocabulary(state)
    k_smoking, k_gender = len(vocab["smoking_status"]), len(vocab["gender"])
    slots = {"age": (1, 1), "avg_glucose_level": (2, 1), "bmi": (3, 1),
             "smoking_status": (6, k_smoking), "gender": (6 + k_smoking, k_gender)}
    checks = [F.when(F.slice("_fb", start, length) != F.slice("_fs", start, length), F.lit(name))
              for name, (start, length) in sorted(slots.items())]
    differing = F.when(F.col("in_stream"), F.array_compact(F.array(*checks))) \
        .otherwise(F.array().cast("array<string>"))
    return with_stream.select("patient_id", "in_stream", differing.alias("differing"))


_PARSED_BMI_SQL = """CASE WHEN bmi = 'N/A' THEN NULL
  WHEN regexp_full_match(trim(bmi), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(bmi) AS DOUBLE)
  WHEN trim(bmi) = 'NaN' THEN CAST('NaN' AS DOUBLE) END"""
# Kept rows with imputed BMI, the scaling moments and the label ranks, in DuckDB.
_STATE_CTES_SQL = f"""p AS (SELECT *, {_PARSED_BMI_SQL} AS bmi_num FROM patient_records),
k AS (SELECT * FROM p WHERE age IS NOT NULL AND NOT isnan(age) AND avg_glucose_level IS NOT NULL
      AND NOT isnan(avg_glucose_level) AND hypertension IS NOT NULL AND heart_disease IS NOT NULL),
im AS (SELECT avg(bmi_num) AS mean FROM k WHERE bmi_num IS NOT NULL AND NOT isnan(bmi_num)),
f AS (SELECT k.*, CASE WHEN bmi_num IS NULL OR isnan(bmi_num) THEN im.mean ELSE bmi_num END AS bmi_f FROM k, im),
s AS (SELECT avg(age) AS ma, stddev_samp(age) AS sa, avg(avg_glucose_level) AS mg, stddev_samp(avg_glucose_level) AS sg,
             avg(bmi_f) AS mb, stddev_samp(bmi_f) AS sb FROM f),
vs AS (SELECT smoking_status AS label, count(*) AS n,
         row_number() OVER (ORDER BY count(*) DESC, smoking_status COLLATE "C") - 1 AS idx
       FROM f WHERE smoking_status IS NOT NULL GROUP BY smoking_status),
vg AS (SELECT gender AS label, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, gender COLLATE "C") - 1 AS idx
       FROM f WHERE gender IS NOT NULL GROUP BY gender),
ks AS (SELECT count(*) AS k FROM vs), kg AS (SELECT count(*) AS k FROM vg)"""

FITTED_FEATURE_STATE_SQL = f"""WITH {_STATE_CTES_SQL}
SELECT 'impute_mean' AS kind, 'bmi' AS "column", '' AS label, mean AS value FROM im
UNION ALL SELECT 'scale_mean', 'age', '', ma FROM s UNION ALL SELECT 'scale_stddev', 'age', '', sa FROM s
UNION ALL SELECT 'scale_mean', 'avg_glucose_level', '', mg FROM s UNION ALL SELECT 'scale_stddev', 'avg_glucose_level', '', sg FROM s
UNION ALL SELECT 'scale_mean', 'bmi', '', mb FROM s UNION ALL SELECT 'scale_stddev', 'bmi', '', sb FROM s
UNION ALL SELECT 'label', 'smoking_status', label, idx FROM vs
UNION ALL SELECT 'label', 'gender', label, idx FROM vg"""

PREPARE_PATIENT_FEATURES_SQL = f"""WITH {_STATE_CTES_SQL}
SELECT [CASE WHEN coalesce(sa, 0) = 0 THEN 0 ELSE (age - ma) / sa END,
        CASE WHEN coalesce(sg, 0) = 0 THEN 0 ELSE (avg_glucose_level - mg) / sg END,
        CASE WHEN coalesce(sb, 0) = 0 THEN 0 ELSE (bmi_f - mb) / sb END,
        CAST(hypertension AS DOUBLE), CAST(heart_disease AS DOUBLE)]
       || list_transform(range(ks.k), lambda i: CASE WHEN i = vs.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
       || list_transform(range(kg.k), lambda i: CASE WHEN i = vg.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS features,
  stroke, age, hypertension, heart_disease, avg_glucose_level, bmi_f AS bmi, smoking_status, gender
FROM f LEFT JOIN vs ON f.smoking_status = vs.label LEFT JOIN vg ON f.gender = vg.label, s, ks, kg"""

PROFILE_CLEAN_RECORDS_SQL = f"""WITH {_STATE_CTES_SQL},
t AS (SELECT age, avg_glucose_level AS g, bmi_f AS bmi, hypertension, heart_disease, smoking_status, gender FROM f)
SELECT 'shape' AS section, 'table' AS subject, 'rows' AS measure, CAST(count(*) AS DOUBLE) AS value FROM t
UNION ALL SELECT 'shape', 'table', 'columns', 9
UNION ALL SELECT 'numeric', 'age', 'mean', avg(age) FROM t UNION ALL SELECT 'numeric', 'age', 'min', min(age) FROM t
UNION ALL SELECT 'numeric', 'age', 'max', max(age) FROM t UNION ALL SELECT 'numeric', 'age', 'stddev', stddev_samp(age) FROM t
UNION ALL SELECT 'numeric', 'avg_glucose_level', 'mean', avg(g) FROM t UNION ALL SELECT 'numeric', 'avg_glucose_level', 'min', min(g) FROM t
UNION ALL SELECT 'numeric', 'avg_glucose_level', 'max', max(g) FROM t UNION ALL SELECT 'numeric', 'avg_glucose_level', 'stddev', stddev_samp(g) FROM t
UNION ALL SELECT 'numeric', 'bmi', 'mean', avg(bmi) FROM t UNION ALL SELECT 'numeric', 'bmi', 'min', min(bmi) FROM t
UNION ALL SELECT 'numeric', 'bmi', 'max', max(bmi) FROM t UNION ALL SELECT 'numeric', 'bmi', 'stddev', stddev_samp(bmi) FROM t
UNION ALL SELECT 'flag', 'hypertension', 'count', count(*) FILTER (WHERE hypertension = 1) FROM t
UNION ALL SELECT 'flag', 'hypertension', 'percent', 100.0 * count(*) FILTER (WHERE hypertension = 1) / nullif(count(*), 0) FROM t
UNION ALL SELECT 'flag', 'heart_disease', 'count', count(*) FILTER (WHERE heart_disease = 1) FROM t
UNION ALL SELECT 'flag', 'heart_disease', 'percent', 100.0 * count(*) FILTER (WHERE heart_disease = 1) / nullif(count(*), 0) FROM t
UNION ALL SELECT 'category', CASE WHEN smoking_status IS NULL THEN 'smoking_status' ELSE 'smoking_status=' || smoking_status END,
  'count', count(*) FROM t GROUP BY smoking_status
UNION ALL SELECT 'category', CASE WHEN gender IS NULL THEN 'gender' ELSE 'gender=' || gender END, 'count', count(*) FROM t GROUP BY gender
UNION ALL SELECT 'missing', 'age', 'count', count(*) FILTER (WHERE age IS NULL) FROM t
UNION ALL SELECT 'missing', 'age', 'percent', 100.0 * count(*) FILTER (WHERE age IS NULL) / nullif(count(*), 0) FROM t
UNION ALL SELECT 'missing', 'avg_glucose_level', 'count', count(*) FILTER (WHERE g IS NULL) FROM t
UNION ALL SELECT 'missing', 'avg_glucose_level', 'percent', 100.0 * count(*) FILTER (WHERE g IS NULL) / nullif(count(*), 0) FROM t
UNION ALL SELECT 'missing', 'bmi', 'count', count(*) FILTER (WHERE bmi IS NULL) FROM t
UNION ALL SELECT 'missing', 'bmi', 'percent', 100.0 * count(*) FILTER (WHERE bmi IS NULL) / nullif(count(*), 0) FROM t"""

HOLDOUT_CLASS_BALANCE_SQL = f"""WITH {_STATE_CTES_SQL},
b AS (SELECT stroke, CAST(('0x' || substr(md5('42:' || CAST(patient_id AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 AS bucket
      FROM f WHERE stroke IN (0, 1))
SELECT CASE WHEN bucket >= 80 THEN 'holdout' ELSE 'train' END AS side, count(*) AS rows,
  count(*) FILTER (WHERE stroke = 1) AS strokes, count(*) FILTER (WHERE stroke = 1) / count(*) AS stroke_rate
FROM b GROUP BY 1"""


# Message featurization in DuckDB: complete decoded messages with the filled
# smoking status, encoded and scaled with the state fitted on the records.
_MESSAGE_CTES_SQL = f"""{_STATE_CTES_SQL},
m AS (SELECT * FROM ({intake_plans.COMPLETE_NUMERICS_SQL}) WHERE {intake_plans.COMPLETE_WHERE_SQL}),
x AS (SELECT topic, "partition", "offset", "timestamp", age, hypertension, heart_disease, avg_glucose_level,
             bmi_num AS bmi, coalesce(smoking_status, 'unknown') AS smoking_status, gender FROM m),
e AS (SELECT x.*, vs.idx AS si, vg.idx AS gi,
        list_transform(range(ks.k), lambda i: CASE WHEN i = vs.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS se,
        list_transform(range(kg.k), lambda i: CASE WHEN i = vg.idx THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END) AS ge,
        CASE WHEN coalesce(sa, 0) = 0 THEN 0 ELSE (x.age - ma) / sa END AS za,
        CASE WHEN coalesce(sg, 0) = 0 THEN 0 ELSE (x.avg_glucose_level - mg) / sg END AS zg,
        CASE WHEN coalesce(sb, 0) = 0 THEN 0 ELSE (x.bmi - mb) / sb END AS zb, ks.k AS k_s, kg.k AS k_g
      FROM x LEFT JOIN vs ON x.smoking_status = vs.label LEFT JOIN vg ON x.gender = vg.label, s, ks, kg)"""

FEATURIZE_INTAKE_STREAM_SQL = f"""WITH {_MESSAGE_CTES_SQL}
SELECT age, hypertension, heart_disease, avg_glucose_level, bmi, smoking_status, gender,
  CAST(coalesce(si, k_s) AS DOUBLE) AS smoking_status_idx, se AS smoking_status_enc,
  CAST(coalesce(gi, k_g) AS DOUBLE) AS gender_idx, ge AS gender_enc,
  [CAST(age AS DOUBLE), avg_glucose_level, bmi] AS num_features, [za, zg, zb] AS scaled_num_features
FROM e"""

MESSAGE_FEATURE_VECTORS_SQL = f"""WITH {_MESSAGE_CTES_SQL}
SELECT topic, "partition", "offset",
  [za, zg, zb, CAST(hypertension AS DOUBLE), CAST(heart_disease AS DOUBLE)] || se || ge AS features
FROM e WHERE hypertension IS NOT NULL AND heart_disease IS NOT NULL"""

UNSEEN_CATEGORY_COUNTS_SQL = f"""WITH {_MESSAGE_CTES_SQL}
SELECT 'smoking_status' AS "column", smoking_status AS label, count(*) AS messages FROM e WHERE si IS NULL GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*) FROM e WHERE gi IS NULL GROUP BY 2"""

GLUCOSE_DRIFT_BY_DAY_SQL = f"""WITH {_MESSAGE_CTES_SQL}
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS messages, avg(age) AS mean_age,
  avg(avg_glucose_level) AS mean_glucose, avg(bmi) AS mean_bmi, avg(avg_glucose_level) - any_value(mg) AS glucose_shift
FROM e, s GROUP BY 1"""

# Parity in DuckDB. Publishing then decoding returns the coerced wire fields,
# so for a kept record the stream path differs only where coercion changes a
# slot: a fractional age is truncated, and a null category becomes 'unknown'
# (which changes the encoding only when 'unknown' is a fitted label). The
# stream keeps the record when its parsed BMI is known (glucose and flags of
# kept records are always present).
BATCH_STREAM_FEATURE_PARITY_SQL = f"""WITH {_STATE_CTES_SQL}
SELECT patient_id, (bmi_num IS NOT NULL AND NOT isnan(bmi_num)) AS in_stream,
  CASE WHEN bmi_num IS NOT NULL AND NOT isnan(bmi_num) THEN list_sort(list_filter([
      CASE WHEN age <> trunc(age) THEN 'age' END,
      CASE WHEN gender IS NULL AND 'unknown' IN (SELECT label FROM vg) THEN 'gender' END,
      CASE WHEN smoking_status IS NULL AND 'unknown' IN (SELECT label FROM vs) THEN 'smoking_status' END],
    lambda x: x IS NOT NULL)) ELSE [] END AS differing
FROM f"""
