"""The model's feature state: BMI imputation, label indexes, one-hot encodings, scaling.

The state is one MLlib ``PipelineModel`` fitted on the kept records and saved
once; batch preparation, the featurizing stream and the scoring stream all
load and apply the same stages, so the three paths cannot drift apart.

Feature layout::

    [z(age), z(avg_glucose_level), z(bmi), hypertension, heart_disease,
     smoking one-hot (K_smoking), gender one-hot (K_gender)]

Labels are ranked by descending count, ties in code-point order; a null or
unseen label takes index K and encodes as all zeros.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (Imputer, ImputerModel, OneHotEncoder, StandardScaler, StandardScalerModel, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType

from riskline.functions.text import is_missing, parse_decimal_text
from riskline.operators.forest import ONE_HOT
from riskline.operators.reshape import melt
from riskline.schemas import CATEGORIES, FLAGS, NUMERIC

_FILLED_BMI = "bmi_filled"


def usable():
    """Condition for rows the feature assembly can take: numerics and flags present."""
    return (~is_missing(F.col("age")) & ~is_missing(F.col("avg_glucose_level"))
            & F.col("hypertension").isNotNull() & F.col("heart_disease").isNotNull())


def split_usable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept rows (with BMI parsed) and the raw rows to quarantine."""
    ok = usable()
    kept = records.where(ok).withColumn("bmi", parse_decimal_text(F.col("bmi")))
    return kept, records.where(~F.coalesce(ok, F.lit(False)))


def _encoders(categories: list[str]) -> list:
    """Unfitted indexer and one-hot encoder of the given categories, if there are any."""
    if not categories:
        return []
    indexes, encodings = ([f"{c}_{kind}" for c in categories] for kind in ("idx", "enc"))
    return [StringIndexer(inputCols=categories, outputCols=indexes, handleInvalid="keep",
                          stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCols=indexes, outputCols=encodings, dropLast=True)]


def _labelled(rows: DataFrame, categories: list[str], **more) -> tuple[list[str], dict]:
    """The categories that have a label in some row, and the values of further aggregates over the same pass."""
    found = rows.agg(*[F.max(F.col(c).isNotNull()).alias(c) for c in categories],
                     *[value.alias(name) for name, value in more.items()]).first().asDict()
    return [c for c in categories if found[c]], found


def _with_unlabelled(encoded: DataFrame, categories: list[str]) -> DataFrame:
    """Add index 0 and an encoding of width 0 for categories that had no label when the encoders were fitted."""
    for c in categories:
        if f"{c}_enc" not in encoded.columns:
            encoded = encoded.withColumns({f"{c}_idx": F.lit(0.0),
                                           f"{c}_enc": array_to_vector(F.array().cast("array<double>"))})
    return encoded


def feature_pipeline(categories: list[str] = CATEGORIES) -> Pipeline:
    """Unfitted stages: imputer, indexers, encoders, numeric assembly, scaler, final assembly.

    ``categories`` are those that have labels; the encoders cannot be fitted on others.
    """
    return Pipeline(stages=[
        Imputer(inputCols=["bmi"], outputCols=[_FILLED_BMI], strategy="mean"),
        *_encoders(categories),
        VectorAssembler(inputCols=["age", "avg_glucose_level", _FILLED_BMI], outputCol="num_features"),
        StandardScaler(inputCol="num_features", outputCol="scaled_num_features", withMean=True, withStd=True),
        VectorAssembler(inputCols=["scaled_num_features", *FLAGS, *[f"{c}_enc" for c in categories]],
                        outputCol="features"),
    ])


def fit_state(kept: DataFrame, persist: bool = True) -> PipelineModel:
    """Fit the feature state on kept rows; fails clearly when BMI has no known value.

    Fitting reads the rows once per stage (imputer, indexers, scaler). With
    ``persist`` only the seven model inputs are persisted, on memory and
    disk, for the duration of the fit; pass ``persist=False`` when the caller
    has already persisted the rows.
    """
    inputs = kept.select(*NUMERIC, *FLAGS, *CATEGORIES)
    if persist:
        inputs = inputs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labelled, found = _labelled(inputs, CATEGORIES, known_bmi=F.max(~is_missing(F.col("bmi"))))
        if not found["known_bmi"]:
            raise ValueError("cannot impute bmi: no kept row has a known value")
        return feature_pipeline(labelled).fit(inputs)
    finally:
        if persist:
            inputs.unpersist()


def save_state(state: PipelineModel, path: str) -> None:
    """Save the fitted state, replacing an earlier one."""
    state.write().overwrite().save(path)


def load_state(path: str) -> PipelineModel:
    """Load a saved feature state."""
    return PipelineModel.load(path)


def _stage(state: PipelineModel, kind: type):
    return next((stage for stage in state.stages if isinstance(stage, kind)), None)


def encode_and_scale(state: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply every stage but the final assembly: indexes, one-hots and scaled numerics.

    Rows must already have non-missing numerics (the imputer then changes
    nothing). Flags may be null because they are not assembled here. MLlib's
    lists of all labels do not stay on the columns, because every file that is
    written with them would repeat the lists.
    """
    encoded = _with_unlabelled(PipelineModel(stages=state.stages[:-1]).transform(rows), CATEGORIES)
    for c, labels in vocabulary(state).items():
        encoded = encoded.withColumns({
            f"{c}_idx": F.col(f"{c}_idx").alias(f"{c}_idx", metadata={"ml_attr": {"type": "nominal"}}),
            f"{c}_enc": F.col(f"{c}_enc").alias(f"{c}_enc", metadata={"ml_attr": {"num_attrs": len(labels)}})})
    return encoded


def apply_state(state: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the whole state; rows need non-null flags and age and glucose.

    The features carry the widths of their one-hot blocks as metadata, in place of MLlib's name for every slot: those
    names repeat all labels, in each file that the features are written to.
    """
    widths = [len(labels) for labels in vocabulary(state).values()]
    size = len(NUMERIC) + len(FLAGS) + sum(widths)
    features = F.col("features").alias("features", metadata={"ml_attr": {"num_attrs": size}, ONE_HOT: widths})
    return state.transform(rows).withColumns({"bmi": F.col(_FILLED_BMI), "features": features}).drop(_FILLED_BMI)


def as_arrays(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace vector columns by ``array<double>`` columns; arrays stay."""
    for c in columns:
        if not isinstance(df.schema[c].dataType, ArrayType):
            df = df.withColumn(c, vector_to_array(F.col(c)))
    return df


def state_table(spark: SparkSession, state: PipelineModel) -> DataFrame:
    """The fitted values as (kind, column, label, value) rows.

    The state is small (a mean, six moments and the label vocabularies), so
    it is read from the fitted stages and turned into a DataFrame.
    """
    scaler = _stage(state, StandardScalerModel)
    surrogate = _stage(state, ImputerModel).surrogateDF.first()["bmi"]
    rows = [("impute_mean", "bmi", "", float(surrogate))]
    for i, c in enumerate(NUMERIC):
        rows.append(("scale_mean", c, "", float(scaler.mean[i])))
        rows.append(("scale_stddev", c, "", float(scaler.std[i])))
    for c, labels in vocabulary(state).items():
        rows += [("label", c, lab, float(i)) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "kind string, column string, label string, value double")


def vocabulary(state: PipelineModel) -> dict[str, list[str]]:
    """Fitted labels per category, in index order."""
    indexer = _stage(state, StringIndexerModel)
    return dict.fromkeys(CATEGORIES, []) | (dict(zip(indexer.getInputCols(), indexer.labelsArray)) if indexer else {})


def scale_mean(state: PipelineModel, column: str) -> float:
    """The fitted scaling mean of one numeric column."""
    scaler = _stage(state, StandardScalerModel)
    return float(scaler.mean[NUMERIC.index(column)])


def category_index(records: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """Label vocabulary over all rows: (column, label, rows, idx), ranked by count.

    One grouped count over the stacked label columns, then ranking within
    each column of the aggregated (small) vocabulary.
    """
    counts = (melt(records, columns).where(F.col("label").isNotNull())
              .groupBy("column", "label").agg(F.count("*").alias("rows")))
    rank = Window.partitionBy("column").orderBy(F.desc("rows"), F.asc("label"))
    return counts.withColumn("idx", (F.row_number().over(rank) - 1).cast("int"))


def one_hot_all_rows(records: DataFrame, columns: list[str] = CATEGORIES) -> DataFrame:
    """One-hot arrays of each record's labels over the vocabulary fitted on all rows."""
    encoders = Pipeline(stages=_encoders(_labelled(records, columns)[0]))
    encoded = _with_unlabelled(encoders.fit(records).transform(records), columns)
    return as_arrays(encoded, [f"{c}_enc" for c in columns])


def standardize(records: DataFrame, columns: list[str] = NUMERIC,
                names: list[str] = ("age_z", "glucose_z", "bmi_z")) -> DataFrame:
    """z-scores of age, glucose and parsed BMI over rows where all three are known.

    Means and sample deviations come from one aggregate (six numbers to the
    driver); a zero or undefined deviation gives z = 0.
    """
    parsed = records.withColumn("bmi", parse_decimal_text(F.col("bmi")))
    complete = F.lit(True)
    for c in columns:
        complete = complete & ~is_missing(F.col(c))
    rows = parsed.where(complete)
    stats = rows.agg(*[F.avg(c).alias(f"{c}__m") for c in columns],
                     *[F.stddev_samp(c).alias(f"{c}__s") for c in columns]).first()
    out = []
    for c in columns:
        m, s = stats[f"{c}__m"], stats[f"{c}__s"]
        if m is None or s is None or s == 0 or s != s:
            out.append(F.lit(0.0))
        else:
            out.append((F.col(c) - F.lit(m)) / F.lit(s))
    return rows.select("patient_id", *[z.alias(n) for z, n in zip(out, names)])
