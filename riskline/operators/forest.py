"""Class weighting, the keyed split, and the random forest classifier.

MLlib's forest holds every slot of every row while it learns, also the zeros. Label vocabularies grow with the records,
so one-hot slots would make that grow with the square of the data. A category with more labels than the forest has bins
is therefore given to it as a few nominal codes, which still tell all labels apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql import types as T

#: Key of the features' metadata with the widths of the one-hot blocks at their end.
ONE_HOT = "one_hot"
BINS = 32
#: Rows that one task holds while a forest learns.
ROWS_PER_TASK = 200_000
#: Trees deeper than this are faster to train with the node of each row kept, which takes memory.
DEEP = 5


def as_vector(df: DataFrame, column: str):
    """The column as an MLlib vector: arrays are converted, vectors kept (sparse stays sparse)."""
    if isinstance(df.schema[column].dataType, T.ArrayType):
        return array_to_vector(F.col(column))
    return F.col(column)


def _codes(label, width: int) -> list:
    """Nominal codes below ``BINS`` of a label's rank among ``width`` labels; a null rank is that of no label.

    The first code names the most frequent labels; for all others it is the last value, and the further codes are the
    digits of their rank.
    """
    rank = F.coalesce(label, F.lit(width))
    rest, codes, left = F.greatest(rank - (BINS - 1), F.lit(0)), [F.least(rank, F.lit(BINS - 1))], width - (BINS - 1)
    while left > 0:
        codes.append(rest % BINS)
        rest, left = F.floor(rest / BINS), left // BINS
    return codes


def forest_inputs(df: DataFrame, features: str = "features") -> DataFrame:
    """Replace ``features`` by the vector that forests learn from: equal to it unless a category has many labels."""
    widths = df.schema[features].metadata.get(ONE_HOT, [])
    vector = as_vector(df, features)
    if not sum(widths):  # no label at all
        return df.withColumn(features, vector)
    plain = df.schema[features].metadata["ml_attr"]["num_attrs"] - sum(widths)
    if max(widths) <= BINS:
        attributes = {"numeric": [{"idx": k} for k in range(plain)],
                      "binary": [{"idx": plain + k} for k in range(sum(widths))]}
        return df.withColumn(features, vector.alias(features, metadata={
            "ml_attr": {"attrs": attributes, "num_attrs": plain + sum(widths)}}))

    parts = F.unwrap_udt(vector)  # indices are null in dense vectors
    slots = F.coalesce(parts["indices"], F.sequence(F.lit(0), F.size(parts["values"]) - 1))
    filled = F.filter(F.arrays_zip(slots.alias("slot"), parts["values"].alias("value")), lambda e: e["value"] != 0)
    rows = df.withColumn("_filled", F.when(F.col(features).isNotNull(), filled))

    def first(start: int, width: int, field: str):
        inside = F.filter("_filled", lambda e: (e["slot"] >= start) & (e["slot"] < start + width))
        return F.get(inside, F.lit(0))[field]

    inputs, nominal, start = [F.coalesce(first(k, 1, "value"), F.lit(0.0)) for k in range(plain)], [], plain
    for width in widths:
        codes = _codes(first(start, width, "slot") - start, width)
        nominal += [{"idx": len(inputs) + k, "num_vals": BINS} for k in range(len(codes))]
        inputs += [code.cast("double") for code in codes]
        start += width
    attributes = {"numeric": [{"idx": k} for k in range(plain)], "nominal": nominal}
    return rows.withColumn(features, array_to_vector(F.array(*inputs)).alias(features, metadata={
        "ml_attr": {"attrs": attributes, "num_attrs": len(inputs)}})).drop("_filled")


def class_counts(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Rows per class over rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count("*").alias("rows"))


def balance_weights(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Per class present: rows and weight N / (2 * N_class)."""
    counts = class_counts(df, label)
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("weight", total / (2.0 * F.col("rows")))


def weight_column(df: DataFrame, label: str = "stroke") -> tuple[DataFrame, dict]:
    """Attach ``weight`` to rows with a 0/1 label; both classes must be present.

    Only the two class counts return to the driver; the weights enter the
    plan as literals, so no join is needed.
    """
    used = df.where(F.col(label).isin(0, 1))
    counts = {int(r[label]): int(r["rows"]) for r in class_counts(df, label).collect()}
    missing = [c for c in (0, 1) if counts.get(c, 0) == 0]
    if missing:
        raise ValueError(f"cannot weight classes: no training row has {label} = {missing[0]}")
    n = sum(counts.values())
    weights = {c: n / (2.0 * k) for c, k in counts.items()}
    weighted = used.withColumn(
        "weight", F.when(F.col(label) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0])))
    return weighted, {c: (counts[c], weights[c]) for c in (0, 1)}


def train(rows: DataFrame, label: str = "stroke", features: str = "features",
          weight: str = "weight", trees: int = 100, seed: int = 42, max_depth: int = 5) -> RandomForestClassificationModel:
    """Fit a weighted random forest; other settings stay at MLlib's defaults.

    Rows that need several tasks are sorted by their features there, so that rows that follow each other pass through
    the same nodes, whose statistics are then at hand. Deep trees also remember the node that each row has reached.
    """
    data = forest_inputs(rows.select(F.col(features).alias("features"), F.col(label).cast("double").alias("label"),
                                     F.col(weight).alias("weight")))
    tasks = -(-data.count() // ROWS_PER_TASK)
    if tasks > 1:
        data = data.repartition(max(tasks, data.sparkSession.sparkContext.defaultParallelism)) \
            .sortWithinPartitions(vector_to_array(F.col("features")))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight",
                                    numTrees=trees, seed=seed, maxDepth=max_depth, maxBins=BINS,
                                    cacheNodeIds=max_depth > DEEP)
    return forest.fit(data)


def ranking_quality(scores: DataFrame, label: str = "stroke", score: str = "probability") -> float:
    """The chance that a row of class 1 has a higher score than one of class 0, equal scores counting half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, numBins=0)
    return evaluator.evaluate(scores)


def forests_at_once(rows: int, cores: int, most: int) -> int:
    """How many forests can learn from ``rows`` rows side by side when each core holds ``ROWS_PER_TASK`` of them."""
    return max(1, min(most, cores * ROWS_PER_TASK // max(1, rows)))


def cross_validate(rows: DataFrame, depths: Sequence[int], folds: int, fold: str = "fold", label: str = "stroke",
                   trees: int = 100, seed: int = 42, parallel: int = 4) -> list[tuple]:
    """How well forests of each depth rank the fold that they did not learn from.

    Returns ``(depth, fold, rows learned from, rows scored, quality)`` for every depth and fold; the quality is None
    where either part lacks a class. Up to ``parallel`` forests are trained at a time, fewer where the cores could not
    hold the rows of so many.
    """
    rows = forest_inputs(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = {(r[fold], r[label]): r["count"] for r in rows.groupBy(fold, label).count().collect()}

        def assess(task: tuple[int, int]) -> tuple:
            depth, held = task
            scored = [counts.get((held, c), 0) for c in (0, 1)]
            learned = [sum(n for (_, c), n in counts.items() if c == k) - scored[k] for k in (0, 1)]
            quality = None
            if min(*scored, *learned) > 0:
                weighted, _ = weight_column(rows.where(F.col(fold) != held), label)
                model = train(weighted, label, trees=trees, seed=seed, max_depth=depth)
                quality = ranking_quality(score(model, rows.where(F.col(fold) == held).select(label, "features")), label)
            return depth, held, sum(learned), sum(scored), quality

        cores = rows.sparkSession.sparkContext.defaultParallelism
        with ThreadPoolExecutor(forests_at_once(sum(counts.values()), cores, parallel)) as pool:
            return list(pool.map(assess, [(depth, held) for depth in depths for held in range(folds)]))
    finally:
        rows.unpersist()


def best_depth(results: list[tuple]) -> int | None:
    """The depth with the highest mean quality in the results of ``cross_validate``, the smaller one of equals."""
    qualities: dict[int, list[float]] = {}
    for depth, _, _, _, quality in results:
        if quality is not None:
            qualities.setdefault(depth, []).append(quality)
    return min(qualities, key=lambda depth: (-sum(qualities[depth]) / len(qualities[depth]), depth), default=None)


def save_forest(model: RandomForestClassificationModel, path: str) -> None:
    """Save the forest, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_forest(path: str) -> RandomForestClassificationModel:
    """Load a saved forest."""
    return RandomForestClassificationModel.load(path)


def predict(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """The rows with the forest's ``probability`` and ``prediction``; their ``features`` become its inputs."""
    size = rows.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    inputs = rows if size == model.numFeatures else forest_inputs(rows)
    return model.setFeaturesCol("features").transform(inputs)


def score(model: RandomForestClassificationModel, rows: DataFrame, features: str = "features",
          keep: list[str] | None = None) -> DataFrame:
    """Class-1 probability and predicted class for rows with a vector or array feature column."""
    keep = keep if keep is not None else [c for c in rows.columns if c != features]
    scored = predict(model, rows.select(*keep, F.col(features).alias("features")))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability"),
                         F.col("prediction"))
