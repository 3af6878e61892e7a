"""How much a forest relies on each of its inputs."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, functions as F

from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators import metrics as M
from riskline.operators.ordering import number_rows
from riskline.schemas import CATEGORIES, FLAGS, NUMERIC

INPUTS = [*NUMERIC, *FLAGS, *CATEGORIES]


def input_importance(rows: DataFrame, state: PipelineModel, forest: RandomForestClassificationModel,
                     seed: int = 42) -> DataFrame:
    """What the forest loses when one input's values are exchanged among the rows, for each input.

    ``rows`` hold the inputs and ``stroke``. Its skill is the mean of recall and specificity. The rows are numbered once
    in a random order; the k-th input is then taken from the row k places on, so one join and one pass of the forest
    serve all inputs, and no task needs to hold a whole column.
    """
    shuffled = number_rows(rows.select("stroke", *INPUTS).withColumn("draw", F.rand(seed)), [F.col("draw")], "place")
    total = shuffled.count()
    exchanged = F.explode(F.array(*[F.lit(k) for k in range(len(INPUTS) + 1)])).alias("exchanged")
    own = shuffled.select("*", exchanged).withColumn(
        "giver", (F.col("place") - 1 + F.col("exchanged")) % F.lit(max(total, 1)) + 1)
    givers = shuffled.select(F.col("place").alias("giver"), F.struct(*INPUTS).alias("given"))
    mixed = own.join(givers, "giver").select("stroke", "exchanged", *[
        F.when(F.col("exchanged") == k, F.col("given")[name]).otherwise(F.col(name)).alias(name)
        for k, name in enumerate(INPUTS, 1)])
    scored = rf.score(forest, feat.apply_state(state, mixed).select("stroke", "exchanged", "features"))
    skills = M.confusion(scored, by=["exchanged"]).select(
        "exchanged", ((M.recall() + M.specificity()) / 2).alias("skill"))
    names = rows.sparkSession.createDataFrame(list(enumerate(INPUTS, 1)), "exchanged int, input string")
    untouched = skills.where("exchanged = 0").select("skill")
    return (
        names.join(skills.withColumnRenamed("skill", "shuffled_skill"), "exchanged", "left")
        .join(F.broadcast(untouched), F.lit(True), "left")  # one row at most
        .select("input", "skill", "shuffled_skill", (F.col("skill") - F.col("shuffled_skill")).alias("loss")))
