"""Operators over the scorer's own log: what was scored, how often and how late."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, functions as F

from riskline.functions.text import is_missing
from riskline.functions.time import utc_date
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators.intake import decode_capture, dedupe_capture, rejection_reasons, scorable
from riskline.schemas import CATEGORIES, FLAGS, MESSAGE_KEY, NUMERIC, WIRE_FIELDS

#: Sketches place a quantile within one part in so many of its true rank.
QUANTILE_ACCURACY = 10_000


def reconcile(capture: DataFrame, scored: DataFrame) -> DataFrame:
    """Every message that was not scored exactly once as it should be, with its first problem.

    ``not_captured``: scored, but not in the capture; ``unscorable``: scored although today's rules reject it;
    ``missed``: never scored; ``conflicting``: scored with different results; ``repeated``: stored more than once.
    Both logs are reduced to a row per message before they are joined, so repeats cost nothing there.
    """
    captured = rejection_reasons(capture, only_rejected=False).select(
        *MESSAGE_KEY, F.col("reason").isNull().alias("scorable"))
    stored = scored.groupBy(*MESSAGE_KEY).agg(
        F.count("*").alias("stored"), F.size(F.collect_set("prediction")).cast("long").alias("predictions"))
    scorable, is_stored = F.col("scorable"), F.col("stored").isNotNull()
    problem = (
        F.when(scorable.isNull(), "not_captured")
        .when(~scorable & is_stored, "unscorable")
        .when(scorable & ~is_stored, "missed")
        .when(scorable & (F.col("predictions") > 1), "conflicting")
        .when(scorable & (F.col("stored") > 1), "repeated"))
    return (
        captured.join(stored, MESSAGE_KEY, "full").withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(*MESSAGE_KEY, "problem", F.coalesce("stored", F.lit(0)).alias("stored"),
                F.coalesce("predictions", F.lit(0)).alias("predictions"))
    )


def missed_messages(capture: DataFrame, scored: DataFrame, state: PipelineModel,
                    forest: RandomForestClassificationModel) -> DataFrame:
    """Scorable messages that the scorer's log lacks, with their fields and the class that ``forest`` gives them.

    Only messages that are not in the log are decoded and scored.
    """
    unseen = capture.join(scored.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_anti")
    rows = feat.apply_state(state, scorable(decode_capture(unseen)))
    return rf.predict(forest, rows).select(*MESSAGE_KEY, *WIRE_FIELDS, "prediction")


def kept_scores(capture: DataFrame, scored: DataFrame) -> DataFrame:
    """The scorer's log with the first stored row of each message, without those that today's rules reject.

    Of rows scored at the same time, the one of the lower batch stays, then that of the lower class. Messages that the
    capture lacks stay.
    """
    first = F.min(F.struct("scored_at", "batch_id", "prediction")).alias("kept")
    return (
        scored.groupBy(*MESSAGE_KEY).agg(first)
        .join(rejection_reasons(capture).select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")
        .select(*MESSAGE_KEY, "kept.batch_id", "kept.prediction", "kept.scored_at"))


def lag_by_day(capture: DataFrame, scored: DataFrame) -> DataFrame:
    """Per day of producer time, how many seconds passed until messages were first scored.

    Quantiles come from sketches that combine before the shuffle; each is a lag that occurred. A message that is stored
    or scored again changes nothing, and one that was never scored has no lag.
    """
    first = scored.groupBy(*MESSAGE_KEY).agg(F.min("scored_at").alias("scored_at"))
    lags = dedupe_capture(capture, [*MESSAGE_KEY, "timestamp"]).join(first, MESSAGE_KEY).select(
        utc_date(F.col("timestamp")).alias("day"),
        ((F.unix_micros("scored_at") - F.unix_micros("timestamp")) / 1_000_000).alias("lag"))
    quantiles = F.percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy("day").agg(
        F.count("*").alias("messages"), F.avg("lag").alias("mean_seconds"), F.max("lag").alias("max_seconds"),
        quantiles.alias("at"),
    ).select("day", "messages", "mean_seconds", "max_seconds", F.col("at")[0].alias("p50_seconds"),
             F.col("at")[1].alias("p95_seconds"), F.col("at")[2].alias("p99_seconds"))


def rescore(log: DataFrame, state: PipelineModel, forest: RandomForestClassificationModel) -> DataFrame:
    """Every log row with ``new_prediction``, the class that ``forest`` gives its inputs now.

    Rows with a missing input stay, without a new prediction.
    """
    missing = F.lit(False)
    for name in NUMERIC:
        missing = missing | is_missing(F.col(name))
    for name in FLAGS:
        missing = missing | F.col(name).isNull()
    inputs = log.select(
        F.struct(*log.columns).alias("row"), missing.alias("missing"),
        *[F.when(missing, 0).otherwise(F.col(name)).alias(name) for name in [*NUMERIC, *FLAGS]], *CATEGORIES)
    scored = rf.predict(forest, feat.apply_state(state, inputs))
    return scored.select("row.*", F.when(~F.col("missing"), F.col("prediction")).alias("new_prediction"))
