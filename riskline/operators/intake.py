"""Operators over captured intake messages (rows of the intake topic).

A capture may hold the same message more than once where captures overlap;
``(topic, partition, offset)`` identifies a message, so every operator here
counts each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from riskline.functions.text import is_missing, parse_decimal_text
from riskline.functions.time import floor_timestamp, utc_date
from riskline.functions.wire import (decode_wire, json_entries, lenient_number, typed_json, wire_field_status,
                                     wire_fields)
from riskline.operators.reshape import melt
from riskline.schemas import INTEGER_FIELDS, MESSAGE_KEY, TOPIC_ROWS, WIRE_FIELDS

TOPIC_COLUMNS = [f.name for f in TOPIC_ROWS.fields]


def dedupe_capture(capture: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each (topic, partition, offset) once, keeping ``columns`` (default: all).

    Copies of a key are identical rows, so a distinct over any projection
    that includes the key gives one row per message. Unlike keeping the
    first row per key, a distinct groups on the columns themselves, which
    keeps it a hash aggregate that combines copies map-side and shuffles
    only the projected columns.
    """
    columns = columns or capture.columns
    missing = [k for k in MESSAGE_KEY if k not in columns]
    return capture.select(*missing, *columns).distinct()


def parse_once(df: DataFrame, **parsed) -> DataFrame:
    """Add the named parse results as columns, computing each exactly once per row.

    The results pass through a one-row generator. Filters on them then stay
    above it: without it the optimizer pushes a filter below the projection
    and copies the JSON parse into the filter once per use.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in parsed.items()]))
    return df.select("*", F.inline(packed))


def decode(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The seven typed wire fields of each message, beside the columns in ``keep``."""
    keep = keep if keep is not None else MESSAGE_KEY
    parsed = parse_once(messages.select(*keep, *([] if "value" in keep else ["value"])),
                        _w=decode_wire(F.col("value")))
    fields = parse_once(parsed, **dict(zip(WIRE_FIELDS, wire_fields(F.col("_w"), F.col("value")))))
    return fields.select(*keep, *WIRE_FIELDS)


def decode_capture(capture: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each distinct message of a capture.

    Copies decode to equal fields, so they are removed after decoding: the
    shuffle then moves a few typed columns instead of the JSON text.
    """
    keep = keep if keep is not None else MESSAGE_KEY
    decoded = decode(capture, list(dict.fromkeys([*MESSAGE_KEY, *keep])))
    return decoded.distinct().select(*keep, *WIRE_FIELDS)


def fill_smoking(decoded: DataFrame, value: str = "unknown") -> DataFrame:
    """Replace a null smoking status; other labels stay exactly as sent."""
    return decoded.withColumn("smoking_status", F.coalesce(F.col("smoking_status"), F.lit(value)))


def with_parsed_bmi(decoded: DataFrame) -> DataFrame:
    """BMI text replaced by its number (``'N/A'`` and unreadable text null)."""
    parsed = parse_once(decoded.withColumnRenamed("bmi", "_text"), bmi=parse_decimal_text(F.col("_text")))
    return parsed.select(*decoded.columns)


def complete_numerics(decoded: DataFrame) -> DataFrame:
    """Messages whose age, glucose and parsed BMI are present and not NaN."""
    parsed = with_parsed_bmi(decoded)
    keep = ~is_missing(F.col("age")) & ~is_missing(F.col("avg_glucose_level")) & ~is_missing(F.col("bmi"))
    return parsed.where(keep)


def scorable(decoded: DataFrame) -> DataFrame:
    """Messages the scoring stream can score: complete numerics and both flags."""
    rows = fill_smoking(complete_numerics(decoded))
    return rows.where(F.col("hypertension").isNotNull() & F.col("heart_disease").isNotNull())


def field_statuses(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per message: whether it is a JSON object and each field's status."""
    keep = keep if keep is not None else MESSAGE_KEY
    parsed = parse_once(messages.select(*keep, "value"), _w=decode_wire(F.col("value")),
                        _e=json_entries(F.col("value")))
    fields = parsed.select(*keep, "value", "_e", *wire_fields(F.col("_w"), F.col("value")))
    decoded = F.struct(*[F.col(n) for n in WIRE_FIELDS])
    return fields.select(*keep, "value", *WIRE_FIELDS, F.col("_e").isNotNull().alias("is_object"),
                         *[wire_field_status(F.col("_e"), decoded, n).alias(f"{n}__status")
                           for n in WIRE_FIELDS])


def field_health(capture: DataFrame) -> DataFrame:
    """Per wire field: messages where it is valid, JSON null, absent or of the wrong type."""
    columns = [f"{n}__status" for n in WIRE_FIELDS]
    statuses = field_statuses(capture).where("is_object").select(*MESSAGE_KEY, *columns).distinct()
    kinds = ("valid", "null_value", "absent", "wrong_type")
    counts = statuses.agg(*[F.struct(*[F.count_if(F.col(c) == kind).alias(kind) for kind in kinds]).alias(c)
                            for c in columns])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), *[F.col(f"{c}.{kind}").alias(kind) for kind in kinds])
        for name, c in zip(WIRE_FIELDS, columns)])))


def rejection_reasons(capture: DataFrame, keep: list[str] | None = None,
                      only_rejected: bool = True) -> DataFrame:
    """Messages the scoring stream cannot score, with the first reason and raw value.

    ``keep`` adds capture columns; with ``only_rejected=False`` every message
    is returned; ``reason`` and ``value`` are null for scorable ones. Repeats
    are removed last, so only the text of rejected messages is shuffled.
    """
    keep = keep or []
    cols = [*MESSAGE_KEY, *keep]
    statuses = field_statuses(capture, keep=cols)
    bmi = parse_decimal_text(F.col("bmi"))
    not_utf8 = F.col("value").isNull() | ~F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))
    bad_type = F.lit(False)
    for n in WIRE_FIELDS:
        bad_type = bad_type | F.coalesce(F.col(f"{n}__status") == "wrong_type", F.lit(False))
    missing = (is_missing(F.col("age")) | is_missing(F.col("avg_glucose_level")) | is_missing(bmi)
               | F.col("hypertension").isNull() | F.col("heart_disease").isNull())
    reason = (F.when(not_utf8, "not_utf8").when(~F.col("is_object"), "not_object")
               .when(bad_type, "bad_type").when(missing, "missing_value"))
    out = statuses.select(*cols, "value", reason.alias("reason"))
    if only_rejected:
        return out.where(F.col("reason").isNotNull()).distinct()
    return out.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).distinct()


def recover_rejected(capture: DataFrame) -> DataFrame:
    """Messages rejected for a wrong type that can be scored once their numbers are read leniently.

    Whole numbers sent as ``63.0`` or ``"63"`` are cut to integers as the producer does, and numbers sent as text are
    read. What is still missing or not a number after that keeps the message out.
    """
    rejected = rejection_reasons(capture).where(F.col("reason") == "bad_type").select(*MESSAGE_KEY, "value")
    decoded = parse_once(decode(rejected, [*MESSAGE_KEY, "value"]), _v=typed_json(F.col("value")))
    lenient = {name: F.coalesce(lenient_number(F.col("_v"), name).try_cast(decoded.schema[name].dataType), F.col(name))
               for name in [*INTEGER_FIELDS, "avg_glucose_level"]}
    return scorable(decoded.withColumns(lenient)).select(*MESSAGE_KEY, *WIRE_FIELDS)


REASONS = ["not_utf8", "not_object", "bad_type", "missing_value"]


def rejections_by_site(capture: DataFrame) -> DataFrame:
    """Per sending site: messages, messages rejected for each reason, and the rejected share."""
    reasons = rejection_reasons(capture, keep=["key"], only_rejected=False)
    return (reasons.groupBy(site_column().alias("site"))
            .agg(F.count("*").alias("messages"),
                 *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
                 F.count_if(F.col("reason").isNotNull()).alias("rejected"))
            .withColumn("rejected_share", F.col("rejected") / F.col("messages")))


def site_column():
    """The sending site: the message key read as UTF-8 text."""
    return F.col("key").cast("string")


def site_daily_counts(capture: DataFrame) -> DataFrame:
    """Messages per (site, UTC day) and each site's share of that day."""
    counts = (dedupe_capture(capture, [*MESSAGE_KEY, "key", "timestamp"])
              .groupBy(site_column().alias("site"), utc_date(F.col("timestamp")).alias("day"))
              .agg(F.count("*").alias("messages")))
    per_day = Window.partitionBy("day")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(per_day))


def top_sites(capture: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` keyed sites with the most messages, ties by site in code-point order."""
    per_site = (dedupe_capture(capture, [*MESSAGE_KEY, "key", "timestamp"]).where(F.col("key").isNotNull())
                .groupBy(site_column().alias("site"))
                .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"),
                     F.max("timestamp").alias("last_seen")))
    top = per_site.orderBy(F.desc("messages"), F.asc("site")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("site"))))
    return ranked.select(F.col("rank").cast("int"), "site", "messages", "first_seen", "last_seen")


def offset_gaps(capture: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct offsets and offsets missing in between."""
    return (dedupe_capture(capture, MESSAGE_KEY).groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count("*").alias("messages"))
            .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")))


def late_messages(capture: DataFrame, threshold_seconds: float = 300.0,
                  block_size: int = 1 << 16) -> DataFrame:
    """Per partition: messages, late messages and the greatest lateness in seconds.

    A message is late when its time is more than ``threshold_seconds`` before
    the latest time among lower offsets of its partition. The running maximum
    is computed in offset blocks so that a hot partition is spread over many
    tasks: each block's maximum is combined across earlier blocks (a small
    table), and only the within-block running maximum needs ordered rows.
    """
    rows = (dedupe_capture(capture, [*MESSAGE_KEY, "timestamp"])
            .withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)).cast("bigint")))
    part = ["topic", "partition"]
    block_max = rows.groupBy(*part, "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior_blocks = block_max.select(*part, "_block", F.max("_bmax").over(earlier).alias("_prior"))
    within = (Window.partitionBy(*part, "_block").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    scored = (rows.withColumn("_within", F.max("timestamp").over(within))
              .join(prior_blocks, [*part, "_block"], "left")
              .withColumn("_before", F.greatest("_within", "_prior")))
    lateness = (F.unix_micros(F.col("_before")) - F.unix_micros(F.col("timestamp"))) / F.lit(1e6)
    late = F.coalesce(lateness > F.lit(threshold_seconds), F.lit(False))
    return (scored.groupBy(*part)
            .agg(F.count("*").alias("messages"), F.count_if(late).alias("late"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))


def volume_per_minute(capture: DataFrame) -> DataFrame:
    """Messages per UTC minute of producer time, split by keyed and keyless."""
    return (dedupe_capture(capture, [*MESSAGE_KEY, "key", "timestamp"])
            .groupBy(floor_timestamp(F.col("timestamp"), 60).alias("minute_start"))
            .agg(F.count("*").alias("messages"), F.count_if(F.col("key").isNotNull()).alias("keyed"),
                 F.count_if(F.col("key").isNull()).alias("keyless")))


def distinct_sites_per_day(capture: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keyed sites per UTC day (HyperLogLog++), with exact message counts."""
    keyed = dedupe_capture(capture, [*MESSAGE_KEY, "key", "timestamp"]).where(F.col("key").isNotNull())
    return (keyed.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("key", rsd).alias("sites"), F.count("*").alias("messages")))


def daily_numeric_means(capture: DataFrame, training_glucose_mean: float) -> DataFrame:
    """Daily means of complete message numerics; glucose compared to the training mean."""
    rows = complete_numerics(decode_capture(capture, keep=["timestamp"]))
    return (rows.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count("*").alias("messages"), F.avg("age").alias("mean_age"),
                 F.avg("avg_glucose_level").alias("mean_glucose"), F.avg("bmi").alias("mean_bmi"))
            .withColumn("glucose_shift", F.col("mean_glucose") - F.lit(training_glucose_mean)))


def is_object_column():
    """True for rows whose ``value`` is valid UTF-8 holding a JSON object."""
    return json_entries(F.col("value")).isNotNull()


def label_counts(decoded: DataFrame) -> DataFrame:
    """Messages per (column, label) for smoking status and gender, as sent."""
    return melt(decoded, ["smoking_status", "gender"]).groupBy("column", "label").agg(
        F.count("*").alias("messages"))


