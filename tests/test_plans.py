"""Physical plans keep the properties the jobs rely on at scale."""

from pyspark.sql import functions as F

from riskline.operators import intake as I
from riskline.operators import records as rec
from riskline.plans import log as plans_log
from riskline.sources.tables import read_patient_records, read_topic_capture


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filters_and_columns_reach_the_scan(spark, tables_dir):
    plan = _plan(plans_log.prediction_kpis(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age,0), LessThanOrEqual(age,100)" in plan
    assert "ReadSchema: struct<age:int,prediction:double>" in plan


def test_capture_dedupe_is_a_hash_aggregate(spark, tables_dir):
    capture = read_topic_capture(spark, f"{tables_dir}/intake_messages.parquet")
    plan = _plan(I.dedupe_capture(capture, ["topic", "partition", "offset", "value"]))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_decoding_does_not_shuffle_the_message_text(spark, tables_dir):
    capture = read_topic_capture(spark, f"{tables_dir}/intake_messages.parquet")
    for df in (I.decode_capture(capture), I.field_health(capture)):
        groups = [line for line in _plan(df).split("\n") if "HashAggregate(keys=" in line]
        assert groups and not any("value#" in line.split("functions=")[0] for line in groups), groups


def test_quarantine_parses_each_message_a_bounded_number_of_times(spark, tables_dir):
    plan = _plan(I.rejection_reasons(read_topic_capture(spark, f"{tables_dir}/intake_messages.parquet")))
    # One typed parse and one key map per message; the rest sit in branches taken only for NaN glucose.
    assert plan.count("from_json(") <= 8
    assert "Generate inline" in plan


def test_validation_joins_on_the_row_hash(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(rec.validate(read_patient_records(spark, f"{tables_dir}/patient_records.parquet")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    joins = [line for line in plan.split("\n") if "SortMergeJoin" in line]
    assert joins and all("named_struct" not in line.split("], [")[0] for line in joins), joins


def test_late_message_window_is_partitioned_by_block(spark, tables_dir):
    capture = read_topic_capture(spark, f"{tables_dir}/intake_messages.parquet")
    plan = _plan(I.late_messages(capture))
    windows = [line for line in plan.split("\n") if "Window [max(timestamp" in line]
    assert windows and all("_block" in line for line in windows)


def test_newest_first_has_no_single_partition_window(spark, tables_dir):
    df = plans_log.predictions_newest_first(spark, tables_dir)
    assert "SinglePartition" not in _plan(df.select("position"))
    assert df.agg(F.countDistinct("position")).first()[0] == df.count()


def test_decoding_names_one_parse_of_each_message(spark, tables_dir):
    decoded = I.decode(read_topic_capture(spark, f"{tables_dir}/intake_messages.parquet"))
    assert decoded._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
