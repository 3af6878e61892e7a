"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Raw patient export, one row per exported record.
PATIENT_RECORDS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("ever_married", T.StringType()),
    T.StructField("work_type", T.StringType()),
    T.StructField("residence_type", T.StringType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.StringType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("stroke", T.IntegerType()),
])

# The seven fields each intake message carries, with their wire types.
WIRE = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.StringType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("gender", T.StringType()),
])
WIRE_FIELDS = [f.name for f in WIRE.fields]
INTEGER_FIELDS = ["age", "hypertension", "heart_disease"]
TEXT_FIELDS = ["bmi", "smoking_status", "gender"]

# Rows of a topic as the Kafka source delivers them.
TOPIC_ROWS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
MESSAGE_KEY = ["topic", "partition", "offset"]

# Stored scoring output that the reports read.
PREDICTION_LOG = T.StructType([
    T.StructField("age", T.IntegerType()),
    T.StructField("hypertension", T.IntegerType()),
    T.StructField("heart_disease", T.IntegerType()),
    T.StructField("avg_glucose_level", T.DoubleType()),
    T.StructField("bmi", T.DoubleType()),
    T.StructField("smoking_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("stroke", T.IntegerType()),
])
PREDICTION_LOG_COLUMNS = [f.name for f in PREDICTION_LOG.fields]

# The scorer's own log: one row per message scored and stored.
SCORED_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# Model inputs.
NUMERIC = ["age", "avg_glucose_level", "bmi"]
FLAGS = ["hypertension", "heart_disease"]
CATEGORIES = ["smoking_status", "gender"]
LABEL = "stroke"

# Columns of the prepared feature table, in order.
FEATURE_TABLE_COLUMNS = ["features", "stroke", "age", "hypertension", "heart_disease",
                         "avg_glucose_level", "bmi", "smoking_status", "gender"]
