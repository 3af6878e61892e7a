"""Decoding ordinary messages raises no exception inside Spark, since one for every message takes longer than the rest."""

import json

from riskline.operators import intake as I
from riskline.schemas import TOPIC_ROWS

MESSAGES = 20_000


def _thrown(spark, folder, action) -> int:
    """Exceptions created in Spark's process, which also runs the tasks here, while ``action`` runs."""
    jvm = spark.sparkContext._jvm
    recording = jvm.jdk.jfr.Recording()
    recording.enable("jdk.ExceptionStatistics")
    recording.start()
    action()
    recording.stop()
    file = jvm.java.io.File(str(folder / "thrown.jfr")).toPath()
    recording.dump(file)
    recording.close()
    counts = [event.getLong("throwables") for event in jvm.jdk.jfr.consumer.RecordingFile.readAllEvents(file)]
    return max(counts) - min(counts)


def test_numbers_sent_as_text_raise_nothing(spark, tmp_path):
    # The message is made up for the test.
    value = json.dumps({"age": 54, "hypertension": 0, "heart_disease": 1, "avg_glucose_level": 105.5, "bmi": "27.9",
                        "smoking_status": "smokes", "gender": "Female"})
    rows = spark.range(MESSAGES).selectExpr(
        "cast(null as binary) as key", f"cast('{value}' as binary) as value", "'intake' as topic", "0 as partition",
        "id as offset", "timestamp'2024-01-01 00:00:00' as timestamp", "0 as timestampType")
    decoded = I.decode(spark.createDataFrame(rows.collect(), TOPIC_ROWS))
    assert decoded.where("bmi = '27.9'").count() == MESSAGES
    assert _thrown(spark, tmp_path, lambda: decoded.write.format("noop").mode("overwrite").save()) < MESSAGES // 2
