"""Keeping stores of streams in shape: repairing the scorer's log and compacting small files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from riskline.config import fresh_folder
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators.scoring import kept_scores, missed_messages
from riskline.plans.artifacts import trained
from riskline.schemas import MESSAGE_KEY
from riskline.sources.tables import read_scored_messages, read_topic_capture, table_path
from riskline.sources.versions import finish_version, finished_versions, new_version, read_table, replace_table
from riskline.streaming.pipelines import SCORED_ROWS
from riskline.streaming.sinks import read_batches, write_batch

FILE_BYTES = 128 << 20


def repair_scoring_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Bring the scorer's log to one row for each scorable message.

    Missed messages are scored now, as one new batch of the prediction store ``<out>/store``; then the repaired log
    replaces the one in ``<out>/log`` in one step. Repeats and messages that cannot be scored go. A repair that stops
    half-way can be run again: the batch replaces itself.
    """
    out = out or fresh_folder(spark, "scoring-repair")
    art = trained(spark, tables_dir)
    capture = read_topic_capture(spark, table_path(tables_dir, "intake_messages"))
    scored = read_scored_messages(spark, table_path(tables_dir, "scored_messages"))
    last = scored.agg(F.max("batch_id")).first()[0]
    batch, now = 0 if last is None else last + 1, F.lit(dt.datetime.now(dt.timezone.utc))
    missed = missed_messages(capture, scored, feat.load_state(art.state), rf.load_forest(art.forest))
    write_batch(missed.withColumn("timestamp", now), f"{out}/store", batch)
    added = read_batches(spark, f"{out}/store", SCORED_ROWS).where(F.col("batch_id") == batch).select(
        *MESSAGE_KEY, "batch_id", "prediction", F.col("timestamp").alias("scored_at"), F.lit(True).alias("added"))
    replace_table(kept_scores(capture, scored).withColumn("added", F.lit(False)).union(added), f"{out}/log")
    return read_table(spark, f"{out}/log")


class CompactedStore:
    """A store of batches, written by ``batch_writer`` into ``batches``, whose small files are merged now and then.

    A merged part holds all rows of a range of batches and counts once it is finished; from then on readers take it
    in place of these batches. Nothing is moved or removed, so readers find every row once at any moment, jobs that are
    reading go on, and the stream needs no notice. A part that has reached ``FILE_BYTES`` is not written again.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.batches = f"{self.folder}/batches"

    def _parts(self) -> list[tuple[int, int, str]]:
        """First and last batch and path of the parts in use, in order; a later, wider part replaces earlier ones."""
        parts: list[tuple[int, int, str]] = []
        for path in finished_versions(self.spark, f"{self.folder}/merged"):
            first, last = (int(number) for number in path.rsplit("/", 1)[-1].split("-")[1:3])
            parts = [part for part in parts if part[0] < first] + [(first, last, path)]
        return parts

    def _since(self, parts: list[tuple[int, int, str]]) -> DataFrame:
        """The whole batches that are in none of the parts."""
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        pattern = files.Path(f"{self.batches}/batch_id=*/_SUCCESS")
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        paths = [status.getPath().getParent() for status in found]
        last = parts[-1][1] if parts else -1
        paths = [path.toString() for path in paths if int(path.getName().split("=")[1]) > last]
        columns = StructType([f for f in self.schema.fields if f.name != "batch_id"]).add("batch_id", "long")
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).option("basePath", self.batches).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows, with their ``batch_id``."""
        parts = self._parts()
        rows = self._since(parts)
        if parts:
            merged = self.spark.read.schema(rows.schema).parquet(*[path for _, _, path in parts])
            rows = merged.unionByName(rows)
        return rows

    def _bytes(self, paths: list[str]) -> int:
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return sum(files.Path(path).getFileSystem(conf).getContentSummary(files.Path(path)).getLength() for path in paths)

    def compact(self) -> None:
        """Merge the batches since the last merge, together with the last part while that is small."""
        parts = self._parts()
        fresh = self._since(parts)
        first, last = fresh.agg(F.min("batch_id"), F.max("batch_id")).first()
        if last is None:
            return
        size = self._bytes(sorted({path.rsplit("/", 1)[0] for path in fresh.inputFiles()}))
        if parts and self._bytes([parts[-1][2]]) < FILE_BYTES:
            first, _, small = parts[-1]
            size += self._bytes([small])
            fresh = self.spark.read.schema(fresh.schema).parquet(small).unionByName(fresh)
        part = new_version(self.spark, f"{self.folder}/merged", f"{first}-{last}")
        fresh.where(F.col("batch_id") <= last).repartition(math.ceil(size / FILE_BYTES)).write.parquet(part)
        finish_version(self.spark, part)
