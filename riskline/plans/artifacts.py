"""Fitted artefacts that jobs share: the feature table, the feature state and the forest.

They are kept as versions under ``spark.riskline.modelDir``, where later
applications find them. Without that setting each application keeps its own,
one folder per tables folder, under the checkpoint folder. A version carries
the fingerprint of the records that it was fitted on. Jobs take the fitted
state and forest of the latest version, and always work on the records that
they are given: the stored feature table serves only while it comes from the
same files. Preparing and training always fit anew.
"""

from __future__ import annotations

import hashlib
import logging
import threading
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskline.config import run_folder
from riskline.operators import features as feat
from riskline.operators import forest as rf
from riskline.operators.records import with_holdout
from riskline.schemas import CATEGORIES, FLAGS, NUMERIC
from riskline.sources.tables import read_patient_records, table_path, write_parquet
from riskline.sources.versions import finish_version, fingerprint, finished_versions, new_version, version_number

log = logging.getLogger(__name__)

MODEL_DIR = "spark.riskline.modelDir"
FEATURE_TABLE_SCHEMA_ORDER = ["patient_id", "features", "stroke", "age", "hypertension",
                              "heart_disease", "avg_glucose_level", "bmi", "smoking_status", "gender"]
# Jobs of one application may be started from several threads; what is missing
# must be fitted once.
_LOCK = threading.RLock()


@dataclass(frozen=True)
class Artifacts:
    """Paths of one prepared version, with the forest trained on it if there is one."""

    root: str
    training: str | None = None

    @property
    def version(self) -> int:
        return version_number(self.root)

    @property
    def feature_table(self) -> str:
        return f"{self.root}/feature_table"

    @property
    def state(self) -> str:
        return f"{self.root}/feature_state"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def forest(self) -> str:
        return f"{self.training}/forest"

    @property
    def training_classes(self) -> str:
        """Rows and weight of each class that the forest was trained on."""
        return f"{self.training}/classes"


def _models_folder(spark: SparkSession, tables_dir: str) -> str:
    named = spark.conf.get(MODEL_DIR, None)
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return named.rstrip("/") if named else run_folder(spark, f"model-{tag}")


def _records_tag(spark: SparkSession, tables_dir: str) -> str:
    return fingerprint(spark, table_path(tables_dir, "patient_records"))


def _usable_versions(spark: SparkSession, tables_dir: str) -> list[str]:
    """Finished versions that jobs may use: in a named model folder all of them, else those fitted on these records."""
    versions = finished_versions(spark, _models_folder(spark, tables_dir))
    if spark.conf.get(MODEL_DIR, None):
        return versions
    tag = _records_tag(spark, tables_dir)
    return [version for version in versions if f"-{tag}-" in version]


def prepare_features(spark: SparkSession, records_path: str, feature_table: str, state_path: str,
                     quarantine_path: str):
    """Clean, impute, encode and scale raw records into the feature table.

    Rows the assembly cannot take (missing age or glucose, missing flags) go
    to the quarantine folder. The fitted state is saved as one pipeline, and
    the feature table (with ``patient_id`` kept for the split) replaces any
    earlier one. Features are stored as MLlib vectors, which are sparse where
    the one-hot slots are: the label vocabulary, and with it the width,
    grows with rare spellings in larger data.
    """
    records = read_patient_records(spark, records_path)
    kept, rejected = feat.split_usable(records)
    # The fit passes and the final transform all read the kept rows: persist
    # the nine columns they need once, for the duration of the job.
    kept = kept.select("patient_id", "stroke", *NUMERIC, *FLAGS, *CATEGORIES) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    try:
        state = feat.fit_state(kept, persist=False)
        feat.save_state(state, state_path)
        table = feat.apply_state(state, kept).select(*FEATURE_TABLE_SCHEMA_ORDER)
        write_parquet(table, feature_table)
    finally:
        kept.unpersist()
    write_parquet(rejected, quarantine_path)
    return state


def train_forest(spark: SparkSession, feature_table: str, forest_path: str, seed: int = 42,
                 threshold: int = 80, trees: int = 100) -> list:
    """Train the weighted forest on the training share of the feature table and save it.

    Returns ``[(class, rows, weight), ...]`` for the training rows.
    """
    table = spark.read.parquet(feature_table)
    unusable = table.where(~F.coalesce(F.col("stroke").isin(0, 1), F.lit(False))).count()
    if unusable:
        log.warning("excluded %d feature rows with a null or non-0/1 label", unusable)
    train_rows = with_holdout(table.where(F.col("stroke").isin(0, 1)), seed=seed, threshold=threshold) \
        .where(~F.col("holdout"))
    weighted, info = rf.weight_column(train_rows)
    model = rf.train(weighted, trees=trees, seed=seed)
    rf.save_forest(model, forest_path)
    return [(c, info[c][0], info[c][1]) for c in (0, 1)]


def prepare(spark: SparkSession, tables_dir: str) -> Artifacts:
    """Fit the features on the records in ``tables_dir`` and save them as a new version."""
    art = Artifacts(new_version(spark, _models_folder(spark, tables_dir), _records_tag(spark, tables_dir)))
    prepare_features(spark, table_path(tables_dir, "patient_records"), art.feature_table, art.state, art.quarantine)
    finish_version(spark, art.root)
    return art


def prepared(spark: SparkSession, tables_dir: str) -> Artifacts:
    """The latest saved feature state; prepared first if there is none."""
    with _LOCK:
        versions = _usable_versions(spark, tables_dir)
        return Artifacts(versions[-1]) if versions else prepare(spark, tables_dir)


def train_on(spark: SparkSession, art: Artifacts) -> tuple[Artifacts, list]:
    """Train a forest on a prepared version and save it there."""
    art = Artifacts(art.root, new_version(spark, f"{art.root}/forests"))
    class_rows = train_forest(spark, art.feature_table, art.forest)
    spark.createDataFrame(class_rows, "stroke int, rows bigint, weight double").write.parquet(art.training_classes)
    finish_version(spark, art.training)
    return art, class_rows


def train(spark: SparkSession, tables_dir: str) -> tuple[Artifacts, list]:
    """Train a forest on the features of the records in ``tables_dir`` and save it beside them.

    The features are prepared first unless the latest version was fitted on the same records. Returns the artefacts
    and ``[(class, rows, weight), ...]``.
    """
    with _LOCK:
        latest = prepared(spark, tables_dir)
        if f"-{_records_tag(spark, tables_dir)}-" not in latest.root:
            latest = prepare(spark, tables_dir)
        return train_on(spark, latest)


def saved_forest(spark: SparkSession, tables_dir: str) -> Artifacts | None:
    """The latest saved forest with the feature state that it was trained with."""
    for version in reversed(_usable_versions(spark, tables_dir)):
        trainings = finished_versions(spark, f"{version}/forests")
        if trainings:
            return Artifacts(version, trainings[-1])
    return None


def trained(spark: SparkSession, tables_dir: str) -> Artifacts:
    """The latest saved forest; trained first if there is none."""
    with _LOCK:
        return saved_forest(spark, tables_dir) or train(spark, tables_dir)[0]


def feature_rows(spark: SparkSession, tables_dir: str, art: Artifacts) -> DataFrame:
    """The usable records in ``tables_dir`` with features by the state of ``art``, in the columns of the feature table."""
    if f"-{_records_tag(spark, tables_dir)}-" in art.root:
        return spark.read.parquet(art.feature_table)
    kept, _ = feat.split_usable(read_patient_records(spark, table_path(tables_dir, "patient_records")))
    return feat.apply_state(feat.load_state(art.state), kept).select(*FEATURE_TABLE_SCHEMA_ORDER)
