"""The prediction store in a relational database, over JDBC.

Reading is split into parallel range queries when a numeric or time
partition column is given, so the log never passes through one connection
or the driver. Filters written on the returned DataFrame are pushed into
the database's WHERE clause.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskline.schemas import MESSAGE_KEY, PREDICTION_LOG_COLUMNS


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, columns: list[str] | None = None) -> DataFrame:
    """Read the stored predictions, in parallel ranges when ``partition_column`` is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    df = reader.load()
    wanted = columns or [c for c in PREDICTION_LOG_COLUMNS if c in df.columns]
    return df.select(*wanted)


def rows_to_store(batch: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Rows of a batch whose message key is not stored yet."""
    return batch.join(stored_keys, MESSAGE_KEY, "left_anti")


def jdbc_batch_writer(url: str, table: str, properties: dict, batch_column: str = "batch_id"):
    """A ``foreachBatch`` function appending each non-empty batch with its batch id.

    Batches carry the message key (topic, partition, offset). Spark commits
    each JDBC partition separately, so an interrupted batch can leave some of
    its rows behind; a retry adds only those that are missing. The table is
    created if there is none. Any database error fails the batch, and Spark
    runs it again.
    """
    def append(rows: DataFrame) -> None:
        writer = rows.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
        for k, v in properties.items():
            writer = writer.option(k, v)
        writer.save()

    def write(df: DataFrame, batch_id: int) -> None:
        batch = df.withColumn(batch_column, F.lit(int(batch_id)).cast("bigint")).persist()
        try:
            if batch.isEmpty():
                return
            append(batch.limit(0))
            stored = read_jdbc(batch.sparkSession, url, table, properties, columns=[*MESSAGE_KEY, batch_column])
            append(rows_to_store(batch, stored.where(F.col(batch_column) == int(batch_id)).select(*MESSAGE_KEY)))
        finally:
            batch.unpersist()
    return write
