"""A restart-safe store of distinct delivery lines fed by micro-batches.

Each micro-batch's new lines (line_ids not stored by an earlier batch) are written under
``week=<w>/batch=<id>``. Writing a batch overwrites exactly its own partitions, so a batch that
is replayed after a failure rewrites the same rows instead of adding them twice, and a line_id
is stored once however often its copies arrive. Downstream tables are recomputed from the store
for the weeks a batch touched, which makes every step idempotent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def store_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def write_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


class LineStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "lines")

    def stored(self) -> DataFrame | None:
        if not store_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def new_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's lines whose line_id no earlier batch stored, one row per line_id.

        Copies of a line share its week, so only the stored partitions of the batch's weeks are
        read (partition pruning), not the whole store.
        """
        fresh = batch.dropDuplicates(["line_id", "week"])
        stored = self.stored()
        if stored is None:
            return fresh
        weeks = [r["week"] for r in fresh.select("week").distinct().collect()]
        earlier = (stored.where(F.col("week").isin(weeks) & (F.col("batch") < batch_id))
                   .select("line_id", "week"))
        return fresh.join(earlier, ["line_id", "week"], "left_anti")

    def add(self, lines: DataFrame, batch_id: int) -> None:
        write_partitions(lines.withColumn("batch", F.lit(int(batch_id)).cast("long")), self.path, ["week", "batch"])

    def added(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """``lines`` as ``add`` has stored them for the batch.

        Read again, ``lines`` would be computed again: they are compared with the store, and a write to a
        folder makes Spark compute anew whatever it has cached from there. The schema is stated, since a
        batch without new lines may leave no file to read it from.
        """
        stored = self.spark.read.schema(StructType([*lines.schema, StructField("batch", LongType())])).parquet(self.path)
        return stored.where(F.col("batch") == int(batch_id)).select(*lines.columns)

    def lines(self, weeks: list[int] | None = None, after: dict[int, int] | None = None) -> DataFrame:
        """The stored lines, if given only of ``weeks``, and without those that a week's batches up to the one in ``after`` stored."""
        stored = self.stored()
        if weeks is not None:
            stored = stored.where(F.col("week").isin(weeks))
        for week, batch in (after or {}).items():
            stored = stored.where((F.col("week") != week) | (F.col("batch") > batch))
        return stored.drop("batch").withColumn("week", F.col("week").cast("int"))
