"""Shards by rendezvous hashing: a record's key alone decides its shard, and few records move when shards change.

Every shard draws a number from the record's key and its own number, and the record goes to the shard
with the best draw. Another shard can only win records for itself, and a closed one gives up no other
shard's. Only built-in expressions are used. Records move once, when the shards are written; their
places are then read from the stored files, so none of this depends on how large a shard is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, that a key belongs to; shard k takes keys in proportion to ``weights[k]``.

    New shards go to the end of the list; a closed one keeps its place with weight 0. Records without a
    key stay together. Keys count as text, so 7 and '7' are the same.
    """
    weights = [float(w) for w in weights]
    if min(weights, default=0) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def draw(weight: Column, shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 11) + 0.5) / float(1 << 53)
        return F.struct(F.when(weight > 0, -F.log(uniform) / weight).otherwise(float("inf")).alias("time"), shard.alias("shard"))

    return F.array_min(F.transform(F.lit(weights).cast("array<double>"), draw))["shard"]


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_col: str = "doc_id") -> None:
    """Write ``docs`` to the new folder ``path``, one sub-folder ``shard=<number>`` for each shard that has records.

    Adaptive execution sizes the files, and splits a shard over as many tasks as it needs, whatever keys
    it holds. Repeated records keep a row each. Columns called ``shard`` are replaced, and ``slot`` when the shards are read.
    """
    docs.withColumn("shard", shard_of(F.col(id_col), weights)).hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str | Column] = ("*",)) -> DataFrame:
    """``columns`` of every record of ``write_shards``, its shard, and its slot: its place in the shard, from 0 without gaps.

    ``schema`` is that of the records written. Slots follow the stored files, so they stay as they are for as
    long as the shards do. Only the sizes of the files, not the records, are brought together.
    """
    stored = T.StructType([f for f in schema if f.name.lower() != "shard"]).add("shard", T.IntegerType())
    rows = spark.read.schema(stored).parquet(path)
    file = rows.metadataColumn("_metadata")
    placed = rows.select(*columns, F.struct("shard", file["file_name"].alias("file")).alias("_part"), file["row_index"].alias("_row"))
    earlier = Window.partitionBy("_part.shard").orderBy("_part.file").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part").agg(F.count("*").alias("_rows")).withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    return (placed.join(starts.drop("_rows"), "_part").withColumn("shard", F.col("_part.shard"))
            .withColumn("slot", F.col("_start") + F.col("_row")).drop("_part", "_row", "_start"))
