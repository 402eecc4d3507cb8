"""A stored affinity graph whose history window slides forward one week at a time.

The table lives at one path with one sub-folder per version (``version=<n>``); readers take the
highest version. Sliding the window from weeks [a..b] to [a+1..b+1] subtracts the symmetric pair
counts of week a and adds those of week b+1 to the stored weights, without recounting the weeks
in between, and writes the result as the next version. Edges whose weight reaches 0 disappear.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.operators.pairs import basket_item_stats, pairs_from_items, symmetric_weights
from freshcast.streaming.line_store import store_exists


def week_weights(lines: DataFrame, item_col: str, week: int, sign: int) -> DataFrame:
    """Signed symmetric co-occurrence weights of one week: (item_id, related_id, weight)."""
    week_lines = lines.where(F.col("week") == int(week))
    weights = symmetric_weights(pairs_from_items(basket_item_stats(week_lines, item_col)))
    return weights.withColumn("weight", F.col("weight") * int(sign))


class AffinityTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def latest_version(self) -> int | None:
        if not store_exists(self.spark, self.path):
            return None
        row = self.spark.read.parquet(self.path).agg(F.max("version").alias("v")).first()
        return row["v"]

    def read(self) -> DataFrame:
        version = self.latest_version()
        table = self.spark.read.parquet(self.path).where(F.col("version") == version)
        return table.select("item_id", "related_id", "weight")

    def weeks(self) -> list[int]:
        """The weeks that the latest version adds up."""
        row = self.spark.read.parquet(self.path).where(F.col("version") == self.latest_version()).select("weeks").first()
        return sorted(row["weeks"])

    def write(self, weights: DataFrame, version: int, weeks: Iterable[int]) -> None:
        """Add the ``weights`` of ``weeks`` as a new version; earlier versions are kept, readers take the latest."""
        window = F.array(*(F.lit(int(w)) for w in weeks)).alias("weeks")
        (weights.select("item_id", "related_id", "weight", window, F.lit(int(version)).alias("version"))
         .write.mode("append").partitionBy("version").parquet(self.path))

    def slide(self, lines: DataFrame, item_col: str, drop_week: int, add_week: int) -> None:
        """Replace the stored weights by those of the window without ``drop_week`` and with ``add_week``.

        A slide that does not fit the stored window, such as a repeated one, is refused.
        """
        version = self.latest_version()
        if version is None:
            raise ValueError("no stored affinity table to slide")
        weeks = self.weeks()
        if drop_week not in weeks or add_week in weeks:
            raise ValueError(f"cannot drop week {drop_week} and add week {add_week}: the stored weeks are {weeks}")
        parts = self.read().unionByName(week_weights(lines, item_col, drop_week, -1))
        parts = parts.unionByName(week_weights(lines, item_col, add_week, +1))
        updated = (parts.groupBy("item_id", "related_id").agg(F.sum("weight").cast("long").alias("weight"))
                   .where(F.col("weight") > 0))
        self.write(updated, version + 1, [*(w for w in weeks if w != drop_week), add_week])
