"""Incremental upkeep of weekly aggregates as sales lines keep arriving.

The store keeps every distinct line once (see ``streaming.line_store``) plus two tables: weekly
popularity (kind, week, item_id, popularity) and client demand (week, client_id, product_id, demand).
A merge:

1. adds the arriving lines whose line_id is not stored yet;
2. adds up the stored lines that the tables do not hold yet, and no others;
3. adds these sums to the tables' weeks and writes each such week as a new version.

Readers take a week's newest version of popularity, which is written last, and the same version of client
demand. It also says up to which merge the week's lines are counted. So merging the same lines again
changes nothing, and what a merge that stopped half-way has left uncounted, the next one counts.
Earlier versions stay.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.operators.demand import client_item_demand, weekly_popularity_by_kind
from freshcast.operators.lines import demand_or_zero
from freshcast.streaming.line_store import LineStore, store_exists, write_partitions

LINE_COLUMNS = ["line_id", "week", "client_id", "product_id", "depot_id", "demand"]


class WeeklyAggregateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.store = LineStore(spark, root)
        self.popularity_path = f"{root}/popularity_versions"
        self.demand_path = f"{root}/client_product_demand_versions"

    def _counted(self) -> dict[int, int]:
        """The newest version of every week: the merge up to which its lines are counted."""
        if not store_exists(self.spark, self.popularity_path):
            return {}
        # The schema is stated, since a merge of lines without items leaves no file to read it from.
        versions = self.spark.read.schema("week int, merge long").parquet(self.popularity_path)
        return {r["week"]: r["merge"] for r in versions.groupBy("week").agg(F.max("merge").alias("merge")).collect()}

    def _read(self, path: str, versions: dict[int, int]) -> DataFrame:
        """The rows of the given version of each week; only these partitions are read."""
        chosen = [(F.col("week") == week) & (F.col("merge") == merge) for week, merge in versions.items()]
        return self.spark.read.parquet(path).where(reduce(Column.__or__, chosen, F.lit(False))).withColumn("week", F.col("week").cast("int"))

    def popularity(self) -> DataFrame:
        return self._read(self.popularity_path, self._counted()).select("kind", "week", "item_id", "popularity")

    def client_product_demand(self) -> DataFrame:
        return self._read(self.demand_path, self._counted()).select("week", "client_id", "product_id", "demand")

    def _replace_keys(self, path: str, weeks: DataFrame, merge_id: int) -> None:
        """Write whole ``weeks``, in which the touched keys have new sums, as their version of this merge."""
        write_partitions(weeks.withColumn("merge", F.lit(int(merge_id)).cast("long")), path, ["week", "merge"])

    def merge(self, lines: DataFrame, merge_id: int) -> None:
        """Merge arriving lines (deliveries rows, copies allowed) under a rising ``merge_id``."""
        lines = lines.select(*LINE_COLUMNS)
        if lines.isEmpty():
            return
        self.store.add(self.store.new_lines(lines, merge_id), merge_id)

        counted = self._counted()
        new = self.store.lines(after=counted).where(F.col("week").isNotNull()).withColumn("demand", demand_or_zero())
        weeks = [r["week"] for r in new.select("week").distinct().collect()]
        if not weeks:
            return
        before = {week: counted[week] for week in weeks if week in counted}

        # What a client's lines of a product came to so far is added up like one more line.
        sold = new.select("week", "client_id", "product_id", "demand").dropna(subset=["client_id", "product_id"])
        pop = weekly_popularity_by_kind(new).where(F.col("item_id").isNotNull())
        if before:
            sold = sold.unionByName(self._read(self.demand_path, before).drop("merge"))
            pop = (pop.unionByName(self._read(self.popularity_path, before).drop("merge"))
                   .groupBy("kind", "week", "item_id").agg(F.sum("popularity").alias("popularity")))
        self._replace_keys(self.demand_path, client_item_demand(sold, "product_id"), merge_id)
        self._replace_keys(self.popularity_path, pop, merge_id)
