"""Jobs that profile and summarise delivery lines, exactly or approximately."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.operators import approx
from freshcast.operators.lines import distinct_lines
from freshcast.operators.pairs import basket_item_stats, pairs_from_items
from freshcast.operators.quality import quality_report
from freshcast.sources import tables

DAY_SECONDS = 24 * 3600


def delivery_quality_report(spark: SparkSession, tables_dir: str, lateness_days: int = 7) -> DataFrame:
    """Per-week profile of incoming lines: volume, copies, missing and zero demand, late lines."""
    return quality_report(tables.deliveries(spark, tables_dir), lateness_days * DAY_SECONDS)


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per (week, product), from HyperLogLog++ sketches."""
    lines = tables.deliveries(spark, tables_dir).select("week", "product_id", "client_id")
    est = approx.approx_distinct(lines, ["week", "product_id"], "client_id")
    return est.select("week", "product_id", F.col("estimate").alias("clients_estimate"))


def approx_demand_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line count and sketch median and 90th percentile of line demand per product."""
    lines = distinct_lines(tables.deliveries(spark, tables_dir), ["product_id", "demand"])
    lines = lines.where(F.col("demand").isNotNull())
    return approx.approx_quantiles(lines, ["product_id"], "demand", {"p50": 0.5, "p90": 0.9})


def approx_heavy_pairs(spark: SparkSession, tables_dir: str, weeks=(3, 4, 5, 6, 7),
                       support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Frequent product pairs across the history weeks' baskets, from mergeable summaries."""
    lines = distinct_lines(tables.deliveries(spark, tables_dir), ["client_id", "product_id"], weeks=weeks)
    pairs = pairs_from_items(basket_item_stats(lines, "product_id"))
    pairs = pairs.where(F.col("item_a") < F.col("item_b"))
    return approx.heavy_pairs(pairs, support, error)
