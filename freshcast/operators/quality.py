"""Per-week profile of incoming delivery lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Week 3 ends at this instant (UTC); week w ends 7 * (w - 3) days later.
WEEK3_END = dt.datetime(2026, 1, 12, tzinfo=dt.timezone.utc)
WEEK_SECONDS = 7 * 24 * 3600


def week_end(week: Column) -> Column:
    """The UTC instant at which a sales week ends."""
    base = int(WEEK3_END.timestamp())
    return F.timestamp_seconds(F.lit(base) + (week.cast("long") - 3) * WEEK_SECONDS)


def is_late(week: Column, received_at: Column, lateness_seconds: int) -> Column:
    """A line is late when it arrives at or after its week's end plus the allowed lateness."""
    return received_at >= week_end(week) + F.make_dt_interval(secs=F.lit(lateness_seconds))


def quality_report(deliveries: DataFrame, lateness_seconds: int) -> DataFrame:
    """One row per week: rows, lines, reloaded, null/zero demand, late lines, clients, products
    and total demand. Copies are collapsed per (week, line_id) first, with a map-side partial
    aggregate, so the per-week figures read one row per distinct line."""
    per_line = (deliveries.groupBy("week", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("demand", ignorenulls=False).alias("demand"),
        F.first("received_at").alias("received_at"),
        F.first("client_id").alias("client_id"),
        F.first("product_id").alias("product_id")))
    late = is_late(F.col("week"), F.col("received_at"), lateness_seconds)
    report = per_line.groupBy("week").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("demand").isNull().cast("long")).alias("null_demand"),
        F.sum((F.col("demand") == 0).cast("long")).alias("zero_demand"),
        F.sum(late.cast("long")).alias("late_lines"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("product_id").alias("products"),
        F.sum(F.coalesce(F.col("demand"), F.lit(0))).cast("long").alias("total_demand"))
    return report.select(
        F.col("week").cast("int"), "rows", "lines", (F.col("rows") - F.col("lines")).alias("reloaded"),
        F.coalesce("null_demand", F.lit(0)).cast("long").alias("null_demand"),
        F.coalesce("zero_demand", F.lit(0)).cast("long").alias("zero_demand"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        "clients", "products", "total_demand")
