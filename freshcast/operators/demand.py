"""Demand sums: per client and item each week, and popularity per item."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_KINDS = {"product": "product_id", "depot": "depot_id"}


def client_item_demand(lines: DataFrame, item_col: str) -> DataFrame:
    """Sum of demand per (week, client, item): the client history series the lags read.

    ``lines`` are distinct lines with demand already read as a number. The sum runs with a
    map-side partial aggregate, so several lines of one client and item add up before the shuffle.
    """
    return (lines.groupBy("week", "client_id", item_col)
            .agg(F.sum("demand").cast("long").alias("demand")))


def weekly_popularity(lines: DataFrame, item_col: str) -> DataFrame:
    """Sum of demand per (week, item) over all clients (a sum, not a line count)."""
    return (lines.groupBy("week", item_col)
            .agg(F.sum("demand").cast("long").alias("popularity")))


def weekly_popularity_by_kind(lines: DataFrame) -> DataFrame:
    """Weekly popularity of products and depots in one table (kind, week, item_id, popularity).

    One pass over the lines: each line is emitted once per kind and the sums share a single
    aggregate and shuffle.
    """
    both = lines.select(
        "week", "demand",
        F.inline(F.array(
            F.struct(F.lit("product").alias("kind"), F.col("product_id").alias("item_id")),
            F.struct(F.lit("depot").alias("kind"), F.col("depot_id").alias("item_id")))))
    return (both.groupBy("kind", "week", "item_id")
            .agg(F.sum("demand").cast("long").alias("popularity")))


def popularity_window(lines: DataFrame, item_col: str, weeks: Iterable[int]) -> DataFrame:
    """Sum of demand per item over the given history weeks (other weeks ignored)."""
    weeks = [int(w) for w in weeks]
    return (lines.where(F.col("week").isin(weeks))
            .groupBy(item_col).agg(F.sum("demand").cast("long").alias("popularity")))
