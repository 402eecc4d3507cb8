"""Jobs over delivery lines: weekly demand, popularity, baskets, pairs and affinity.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from that folder and returns a
DataFrame. Jobs whose output is a stored table write it to ``out_dir``, where a rerun replaces it
(``sinks.replace_table``), or else to a new folder under the session's work folder. They return the
stored copy, which cuts the lineage for later stages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from freshcast.operators import demand as demand_ops
from freshcast.operators import pairs as pair_ops
from freshcast.operators.lines import demand_lines, distinct_lines
from freshcast.operators.tasks import dealt
from freshcast.schema import BASKET_FIELDS, DELIVERY_COLUMNS, REQUEST_COLUMNS
from freshcast.session import new_run_dir
from freshcast.sources import sinks, tables

DEFAULT_HISTORY = (3, 4, 5, 6, 7)


def client_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's weekly demand per product (week, client_id, product_id, demand)."""
    lines = demand_lines(tables.deliveries(spark, tables_dir))
    return demand_ops.client_item_demand(lines, "product_id")


def client_depot_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's weekly demand per depot over all products (week, client_id, depot_id, demand)."""
    lines = demand_lines(tables.deliveries(spark, tables_dir))
    return demand_ops.client_item_demand(lines, "depot_id")


def product_popularity_window(spark: SparkSession, tables_dir: str,
                              weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Product demand summed over the history weeks (product_id, popularity)."""
    lines = demand_lines(tables.deliveries(spark, tables_dir), weeks=weeks)
    return demand_ops.popularity_window(lines, "product_id", weeks)


def depot_popularity_window(spark: SparkSession, tables_dir: str,
                            weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Depot demand summed over the history weeks (depot_id, popularity)."""
    lines = demand_lines(tables.deliveries(spark, tables_dir), weeks=weeks)
    return demand_ops.popularity_window(lines, "depot_id", weeks)


def compute_weekly_popularity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly product and depot popularity, stored per kind and week."""
    lines = demand_lines(tables.deliveries(spark, tables_dir))
    popularity = demand_ops.weekly_popularity_by_kind(lines)
    return sinks.replace_table(popularity, out_dir or new_run_dir(spark, "weekly_popularity"), by=("kind", "week"))


def basket_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product and depot pairs each client basket contributes to co-occurrence."""
    lines = distinct_lines(tables.deliveries(spark, tables_dir), ["client_id", "product_id", "depot_id"])
    return pair_ops.basket_pairs(lines)


def build_weekly_pair_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly co-occurrence counts of products and of depots, stored per kind and week."""
    lines = distinct_lines(tables.deliveries(spark, tables_dir), ["client_id", "product_id", "depot_id"])
    counts = pair_ops.weekly_pair_counts(lines)
    return sinks.replace_table(counts, out_dir or new_run_dir(spark, "weekly_pair_counts"), by=("kind", "week"))


def _affinity(spark: SparkSession, tables_dir: str, item_col: str, weeks: Sequence[int]) -> DataFrame:
    lines = distinct_lines(tables.deliveries(spark, tables_dir), ["client_id", item_col], weeks=weeks)
    return pair_ops.affinity(lines, item_col, weeks)


def product_affinity(spark: SparkSession, tables_dir: str,
                     weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Symmetric product affinity over the history weeks (item_id, related_id, weight)."""
    return _affinity(spark, tables_dir, "product_id", weeks)


def depot_affinity(spark: SparkSession, tables_dir: str,
                   weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Symmetric depot affinity over the history weeks (item_id, related_id, weight)."""
    return _affinity(spark, tables_dir, "depot_id", weeks)


def build_client_baskets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly client baskets (week, client_id, lines), stored per week."""
    deliveries = tables.deliveries(spark, tables_dir)
    rows = deliveries.count()
    lines = distinct_lines(dealt(deliveries.select("line_id", "week", "client_id", *BASKET_FIELDS), rows, "line_id", "week"))
    baskets = pair_ops.client_baskets(dealt(lines, rows, "week", "client_id"))
    return sinks.replace_table(baskets, out_dir or new_run_dir(spark, "client_baskets"), by=("week",))


def partition_sales_by_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct sales lines stored as a table partitioned by week (a rerun replaces it)."""
    lines = distinct_lines(tables.deliveries(spark, tables_dir), DELIVERY_COLUMNS)
    return sinks.replace_table(lines.select(*DELIVERY_COLUMNS), out_dir or new_run_dir(spark, "sales_by_week"), by=("week",))


def partition_requests_by_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast requests stored as a table partitioned by request week (a rerun replaces it)."""
    requests = tables.forecast_requests(spark, tables_dir).select(*REQUEST_COLUMNS)
    return sinks.replace_table(requests, out_dir or new_run_dir(spark, "requests_by_week"), by=("week",))


def client_product_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's products of each week in one row, an entry of product and demand per line, sorted."""
    return pair_ops.client_item_lists(demand_lines(tables.deliveries(spark, tables_dir)), "product_id")


def client_depot_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's depots of each week in one row, an entry of depot and demand per line, sorted."""
    return pair_ops.client_item_lists(demand_lines(tables.deliveries(spark, tables_dir)), "depot_id")
