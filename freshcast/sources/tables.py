"""Reading the stored tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("deliveries", "forecast_requests", "sales_text", "legacy_outputs", "scored_holdout")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and column choices later in the plan reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries")


def forecast_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_requests")


def sales_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sales_text")


def legacy_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_outputs")


def scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_holdout")


def register_views(spark: SparkSession, tables_dir: str, names=TABLES) -> list[str]:
    """Register the folder's tables as temporary views, so that ``spark.sql`` can query them by name."""
    for name in names:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    return list(names)
