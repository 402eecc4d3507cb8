"""Jobs over uploaded sales CSV text: typed ingest with quarantine, and the lenient label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.schema import SALES_COLUMNS
from freshcast.session import new_run_dir
from freshcast.sources import sales_text, sinks, tables


def ingest_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse uploaded lines, quarantine rejects, store typed rows by week; return the stored rows.

    The current version of ``out_dir`` holds the typed rows by week under ``rows`` and the rejected
    lines with their reason under ``rejected``; a rerun replaces both together.
    """
    typed, rejected, _ = sales_text.parse_sales_lines(lines)

    def write(folder: str) -> None:
        sinks.write_table(rejected, f"{folder}/rejected")
        sinks.write_partitioned(typed, f"{folder}/rows", by=("week",))

    stored = sinks.read_back(spark, f"{sinks.replace_output(spark, out_dir, write)}/rows")
    return stored.select("source_file", "line_no",
                         *[F.col(c).cast("int") if c == "week" else F.col(c) for c in SALES_COLUMNS])


def ingest_sales_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed sales rows from the uploaded CSV lines (rejects quarantined, rows stored by week)."""
    lines = tables.sales_text(spark, tables_dir)
    return ingest_lines(spark, lines, out_dir or new_run_dir(spark, "ingest_sales_text"))


def clean_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand label of every uploaded data line, read leniently."""
    return sales_text.lenient_demand(tables.sales_text(spark, tables_dir))
