"""Jobs over the legacy text files: typed imports, row positions and legacy-window aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshcast.operators import pairs as pair_ops
from freshcast.operators.ranks import file_positions
from freshcast.schema import FEATURE_COLUMNS
from freshcast.session import new_run_dir
from freshcast.sources import legacy, sinks, tables

DEFAULT_HISTORY = (3, 4, 5, 6, 7)


def report_rejects(spark: SparkSession, rejects: DataFrame, name: str) -> str:
    """Store malformed lines (path, line_no, reason) in a fresh folder and return its path."""
    path = new_run_dir(spark, f"{name}_rejects")
    sinks.write_table(rejects, path)
    return path


def _import(spark: SparkSession, tables_dir: str, parser, name: str) -> DataFrame:
    rows, rejects = parser(tables.legacy_outputs(spark, tables_dir))
    report_rejects(spark, rejects, name)
    return rows


def import_legacy_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy client-basket files as one row per basket element (malformed lines reported)."""
    return _import(spark, tables_dir, legacy.import_baskets, "legacy_baskets")


def import_legacy_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy weekly pair-count files as an edge table (orientation kept as stored)."""
    return _import(spark, tables_dir, legacy.import_pair_counts, "legacy_pair_counts")


def import_legacy_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy weekly popularity files, one row per line."""
    return _import(spark, tables_dir, legacy.import_popularity, "legacy_popularity")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed legacy training rows with their 0-based file-order position per horizon."""
    rows = _import(spark, tables_dir, legacy.import_training_rows, "legacy_training_rows")
    return file_positions(rows, ["horizon"])


def import_legacy_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy labelled feature rows as a typed table with horizon and position."""
    return training_rows(spark, tables_dir).select(
        "horizon", "position", "path", "line_no", *FEATURE_COLUMNS, "demand")


def import_legacy_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy scoring rows (id, then 32 features) as a typed table."""
    return _import(spark, tables_dir, legacy.import_scoring_rows, "legacy_scoring_rows")


def slice_positions(rows: DataFrame, start: int, end: int) -> DataFrame:
    """Keep positions start..end, both inclusive; end <= 0 means no upper bound."""
    kept = rows.where(F.col("position") >= int(start))
    if end > 0:
        kept = kept.where(F.col("position") <= int(end))
    return kept


def holdout_roles(rows: DataFrame, holdout_rows: int) -> DataFrame:
    """role = 'holdout' for the first ``holdout_rows`` positions, else 'train' (disjoint)."""
    return rows.withColumn("role", F.when(F.col("position") < int(holdout_rows), F.lit("holdout"))
                           .otherwise(F.lit("train")))


def first_rows(rows: DataFrame, group_col: str, nrow: int) -> DataFrame:
    """The first ``nrow`` rows per group in (path, line_no) order; nrow <= 0 keeps all.

    ``row_number() <= n`` is planned with a partial per-task limit before the shuffle, so each
    task sends at most n rows per group.
    """
    if nrow <= 0:
        return rows
    order = Window.partitionBy(group_col).orderBy("path", "line_no")
    return rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= int(nrow)).drop("_rn")


def slice_rows(spark: SparkSession, tables_dir: str, start: int = 10, end: int = 40) -> DataFrame:
    """Legacy training rows whose position is in start..end (both inclusive) per horizon."""
    rows = slice_positions(training_rows(spark, tables_dir), start, end)
    return rows.select("horizon", "position", "path", "line_no")


# Rows that each feature file holds out for validation when no other number is given.
HOLDOUT_ROWS = 10_000


def holdout_split(spark: SparkSession, tables_dir: str, holdout_rows: int = HOLDOUT_ROWS) -> DataFrame:
    """Each legacy training row marked 'holdout' (first N positions) or 'train'."""
    rows = holdout_roles(training_rows(spark, tables_dir), holdout_rows)
    return rows.select("horizon", "position", "role")


def head_rows(spark: SparkSession, tables_dir: str, nrow: int = 100) -> DataFrame:
    """The first nrow legacy scoring rows of each week in file order (all when nrow <= 0)."""
    rows = import_legacy_scoring_rows(spark, tables_dir)
    return first_rows(rows, "week", nrow).select("week", "path", "line_no", "id")


def legacy_affinity_from_pair_files(spark: SparkSession, tables_dir: str,
                                    weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Symmetric product and depot affinity from legacy weekly pair-count files over the weeks."""
    pairs = import_legacy_pair_counts(spark, tables_dir).where(F.col("week").isin(list(weeks)))
    return pair_ops.symmetric_weights(pairs, count_col="clients", keys=["kind"])


def legacy_popularity_window(spark: SparkSession, tables_dir: str,
                             weeks: Sequence[int] = DEFAULT_HISTORY) -> DataFrame:
    """Product and depot popularity summed from legacy weekly popularity files over the weeks."""
    rows = import_legacy_popularity(spark, tables_dir).where(F.col("week").isin(list(weeks)))
    return (rows.groupBy("kind", "item_id")
            .agg(F.sum("popularity").cast("long").alias("popularity")))
