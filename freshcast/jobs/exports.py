"""Jobs that write weekly tables in the legacy text forms older tools read.

Each job returns its rendered lines and writes them as text, one folder per week (and kind),
named as the legacy folders were (``week5ProductMatrix`` and so on). The folders lie in the current
version of ``out_dir`` (``sinks.current_version``), which a rerun replaces. Rendering is built-in
string expressions; files are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.functions import text_forms
from freshcast.jobs import aggregates, features
from freshcast.schema import BASKET_FIELDS, FEATURE_COLUMNS, HORIZON_NEXT_WEEK, HORIZON_TWO_WEEKS
from freshcast.session import new_run_dir
from freshcast.sources import sinks

KIND_FOLDER = {"product": "Product", "depot": "Depot"}


def _kind_folder(kind: F.Column, week: F.Column, suffix: str) -> F.Column:
    label = F.when(kind == "product", F.lit(KIND_FOLDER["product"])).otherwise(F.lit(KIND_FOLDER["depot"]))
    return F.concat(F.lit("week"), week.cast("string"), label, F.lit(suffix))


def export_baskets_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly client baskets as '(client,CompactBuffer((...), ...))' lines, one folder per week."""
    baskets = aggregates.build_client_baskets(spark, tables_dir)
    line = text_forms.basket_line(F.col("client_id"), F.col("lines"), BASKET_FIELDS,
                                  {"sale_amount", "return_amount"})
    out = baskets.select("week", "client_id", line.alias("line"))
    folder = F.concat(F.lit("week"), F.col("week").cast("string"), F.lit("objectoutput"))
    sinks.replace_text_folders(out.withColumn("folder", folder), out_dir or new_run_dir(spark, "baskets_text"), "folder")
    return out


def export_pair_counts_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly pair counts as '(a#b,n)' lines, one folder per kind and week."""
    counts = aggregates.build_weekly_pair_counts(spark, tables_dir)
    out = counts.select("kind", "week", "item_a", "item_b",
                        text_forms.pair_line(F.col("item_a"), F.col("item_b"), F.col("clients")).alias("line"))
    folder = _kind_folder(F.col("kind"), F.col("week"), "Matrix")
    sinks.replace_text_folders(out.withColumn("folder", folder), out_dir or new_run_dir(spark, "pair_counts_text"), "folder")
    return out


def export_popularity_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Weekly popularity as '(item, total)' lines, one folder per kind and week."""
    popularity = aggregates.compute_weekly_popularity(spark, tables_dir)
    out = popularity.select("kind", "week", "item_id",
                            text_forms.popularity_line(F.col("item_id"), F.col("popularity")).alias("line"))
    folder = _kind_folder(F.col("kind"), F.col("week"), "Popularity")
    sinks.replace_text_folders(out.withColumn("folder", folder), out_dir or new_run_dir(spark, "popularity_text"), "folder")
    return out


# Legacy folder of each horizon's training rows.
TRAINING_TEXT_FOLDERS = {HORIZON_NEXT_WEEK: "week34567to8Formated", HORIZON_TWO_WEEKS: "week34567to9Formated"}


def export_feature_rows_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both training tables as '[f1, ..., f32, label]' lines in their legacy folders."""
    parts = []
    by_target = features.training_tables(spark, tables_dir)
    for horizon, table in ((HORIZON_NEXT_WEEK, by_target[8]), (HORIZON_TWO_WEEKS, by_target[9])):
        line = text_forms.int_list_line([F.col(c) for c in [*FEATURE_COLUMNS, "demand"]])
        parts.append(table.select(F.lit(horizon).alias("horizon"), "line_id", line.alias("line"),
                                  F.lit(TRAINING_TEXT_FOLDERS[horizon]).alias("folder")))
    out = parts[0].unionByName(parts[1])
    sinks.replace_text_folders(out, out_dir or new_run_dir(spark, "feature_rows_text"), "folder")
    return out.select("horizon", "line_id", "line")
