"""Writing tables: Parquet partitioned by week, text folders and the forecast CSV.

Plain writers create their target folder and fail if it exists. Output at a fixed place is kept in
versions: a rerun writes a new version beside the earlier ones and, once that is whole, makes it the
current one. So readers never see half a table, a run may read the table that it replaces, and
nothing is deleted. Writes run in parallel from the executors; nothing is funnelled through one task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.session import new_run_dir
from freshcast.streaming.line_store import store_exists


def write_partitioned(df: DataFrame, path: str, by: Iterable[str] = ("week",)) -> None:
    """Write ``df`` to the new folder ``path`` as Parquet, one sub-folder per value of ``by``.

    No shuffle is added: the writer sorts each task's rows by the partition columns, so a task
    writes at most one file per partition value, and a large week is written by many tasks.
    """
    df.write.mode("errorifexists").partitionBy(*list(by)).parquet(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new folder ``path`` as Parquet."""
    df.write.mode("errorifexists").parquet(path)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def current_version(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the version of ``out_dir`` that counts, or None before the first."""
    log = f"{out_dir}/log"
    if not store_exists(spark, log):
        return None
    newest = spark.read.schema("number long, folder string").parquet(log).agg(F.max(F.struct("number", "folder")).alias("newest")).first()["newest"]
    return f"{out_dir}/{newest.folder}" if newest else None


def replace_output(spark: SparkSession, out_dir: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new version of ``out_dir`` and make it the current one; returns its folder."""
    before = current_version(spark, out_dir)
    number = int(before.rsplit("/", 1)[1].split("-")[1]) + 1 if before else 1
    folder = f"version-{number}-{uuid.uuid4().hex[:8]}"
    write(f"{out_dir}/{folder}")
    spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder")).write.mode("append").parquet(f"{out_dir}/log")
    return f"{out_dir}/{folder}"


def replace_table(df: DataFrame, out_dir: str, by: Iterable[str] = ()) -> DataFrame:
    """Store ``df`` as the current version of ``out_dir``, with a sub-folder per value of ``by``, and read it back."""
    spark = df.sparkSession
    by = list(by)
    path = replace_output(spark, out_dir, lambda folder: write_partitioned(df, folder, by))
    return spark.read.parquet(path).select(*[F.col(c).cast(df.schema[c].dataType) if c in by else F.col(c) for c in df.columns])


def write_text_folders(df: DataFrame, path: str, folder_col: str, line_col: str = "line") -> None:
    """Write ``line_col`` as text into the new folder ``path``, one plainly named sub-folder per value of ``folder_col``.

    The lines are computed once and stored by folder; each of the few folders is then written under
    its own name, which older tools open directly.
    """
    spark = df.sparkSession
    parts = new_run_dir(spark, "text_parts")
    df.select(F.col(folder_col).alias("folder"), F.col(line_col).alias("value")).write.partitionBy("folder").parquet(parts)
    stored = spark.read.parquet(parts)
    for row in stored.select("folder").distinct().collect():
        stored.where(F.col("folder") == row.folder).select("value").write.mode("errorifexists").text(f"{path}/{row.folder}")


def replace_text_folders(df: DataFrame, out_dir: str, folder_col: str) -> str:
    """As ``write_text_folders``, into a new version of ``out_dir`` that becomes the current one; returns its folder."""
    return replace_output(df.sparkSession, out_dir, lambda folder: write_text_folders(df, folder, folder_col))


def stage(spark: SparkSession, df: DataFrame, path: str, by: Iterable[str] = ("week",)) -> DataFrame:
    """Write ``df`` once and read it back: later branches share one scan of a small, clean table
    instead of each recomputing it, and the lineage is cut, so a lost executor costs a re-read
    rather than a recomputation from the raw input."""
    write_partitioned(df, path, by)
    stored = spark.read.parquet(path)
    return stored.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])
