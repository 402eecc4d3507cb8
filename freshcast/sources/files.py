"""Readers for files on disk: sales and request CSV files, and text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshcast.functions.parsing import lenient_int
from freshcast.schema import REQUEST_COLUMNS, SALES_FIELDS
from freshcast.session import new_run_dir

SALES_SCHEMA = T.StructType([T.StructField(n, t) for n, t in SALES_FIELDS])
REQUEST_SCHEMA = T.StructType([T.StructField(c, T.IntegerType() if c == "week" else T.LongType())
                               for c in REQUEST_COLUMNS])


def read_sales_csv(spark: SparkSession, path: str, header: bool = True, lenient_demand: bool = False) -> DataFrame:
    """Sales CSV files (eleven fields, upload order) with a declared schema.

    Strict by default: a malformed line fails the read. With ``lenient_demand`` the label is read
    as text and converted by the lenient rule (a damaged label still yields an integer), while
    every other field stays strict.
    """
    if not lenient_demand:
        return (spark.read.schema(SALES_SCHEMA).option("header", header).option("mode", "FAILFAST")
                .csv(path))
    fields = [T.StructField(f.name, T.StringType() if f.name == "demand" else f.dataType) for f in SALES_SCHEMA]
    raw = (spark.read.schema(T.StructType(fields)).option("header", header).option("mode", "FAILFAST")
           .option("ignoreTrailingWhiteSpace", False).option("ignoreLeadingWhiteSpace", False).csv(path))
    return raw.withColumn("demand", lenient_int(F.coalesce(F.col("demand"), F.lit(""))))


def read_requests_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Forecast request CSV files (id, week, depot, channel, route, client, product)."""
    return spark.read.schema(REQUEST_SCHEMA).option("header", header).option("mode", "FAILFAST").csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as (path, line_no, line), line_no 1-based within each file, which may be of any size.

    Only ``\\n`` ends a line, and after the last one there is no further line. Spark reads a large file in
    blocks, each in its own task. The lines of a block follow one another, so a line's number is the number of
    lines in earlier blocks plus its place in its own; only the blocks' line counts are brought together. The
    lines are stored once, so that both steps see the same blocks even if executors come and go between them.
    """
    stored = new_run_dir(spark, "lines")
    text = spark.read.option("lineSep", "\n").text(path)
    (text.select(F.input_file_name().alias("path"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")).write.parquet(stored))
    lines = spark.read.parquet(stored)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.count("*").alias("lines"), F.min("place").alias("first"))
              .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))))
    number = (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no")
    return lines.join(blocks, ["path", "block"]).select("path", number, "line")
