"""Exact order statistics and row positions without a single global sort.

Both problems need "how many rows come before this one". A single window over a whole group
would send that group to one task. Instead rows are first counted per range bucket (a small
table), bucket offsets are summed over that small table, and only then are rows ranked inside
their own bucket, whose size is bounded by the bucket width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Number of range buckets per group for order statistics; bucket edges come from an
# approximate quantile sketch, so each bucket holds about 1/BUCKETS of the group's rows.
BUCKETS = 256


def _bucketed(counts: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Add a ``_bucket`` to (group, value, _n) rows: a monotone range bucket of the value."""
    fractions = [i / BUCKETS for i in range(1, BUCKETS)]
    sketch = F.percentile_approx(value_col, fractions, 4 * BUCKETS).alias("_edges")
    with_edges = counts.join(counts.groupBy(*group_cols).agg(sketch), group_cols)
    bucket = F.size(F.filter(F.col("_edges"), lambda b: b < F.col(value_col)))
    return with_edges.withColumn("_bucket", bucket).drop("_edges")


def values_at_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    ranks: DataFrame) -> DataFrame:
    """The value at each requested 0-based rank of ``value_col`` sorted ascending, per group.

    ``ranks`` has the group columns, a ``name`` and a ``rank`` column. Ties are equal values, so
    any order among them gives the same answer. Returns (group..., name, value); a rank outside
    0..n-1 yields no row. Work per task is bounded by one bucket's distinct values.
    """
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    counts = _bucketed(counts, group_cols, value_col)

    per_bucket = counts.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_size"))
    order = Window.partitionBy(*group_cols).orderBy("_bucket")
    per_bucket = per_bucket.withColumn("_start", F.coalesce(
        F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    wanted = (ranks.join(per_bucket, group_cols)
              .where((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_size")))
              .select(*group_cols, "name", "_bucket", (F.col("rank") - F.col("_start")).alias("_local")))

    inside = counts.join(wanted.select(*group_cols, "_bucket").distinct(), group_cols + ["_bucket"])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    inside = inside.withColumn("_before", F.coalesce(
        F.sum("_n").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    hit = (wanted.join(inside, group_cols + ["_bucket"])
           .where((F.col("_local") >= F.col("_before")) & (F.col("_local") < F.col("_before") + F.col("_n"))))
    return hit.select(*group_cols, "name", F.col(value_col).alias("value"))


def quantile_ranks(df: DataFrame, group_cols: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """Per group, the 0-based rank floor(n * q) of each named quantile (n*q in double)."""
    group_cols = list(group_cols)
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(q)).alias("q"))
                      for name, q in quantiles.items()])
    return sizes.select(*group_cols, "_rows", F.inline(pairs)).select(
        *group_cols, "name", F.floor(F.col("_rows").cast("double") * F.col("q")).cast("long").alias("rank"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    quantiles: dict[str, float]) -> DataFrame:
    """One row per group with a column per quantile: the element at index floor(n*q)."""
    group_cols = list(group_cols)
    if not group_cols:
        whole = exact_quantiles(df.withColumn("_group", F.lit(0)), ["_group"], value_col, quantiles)
        return whole.drop("_group")
    ranks = quantile_ranks(df, group_cols, quantiles)
    values = values_at_ranks(df, group_cols, value_col, ranks)
    wide = values.groupBy(*group_cols).pivot("name", list(quantiles)).agg(F.first("value"))
    return wide.select(*group_cols, *[F.col(n).cast("double").alias(n) for n in quantiles])


# Width of a position bucket: rows are ranked inside runs of this many line numbers.
POSITION_BUCKET = 1 << 20


def file_positions(df: DataFrame, group_cols: Sequence[str], path_col: str = "path",
                   line_col: str = "line_no") -> DataFrame:
    """Add ``position``: the 0-based rank of each row within its group, ordered by path, line.

    Rows are bucketed by (path, line_no // POSITION_BUCKET); bucket sizes are summed into
    offsets over the small bucket table, and each row's rank inside its bucket is added. No task
    ever sorts more than one bucket of one file. (path, line_no) must be unique.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn("_pb", F.floor(F.col(line_col) / POSITION_BUCKET))
    sizes = bucketed.groupBy(*group_cols, path_col, "_pb").agg(F.count(F.lit(1)).alias("_size"))
    order = Window.partitionBy(*group_cols).orderBy(path_col, "_pb")
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_size")
    inside = Window.partitionBy(*group_cols, path_col, "_pb").orderBy(line_col)
    ranked = bucketed.withColumn("_local", F.row_number().over(inside) - 1)
    return (ranked.join(offsets, group_cols + [path_col, "_pb"])
            .withColumn("position", (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_pb", "_offset", "_local"))
