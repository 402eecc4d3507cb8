"""Approximate aggregates for very large inputs: distinct counts, quantiles and heavy pairs."""

from __future__ import annotations

import math
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshcast.session import new_run_dir


def approx_distinct(df: DataFrame, group_cols: list[str], col: str, log2_registers: int = 14) -> DataFrame:
    """Estimated number of distinct ``col`` values per group, from one HyperLogLog sketch each.

    Small groups are counted nearly exactly by the sketch's own sparse form; with 2^14 registers
    the standard error of large ones is below 1%.
    """
    return df.groupBy(*group_cols).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_registers)), F.lit(0)).cast("double").alias("estimate"))


def approx_quantiles(df: DataFrame, group_cols: list[str], col: str, quantiles: dict[str, float],
                     accuracy: int = 1000) -> DataFrame:
    """Per group: exact row count ``lines`` and sketch quantiles with rank error <= n / accuracy.

    Each returned value is one of the group's values.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("lines"),
                                      F.percentile_approx(col, qs, accuracy).alias("_q"))
    return agg.select(*group_cols, "lines", *[F.col("_q")[i].cast("double").alias(name)
                                              for i, name in enumerate(quantiles)])


def _misra_gries(k: int):
    """The per-partition summary function.

    It is self-contained (it refers only to pandas and ``k``), so it is shipped to executors by
    value and needs no library installed there.
    """
    def summarize(batches):
        def reduce(counts):
            # Misra-Gries reduction: subtract the (k+1)-th largest count, keep what stays positive.
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        counters, rows = None, 0
        for batch in batches:
            rows += len(batch)
            local = batch.groupby(["item_a", "item_b"]).size()
            counters = local if counters is None else counters.add(local, fill_value=0)
            counters = reduce(counters.astype("int64"))
        out = None if counters is None else counters.rename("count").reset_index()
        if out is None or out.empty:
            out = pd.DataFrame({"item_a": pd.Series(dtype="int64"), "item_b": pd.Series(dtype="int64"),
                                "count": pd.Series(dtype="int64")})
        yield out[["item_a", "item_b", "count"]].assign(rows=0)
        yield pd.DataFrame({"item_a": [0], "item_b": [0], "count": [0], "rows": [rows]})
    return summarize


def heavy_pairs(pairs: DataFrame, support: float, error: float) -> DataFrame:
    """Pairs (item_a, item_b) occurring in at least ``support`` of the rows, by mergeable
    Misra-Gries summaries.

    Each task keeps at most k = ceil(1 / error) counters over its rows (memory independent of the
    number of distinct pairs) and emits them. The summaries are added per pair and reduced once
    more by the (k+1)-th largest total, which bounds the undercount of every pair by error * N
    (Agarwal et al., "Mergeable Summaries", 2012). Pairs whose estimate reaches
    (support - error) * N are returned: every pair with f >= support * N is kept and none with
    f < (support - error) * N. The pairs are read once: the merged summary and the number of rows
    are stored, so the cut-off belongs to the very counts it is applied to. ``count_estimate`` lies in [f - error * N, f].
    """
    k = math.ceil(1.0 / error)
    spark, path = pairs.sparkSession, new_run_dir(pairs.sparkSession, "heavy_pairs")
    local = pairs.select("item_a", "item_b").mapInPandas(
        _misra_gries(k), "item_a long, item_b long, count long, rows long")
    local.groupBy("item_a", "item_b").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows")).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n")).first()["n"]
    merged = stored.where("count > 0").select("item_a", "item_b", "count")
    # The (k+1)-th largest merged count: a bounded top-(k+1), one number to the driver.
    kth = (merged.orderBy(F.desc("count")).limit(k + 1)
           .agg(F.count(F.lit(1)).alias("kept"), F.min("count").alias("smallest")).first())
    cut = kth["smallest"] if kth["kept"] > k else 0
    estimates = merged.select("item_a", "item_b", (F.col("count") - F.lit(cut)).alias("count_estimate"))
    return (estimates.where(F.col("count_estimate") >= F.lit((support - error) * total))
            .where(F.col("count_estimate") > 0)
            .select("item_a", "item_b", F.col("count_estimate").cast("double")))
