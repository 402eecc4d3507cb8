"""Joins that split heavy key groups across tasks.

A catch-all client can hold a large share of all lines. Joining on the client then puts all of
its rows, and the whole product of its two sides, into one task. ``split_heavy_join`` finds the
key groups whose left side has more than ``heavy_rows`` rows, spreads those rows over ``parts``
sub-groups by a hash of ``split_col`` and copies the matching right rows to every sub-group.
Each output row is still produced exactly once (by the sub-group its left row hashes to); light
groups are joined unchanged, with no copying.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_ROWS = 1000
PARTS = 32

#: Clients that share one copy of an item's affinity edges, about. More clients of an item are dealt to several tasks.
SHARED_KEYS = 100_000


def split_heavy_join(left: DataFrame, right: DataFrame, keys: Sequence[str], split_col: str,
                     heavy_rows: int | None = None, parts: int | None = None) -> DataFrame:
    """Inner join on ``keys`` with heavy left groups split into ``parts`` by ``split_col``.

    The table of heavy keys has at most (left rows / heavy_rows) rows; adaptive execution
    broadcasts it when it is small and shuffles it otherwise. Defaults are read from the module
    settings at call time.
    """
    keys = list(keys)
    heavy_rows = HEAVY_ROWS if heavy_rows is None else heavy_rows
    parts = PARTS if parts is None else parts
    heavy = (left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > int(heavy_rows)).select(*keys, F.lit(True).alias("_heavy")))
    salt = F.when(F.col("_heavy").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(split_col)), F.lit(int(parts))).cast("int"))
    left_parts = left.join(heavy, keys, "left").withColumn("_part", salt).drop("_heavy")
    copies = F.when(F.col("_heavy").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.lit(int(parts) - 1)))
    right_parts = (right.join(heavy, keys, "left")
                   .withColumn("_part", F.explode(copies)).drop("_heavy"))
    return left_parts.join(right_parts, [*keys, "_part"]).drop("_part")
