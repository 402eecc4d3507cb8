"""Clean views of delivery lines: one row per line_id, demand as a number."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def demand_or_zero(column: str = "demand") -> Column:
    """Demand with a missing value read as 0 units."""
    return F.coalesce(F.col(column), F.lit(0).cast("long"))


def in_weeks(df: DataFrame, weeks: Iterable[int]) -> DataFrame:
    """Keep rows of the given weeks; the predicate reaches the Parquet scan."""
    return df.where(F.col("week").isin([int(w) for w in weeks]))


def distinct_lines(deliveries: DataFrame, columns: Iterable[str] | None = None,
                   weeks: Iterable[int] | None = None) -> DataFrame:
    """One row per line_id; re-loaded copies of a line are identical, so any one is kept.

    Only ``columns`` are carried through the de-duplicating shuffle, and the week filter is
    applied before it, so both reach the Parquet scan. Copies share their week, so the
    de-duplication key is (line_id, week): a later filter on week still moves below it. The
    de-duplication is a hash aggregate with a map-side partial step.
    """
    if weeks is not None:
        deliveries = in_weeks(deliveries, weeks)
    if columns is not None:
        wanted = ["line_id", "week"] + [c for c in columns if c not in ("line_id", "week")]
        deliveries = deliveries.select(*wanted)
    return deliveries.dropDuplicates(["line_id", "week"])


def demand_lines(deliveries: DataFrame, weeks: Iterable[int] | None = None,
                 extra: Iterable[str] = ()) -> DataFrame:
    """Distinct lines with week, client, product, depot and demand (null read as 0)."""
    cols = ["week", "client_id", "product_id", "depot_id", "demand", *extra]
    lines = distinct_lines(deliveries, cols, weeks)
    return lines.withColumn("demand", demand_or_zero())
