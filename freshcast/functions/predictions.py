"""Column expressions that turn raw model output into whole units and score it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_toward_zero(prediction: Column) -> Column:
    """Whole units by truncation toward zero, negatives kept: 8.9 -> 8, -1.6 -> -1, -0.4 -> 0.

    A double-to-long cast truncates toward zero (unlike floor or rounding).
    """
    return prediction.cast("long")


def clamp_forecast(prediction: Column) -> Column:
    """Final forecast: truncate toward zero, then raise negatives to 0.

    A missing prediction stays missing instead of silently becoming 0.
    """
    truncated = truncate_toward_zero(prediction)
    return F.when(truncated.isNull(), F.lit(None).cast("long")).otherwise(F.greatest(truncated, F.lit(0).cast("long")))


def relative_error(label: Column, truncated: Column) -> Column:
    """|y - p| / y when y > 0; else 1 when p > 0; else 0."""
    y = label.cast("double")
    p = truncated.cast("double")
    return (F.when(y > 0, F.abs(y - p) / y)
            .when(p > 0, F.lit(1.0))
            .otherwise(F.lit(0.0)))
