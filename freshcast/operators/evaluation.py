"""Validation metrics of truncated predictions, per horizon.

y is the label and p the prediction truncated toward zero; e is the relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshcast.functions.predictions import relative_error, truncate_toward_zero
from freshcast.operators.ranks import exact_quantiles

# Error percentiles the validation report prints, by column name.
ERROR_QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p995": 0.995}


def with_errors(scored: DataFrame, label: str = "demand", prediction: str = "prediction") -> DataFrame:
    """Add ``truncated`` (p) and ``e`` (relative error) to scored rows."""
    out = scored.withColumn("truncated", truncate_toward_zero(F.col(prediction)))
    return out.withColumn("e", relative_error(F.col(label), F.col("truncated")))


def summary_metrics(scored: DataFrame, group_cols=("horizon",), label: str = "demand") -> DataFrame:
    """rows, r2, mse, rms_relative_error and total_bias per group, in one aggregate.

    r2 = 1 - SSE / SST is computed as 1 - mse / var_pop(y) (the same ratio, from numerically
    stable moments); it is null when every label is equal.
    """
    y = F.col(label).cast("double")
    p = F.col("truncated").cast("double")
    agg = scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((y - p) * (y - p)).alias("mse"),
        F.var_pop(y).alias("_var"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rms_relative_error"),
        F.sum(F.col(label) - F.col("truncated")).cast("long").alias("total_bias"))
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select(*group_cols, "rows", r2.alias("r2"), "mse", "rms_relative_error", "total_bias")


def error_percentiles(scored: DataFrame, group_cols=("horizon",)) -> DataFrame:
    """Relative-error percentiles by the index rule floor(n*q) of e sorted ascending."""
    return exact_quantiles(scored, list(group_cols), "e", ERROR_QUANTILES)


def approx_error_percentiles(scored: DataFrame, group_cols=("horizon",), accuracy: int = 10_000) -> DataFrame:
    """The same percentiles from a quantile sketch: rank error at most n / accuracy."""
    qs = list(ERROR_QUANTILES.values())
    agg = scored.groupBy(*group_cols).agg(F.percentile_approx("e", qs, accuracy).alias("_q"))
    return agg.select(*group_cols, *[F.col("_q")[i].cast("double").alias(name)
                                     for i, name in enumerate(ERROR_QUANTILES)])


def validation_report(scored: DataFrame, group_cols=("horizon",), label: str = "demand") -> DataFrame:
    """One row per group: rows, r2, mse, rms_relative_error, total_bias, p50, p75, p90, p995."""
    group_cols = list(group_cols)
    summary = summary_metrics(scored, group_cols, label)
    percentiles = error_percentiles(scored, group_cols)
    return summary.join(percentiles, group_cols, "left").select(
        *group_cols, "rows", "r2", "mse", "rms_relative_error", "total_bias", *ERROR_QUANTILES)
