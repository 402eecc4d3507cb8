"""Jobs over scored holdout rows: prediction post-processing and validation metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.functions.predictions import clamp_forecast
from freshcast.operators import evaluation as ev
from freshcast.sources import tables


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.with_errors(tables.scored_holdout(spark, tables_dir))


def truncate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw validation predictions as whole units, truncated toward zero (negatives kept)."""
    return _scored(spark, tables_dir).select("row_id", "horizon", "demand", "truncated")


def clamp_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final forecasts: truncated toward zero, then negatives raised to zero."""
    return tables.scored_holdout(spark, tables_dir).select(
        "row_id", "horizon", clamp_forecast(F.col("prediction")).alias("forecast"))


def relative_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each validation row's relative error, with the zero-demand rule."""
    return _scored(spark, tables_dir).select("row_id", "horizon", "e")


def metric_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of truncated predictions per horizon."""
    return ev.summary_metrics(_scored(spark, tables_dir)).select("horizon", "r2")


def metric_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of truncated predictions per horizon."""
    return ev.summary_metrics(_scored(spark, tables_dir)).select("horizon", "mse")


def metric_rms_relative_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean square relative error per horizon."""
    return ev.summary_metrics(_scored(spark, tables_dir)).select("horizon", "rms_relative_error")


def metric_total_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed total error per horizon; positive means under-forecast."""
    return ev.summary_metrics(_scored(spark, tables_dir)).select("horizon", "total_bias")


def metric_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative-error percentiles per horizon by the floor(n*q) index rule."""
    return ev.error_percentiles(_scored(spark, tables_dir))


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation summary row per horizon."""
    return ev.validation_report(_scored(spark, tables_dir))


def approx_error_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative-error percentiles per horizon from a quantile sketch (small rank error)."""
    return ev.approx_error_percentiles(_scored(spark, tables_dir))


# Reference (DuckDB) for the validation report: truncation with trunc(), the zero-demand error
# rule, and the floor(n*q) index percentile taken from a row_number over e.
VALIDATION_REPORT_SQL = """
WITH s AS (
    SELECT horizon, demand AS y, trunc(prediction)::BIGINT AS p FROM scored_holdout
), e AS (
    SELECT *, CASE WHEN y > 0 THEN abs(y - p) / y::DOUBLE WHEN p > 0 THEN 1.0 ELSE 0.0 END AS e FROM s
), m AS (
    SELECT horizon, count(*) AS rows,
           CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - p) * (y - p)) / var_pop(y) END AS r2,
           avg((y - p) * (y - p)) AS mse, sqrt(avg(e * e)) AS rms_relative_error,
           sum(y - p)::BIGINT AS total_bias
    FROM e GROUP BY horizon
), r AS (
    SELECT horizon, e, row_number() OVER (PARTITION BY horizon ORDER BY e) - 1 AS idx,
           count(*) OVER (PARTITION BY horizon) AS n FROM e
)
SELECT m.*,
       (SELECT e FROM r WHERE r.horizon = m.horizon AND idx = floor(n * 0.5)) AS p50,
       (SELECT e FROM r WHERE r.horizon = m.horizon AND idx = floor(n * 0.75)) AS p75,
       (SELECT e FROM r WHERE r.horizon = m.horizon AND idx = floor(n * 0.9)) AS p90,
       (SELECT e FROM r WHERE r.horizon = m.horizon AND idx = floor(n * 0.995)) AS p995
FROM m
"""
