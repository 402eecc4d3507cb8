"""Jobs that scale features, fit per-horizon models, persist them and forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.jobs import features as feature_jobs
from freshcast.jobs.legacy import HOLDOUT_ROWS, holdout_roles, import_legacy_scoring_rows, training_rows
from freshcast.operators.evaluation import validation_report, with_errors
from freshcast.operators.lines import distinct_lines
from freshcast.plans import horizons
from freshcast.plans import model as model_ops
from freshcast.schema import FEATURE_COLUMNS, HORIZON_NEXT_WEEK, HORIZON_TWO_WEEKS
from freshcast.session import new_run_dir
from freshcast.spec import NEXT_WEEK, TWO_WEEKS
from freshcast.sources import tables

# Request week -> horizon of the model that forecasts it.
WEEK_HORIZON = {10: HORIZON_NEXT_WEEK, 11: HORIZON_TWO_WEEKS}

# Holdout size for tables built from the delivery lines, when no other is given. Full-size
# tables hold out 10,000 rows; this default leaves training rows in sample folders of a few hundred.
DELIVERY_HOLDOUT_ROWS = 200

# The same for models fitted on the feature rows of an earlier run, whose samples are smaller still.
LEGACY_HOLDOUT_ROWS = 50


def _legacy_roles(spark: SparkSession, tables_dir: str, holdout_rows: int) -> DataFrame:
    return holdout_roles(training_rows(spark, tables_dir), holdout_rows)


def minmax_fit(spark: SparkSession, tables_dir: str, holdout_rows: int = HOLDOUT_ROWS) -> DataFrame:
    """Per horizon and feature: min and max over training rows only (null without training rows)."""
    rows = _legacy_roles(spark, tables_dir, holdout_rows)
    stats = model_ops.minmax_stats(rows.where(F.col("role") == "train"), FEATURE_COLUMNS, ["horizon"])
    names = F.explode(F.array(*[F.lit(c) for c in FEATURE_COLUMNS])).alias("feature")
    grid = rows.select("horizon").distinct().select("horizon", names)
    return grid.join(stats, ["horizon", "feature"], "left").select("horizon", "feature", "min", "max")


def minmax_transform(spark: SparkSession, tables_dir: str, holdout_rows: int = HOLDOUT_ROWS) -> DataFrame:
    """Every legacy training and holdout row scaled with its horizon's training min and max."""
    rows = _legacy_roles(spark, tables_dir, holdout_rows)
    stats = model_ops.minmax_stats(rows.where(F.col("role") == "train"), FEATURE_COLUMNS, ["horizon"])
    out = model_ops.minmax_transform(rows, stats, FEATURE_COLUMNS, ["horizon"])
    return out.select("horizon", "position", F.col("features_scaled").alias("features"))


def train_legacy_models(spark: SparkSession, tables_dir: str,
                        holdout_rows: int = LEGACY_HOLDOUT_ROWS) -> horizons.HorizonModels:
    """Fit and save one model per horizon on the legacy training rows; score their holdouts."""
    rows = _legacy_roles(spark, tables_dir, holdout_rows)
    splits = {}
    for horizon in (HORIZON_NEXT_WEEK, HORIZON_TWO_WEEKS):
        mine = rows.where(F.col("horizon") == horizon)
        splits[horizon] = (mine.where(F.col("role") == "holdout"), mine.where(F.col("role") == "train"))
    return horizons.train_horizons(spark, splits, FEATURE_COLUMNS, ["position"],
                                   new_run_dir(spark, "legacy_models"))


def train_per_horizon(spark: SparkSession, tables_dir: str, holdout_rows: int = LEGACY_HOLDOUT_ROWS) -> DataFrame:
    """Holdout predictions of one scaled boosted-tree model per horizon (models and report saved)."""
    trained = train_legacy_models(spark, tables_dir, holdout_rows)
    return trained.holdout.select("horizon", "position", "demand", "prediction")


def persist_and_reload_model(spark: SparkSession, tables_dir: str,
                             holdout_rows: int = LEGACY_HOLDOUT_ROWS) -> DataFrame:
    """Week-10 scoring rows scored by the next-week model before saving and after reloading it
    in a new session."""
    trained = train_legacy_models(spark, tables_dir, holdout_rows)
    rows = import_legacy_scoring_rows(spark, tables_dir).where(F.col("week") == 10)
    keep = ["path", "line_no", "id"]
    before = model_ops.predict(trained.models[HORIZON_NEXT_WEEK], rows, keep).withColumnRenamed("prediction", "before")
    fresh = spark.newSession()
    reloaded = model_ops.load_model(trained.paths[HORIZON_NEXT_WEEK], fresh)
    fresh_rows = import_legacy_scoring_rows(fresh, tables_dir).where(F.col("week") == 10)
    after_path = new_run_dir(spark, "reloaded_predictions")
    model_ops.predict(reloaded, fresh_rows, keep).write.mode("errorifexists").parquet(after_path)
    after = spark.read.parquet(after_path).withColumnRenamed("prediction", "after")
    return before.join(after.select("path", "line_no", "after"), ["path", "line_no"]).select(
        "path", "line_no", "id", "before", "after")


def batch_predict(spark: SparkSession, tables_dir: str, holdout_rows: int = LEGACY_HOLDOUT_ROWS) -> DataFrame:
    """Week-10 legacy scoring rows forecast with the saved next-week scaling and model."""
    trained = train_legacy_models(spark, tables_dir, holdout_rows)
    saved = model_ops.load_model(trained.paths[HORIZON_NEXT_WEEK])
    rows = import_legacy_scoring_rows(spark, tables_dir).where(F.col("week") == 10)
    return model_ops.forecast(saved, rows, ["path", "line_no", "id"])


def forecast_horizons(spark: SparkSession, tables_dir: str, holdout_rows: int = LEGACY_HOLDOUT_ROWS) -> DataFrame:
    """Weeks 10 and 11 of the legacy scoring rows, each forecast with its own horizon's saved
    model, in one table and one forecast CSV (week-10 rows first)."""
    trained = train_legacy_models(spark, tables_dir, holdout_rows)
    week_models = {w: model_ops.load_model(trained.paths[h]) for w, h in WEEK_HORIZON.items()}
    rows = import_legacy_scoring_rows(spark, tables_dir)
    out = horizons.forecast_weeks(rows, week_models, ["path", "line_no", "week", "id"])
    horizons.write_forecast_csv(out, new_run_dir(spark, "legacy_forecast_csv"), ["week", "path", "line_no"])
    return out


def train_delivery_models(spark: SparkSession, tables_dir: str,
                          holdout_rows: int = DELIVERY_HOLDOUT_ROWS) -> horizons.HorizonModels:
    """Build both labelled tables, hold out the first rows by line_id, fit and save per horizon."""
    by_target = feature_jobs.training_tables(spark, tables_dir)
    labelled = {HORIZON_NEXT_WEEK: by_target[NEXT_WEEK.targets[0]],
                HORIZON_TWO_WEEKS: by_target[TWO_WEEKS.targets[0]]}
    splits = {h: horizons.split_by_key(t, "line_id", holdout_rows) for h, t in labelled.items()}
    return horizons.train_horizons(spark, splits, FEATURE_COLUMNS, ["line_id"],
                                   new_run_dir(spark, "delivery_models"))


def train_and_validate_horizons(spark: SparkSession, tables_dir: str,
                                holdout_rows: int = DELIVERY_HOLDOUT_ROWS) -> DataFrame:
    """Holdout predictions of the per-horizon models trained on the delivery-line tables."""
    trained = train_delivery_models(spark, tables_dir, holdout_rows)
    return model_ops.with_truncated(trained.holdout).select(
        "horizon", "line_id", "demand", "prediction", "truncated")


def forecast_requests_csv(spark: SparkSession, tables_dir: str,
                          holdout_rows: int = DELIVERY_HOLDOUT_ROWS) -> DataFrame:
    """Forecast every request with its week's saved horizon model; write the forecast CSV."""
    trained = train_delivery_models(spark, tables_dir, holdout_rows)
    week_models = {w: model_ops.load_model(trained.paths[h]) for w, h in WEEK_HORIZON.items()}
    scoring = feature_jobs.scoring_table(spark, tables_dir)
    out = horizons.forecast_weeks(scoring, week_models, ["id", "week"])
    horizons.write_forecast_csv(out, new_run_dir(spark, "forecast_csv"), ["week", "id"])
    return out.select("id", "forecast")


def forecast_error_by_depot(spark: SparkSession, tables_dir: str,
                            holdout_rows: int = DELIVERY_HOLDOUT_ROWS) -> DataFrame:
    """Validation metrics of the per-horizon models for each depot's holdout lines.

    One row per (horizon, depot_id): rows, R², MSE, RMS relative error, total bias and error
    percentiles, to show at which depots forecasts fail. The depot comes from the line itself.
    """
    holdout = model_ops.with_truncated(train_delivery_models(spark, tables_dir, holdout_rows).holdout)
    depots = distinct_lines(tables.deliveries(spark, tables_dir), ["depot_id"], weeks=(8, 9))
    scored = with_errors(holdout.join(depots.select("line_id", "depot_id"), "line_id"))
    return validation_report(scored, group_cols=("horizon", "depot_id"))
