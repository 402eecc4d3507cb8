"""Scaling, gradient-boosted tree models, persistence and scoring, as MLlib pipelines.

A horizon's model is one ``PipelineModel``: a ``SQLTransformer`` that min/max-scales every
feature with the training minima and maxima baked in as literals, a ``VectorAssembler``, and a
``GBTRegressionModel``. Saving the pipeline saves the scaling and the trees together, and loading
it in any session reproduces the same predictions. Training and scoring run on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshcast.functions.predictions import clamp_forecast, truncate_toward_zero

# Boosted-tree settings: squared loss, depth 6, 85% row subsample, 70% feature subsample, 10
# trees, label not transformed. Each tree's update is 0.3 of its residual fit: MLlib fits every
# tree after the first to the squared-loss gradient 2 * (y - F), twice the residual, so a step
# size of 0.15 moves the model by 0.3 of the residual.
SHRINKAGE = 0.3
GBT_PARAMS = dict(lossType="squared", maxDepth=6, subsamplingRate=0.85, featureSubsetStrategy="0.7",
                  maxIter=10, stepSize=SHRINKAGE / 2, maxBins=64, seed=17)

# Rare demand spikes, hundreds of times the usual demand, must not spread to look-alike rows. So a training
# row whose demand is beyond this quantile weighs less, in proportion: it pulls no more than one at the quantile.
SPIKE_QUANTILE = 0.99

# Each leaf holds at least a share of its tree's rows. All of these shares let trees reach full depth; which
# one suits the rows is found by cross-validation of the first trees on at most LEAF_SAMPLE_ROWS training rows.
LEAF_SHARES = (0.002, 0.02, 0.1)
LEAF_SAMPLE_ROWS = 20_000
LEAF_FOLDS = 2
LEAF_TREES = 3

SCALED_PREFIX = "scaled__"


def minmax_stats(train: DataFrame, features: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum of every feature over training rows: (group..., feature, min, max).

    One aggregate computes all of them; a group with no training rows gets no stats row, and
    callers that need one row per feature left-join to the feature list.
    """
    aggs = []
    for c in features:
        aggs += [F.min(F.col(c)).cast("double").alias(f"min__{c}"), F.max(F.col(c)).cast("double").alias(f"max__{c}")]
    wide = train.groupBy(*group_cols).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"min__{c}").alias("min"),
                              F.col(f"max__{c}").alias("max")) for c in features])
    return wide.select(*group_cols, F.inline(rows))


def scaled(value, lo, hi):
    """(x - min) / (max - min), or x - min when max = min; never clipped."""
    span = hi - lo
    return (value - lo) / F.when(span == 0, F.lit(1.0)).otherwise(span)


def minmax_transform(rows: DataFrame, stats: DataFrame, features: Sequence[str],
                     group_cols: Sequence[str]) -> DataFrame:
    """Add ``features_scaled`` (array<double>) to each row using its group's stats.

    The stats table has one row per group and feature; it is pivoted to one row per group (a
    table as small as the number of horizons) and joined to the rows.
    """
    group_cols = list(group_cols)
    wide = stats.groupBy(*group_cols).agg(
        *[F.first(F.when(F.col("feature") == c, F.col("min")), ignorenulls=True).alias(f"min__{c}") for c in features],
        *[F.first(F.when(F.col("feature") == c, F.col("max")), ignorenulls=True).alias(f"max__{c}") for c in features])
    joined = rows.join(wide, group_cols, "left")
    values = [scaled(F.col(c).cast("double"), F.col(f"min__{c}"), F.col(f"max__{c}")) for c in features]
    return joined.select(*rows.columns, F.array(*values).alias("features_scaled"))


def _literal(value: float) -> str:
    if value is None or math.isnan(value) or math.isinf(value):
        raise ValueError("scaling needs finite training minima and maxima")
    return f"CAST('{float(value)!r}' AS DOUBLE)"


def scaler_stage(train: DataFrame, features: Sequence[str]) -> SQLTransformer:
    """Fit min/max scaling on training rows and return it as a SQL stage with fixed constants.

    Only the 2 * len(features) fitted numbers reach the driver.
    """
    stats = minmax_stats(train, features).collect()
    by_name = {r["feature"]: (r["min"], r["max"]) for r in stats}
    if not by_name or any(v[0] is None for v in by_name.values()):
        raise ValueError("no training rows to fit the scaling on")
    parts = []
    for c in features:
        lo, hi = by_name[c]
        span = hi - lo if hi != lo else 1.0
        parts.append(f"(CAST(`{c}` AS DOUBLE) - {_literal(lo)}) / {_literal(span)} AS `{SCALED_PREFIX}{c}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def _trees(**params) -> GBTRegressor:
    return GBTRegressor(featuresCol="features_vector", labelCol="label_value", weightCol="row_weight", predictionCol="prediction", **params)


def choose_leaf_share(prepared: DataFrame, params: dict) -> float:
    """The share of LEAF_SHARES whose trees have the smallest weighted squared error on training rows left out of their fit.

    ``prepared`` has the columns features_vector, label_value and row_weight. Ties go to the smaller share.
    """
    prepared = prepared.select("features_vector", "label_value", "row_weight")
    fraction = min(1.0, LEAF_SAMPLE_ROWS / max(prepared.count(), 1))
    # So few rows are fitted fastest in one task; the fits run beside one another.
    sample = prepared.sample(fraction, seed=params["seed"]).repartition(1).withColumn("fold", F.floor(F.rand(params["seed"]) * LEAF_FOLDS)).persist()

    def squared_error(case: tuple[float, int]) -> float:
        share, fold = case
        left_out, rest = sample.where(F.col("fold") == fold), sample.where(F.col("fold") != fold)
        if left_out.isEmpty() or rest.isEmpty():
            return 0.0
        scored = _trees(**{**params, "maxIter": LEAF_TREES}, minWeightFractionPerNode=share).fit(rest).transform(left_out)
        return scored.agg(F.sum(F.col("row_weight") * F.pow(F.col("label_value") - F.col("prediction"), 2))).first()[0]

    cases = [(share, fold) for share in LEAF_SHARES for fold in range(LEAF_FOLDS)]
    with ThreadPoolExecutor(max_workers=len(cases)) as pool:
        errors = list(pool.map(squared_error, cases))
    sample.unpersist()
    return min(LEAF_SHARES, key=lambda share: sum(e for (s, _), e in zip(cases, errors) if s == share))


def fit_models(train: DataFrame, features: Sequence[str], settings: Sequence[dict], label: str = "demand") -> list[PipelineModel]:
    """One fitted pipeline of scaling and boosted trees for each of ``settings``, which replace single GBT_PARAMS.

    All share the scaling, the row weights and, unless it is set, the leaf size of ``choose_leaf_share``.
    """
    features = list(features)
    scaler = scaler_stage(train, features)
    assembler = VectorAssembler(inputCols=[SCALED_PREFIX + c for c in features], outputCol="features_vector")
    labelled = train.withColumn("label_value", F.col(label).cast("double"))
    limit = F.lit(max(labelled.agg(F.percentile_approx("label_value", SPIKE_QUANTILE)).first()[0], 1.0))
    prepared = assembler.transform(scaler.transform(labelled.withColumn("row_weight", limit / F.greatest("label_value", limit))))
    leaf = {}
    if any("minWeightFractionPerNode" not in s for s in settings):
        leaf["minWeightFractionPerNode"] = choose_leaf_share(prepared, GBT_PARAMS)
    fit = lambda own: PipelineModel(stages=[scaler, assembler, _trees(**{**GBT_PARAMS, **leaf, **own}).fit(prepared)])
    with ThreadPoolExecutor(max_workers=max(1, min(len(settings), 6))) as pool:
        return list(pool.map(fit, settings))


def fit_model(train: DataFrame, features: Sequence[str], label: str = "demand") -> PipelineModel:
    """Fit scaling and boosted trees on training rows; returns the fitted pipeline."""
    return fit_models(train, features, [{}], label)[0]


def predict(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Raw predictions for ``rows``, keeping the ``keep`` columns."""
    return model.transform(rows).select(*keep, F.col("prediction").cast("double"))


def predict_each(models: Sequence[PipelineModel], rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """``rows`` with a column of raw predictions for each of ``models``, and the names of these columns.

    The models are from one call of ``fit_models``. So they share their scaling, and the features are prepared once for all of them.
    """
    names = [f"model_{number}" for number in range(len(models))]
    scored = PipelineModel(stages=models[0].stages[:-1]).transform(rows)
    for name, model in zip(names, models):
        scored = model.stages[-1].transform(scored).withColumnRenamed("prediction", name)
    return scored.select(*rows.columns, *names), names


def forecast(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Final whole-unit forecasts: raw prediction truncated toward zero, negatives raised to 0."""
    return predict(model, rows, keep).select(*keep, clamp_forecast(F.col("prediction")).alias("forecast"))


def with_truncated(predictions: DataFrame) -> DataFrame:
    return predictions.withColumn("truncated", truncate_toward_zero(F.col("prediction")))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """Load a saved model in ``spark``, or in the active session."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)
