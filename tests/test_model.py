"""Model training on a planted signal, persistence and per-week model choice."""

import random

import pytest
from pyspark.sql import functions as F

from freshcast.operators.evaluation import summary_metrics, with_errors
from freshcast.plans import model as model_ops

FEATURES = ["f1", "f2", "f3", "const"]


def planted(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        level = rnd.randint(1, 40)
        rows.append((i, level, rnd.randint(0, 5), level + rnd.randint(-1, 1), 7, max(0, level + rnd.randint(-1, 1))))
    return spark.createDataFrame(rows, "line_id long, f1 long, f2 long, f3 long, const long, demand long")


def test_scaling_uses_training_rows_and_keeps_constant_columns(spark):
    train = spark.createDataFrame([(0, 5), (5, 5), (10, 5)], "a long, b long")
    rows = spark.createDataFrame([(5, 5), (20, 7), (-10, 5)], "a long, b long").withColumn("g", F.lit(1))
    stats = model_ops.minmax_stats(train.withColumn("g", F.lit(1)), ["a", "b"], ["g"])
    got = [r.features_scaled for r in model_ops.minmax_transform(rows, stats, ["a", "b"], ["g"]).collect()]
    assert sorted(got) == sorted([[0.5, 0.0], [2.0, 2.0], [-1.0, 0.0]])


def test_models_of_one_fit_share_the_prepared_features(spark):
    data = planted(spark, n=200)
    models = model_ops.fit_models(data, FEATURES, [{"maxDepth": depth, "maxIter": 2} for depth in (2, 4)])
    scored, names = model_ops.predict_each(models, data)
    got = {r.line_id: tuple(r[name] for name in names) for r in scored.collect()}
    alone = [{r.line_id: r.prediction for r in model_ops.predict(model, data, ["line_id"]).collect()} for model in models]
    assert got == {key: (alone[0][key], alone[1][key]) for key in alone[0]}
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("UDF(struct(") == 1
