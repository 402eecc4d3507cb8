"""Prediction post-processing and validation metrics on the worked example."""

import pytest
from pyspark.sql import functions as F

from freshcast.functions.predictions import clamp_forecast
from freshcast.operators import evaluation

EXAMPLE = [(10, 8.9), (4, 4.2), (0, 0.7), (0, 3.1), (5, -1.6), (2, 5.0), (8, 6.99), (1, 1.5)]


def scored(spark, rows=EXAMPLE, horizon="next_week"):
    data = [(i, horizon, y, p) for i, (y, p) in enumerate(rows)]
    return spark.createDataFrame(data, "row_id long, horizon string, demand long, prediction double")


def test_truncate_clamp_and_errors(spark):
    df = evaluation.with_errors(scored(spark)).withColumn("forecast", clamp_forecast(F.col("prediction")))
    got = [(r.truncated, r.forecast, round(r.e, 6)) for r in df.orderBy("row_id").collect()]
    assert got == [(8, 8, 0.2), (4, 4, 0.0), (0, 0, 0.0), (3, 3, 1.0), (-1, 0, 1.2), (5, 5, 1.5), (6, 6, 0.25), (1, 1, 0.0)]


def test_validation_report(spark):
    row = evaluation.validation_report(evaluation.with_errors(scored(spark))).first()
    assert row.rows == 8
    assert row.r2 == pytest.approx(0.364103, abs=1e-6)
    assert row.mse == pytest.approx(7.75)
    assert row.rms_relative_error == pytest.approx(0.773991, abs=1e-6)
    assert row.total_bias == 4
    assert (row.p50, row.p75, row.p90, row.p995) == (0.25, 1.2, 1.5, 1.5)


def test_r2_null_for_constant_label(spark):
    row = evaluation.summary_metrics(evaluation.with_errors(scored(spark, [(3, 1.0), (3, 2.5)]))).first()
    assert row.r2 is None


def test_percentiles_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), rnd.uniform(-3, 25)) for _ in range(997)]
    df = evaluation.with_errors(scored(spark, rows, "h"))
    errors = sorted(r.e for r in df.collect())
    exact = evaluation.error_percentiles(df).first()
    for name, q in evaluation.ERROR_QUANTILES.items():
        assert exact[name] == errors[int(len(errors) * q)]
    approx = evaluation.approx_error_percentiles(df).first()
    for name, q in evaluation.ERROR_QUANTILES.items():
        target = int(len(errors) * q)
        ranks = [i for i, e in enumerate(errors) if e == approx[name]]
        assert min(abs(i - target) for i in ranks) <= 0.005 * len(errors) + 1


def test_grouped_percentiles_match_brute_force(spark):
    import random
    rnd = random.Random(9)
    data = [(i, f"g{rnd.randint(0, 6)}", rnd.randint(0, 12), rnd.uniform(-2, 15)) for i in range(1500)]
    df = evaluation.with_errors(spark.createDataFrame(data, "row_id long, horizon string, demand long, prediction double"))
    by_group = {}
    for r in df.collect():
        by_group.setdefault(r.horizon, []).append(r.e)
    got = {r.horizon: r for r in evaluation.validation_report(df).collect()}
    assert set(got) == set(by_group)
    for group, errors in by_group.items():
        errors.sort()
        assert got[group].rows == len(errors)
        for name, q in evaluation.ERROR_QUANTILES.items():
            assert got[group][name] == errors[int(len(errors) * q)]


def test_ungrouped_exact_quantiles(spark):
    from freshcast.operators.ranks import exact_quantiles
    values = [float(v % 37) for v in range(1001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, [], "x", {"p50": 0.5, "p90": 0.9}).first()
    ordered = sorted(values)
    assert (got.p50, got.p90) == (ordered[500], ordered[900])
