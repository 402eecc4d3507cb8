"""Approximate aggregates stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from freshcast.jobs import profile
from freshcast.operators.lines import distinct_lines
from freshcast.sources import tables


def test_distinct_clients_within_five_percent(spark, medium_dir):
    est = profile.approx_distinct_clients(spark, medium_dir)
    exact = (tables.deliveries(spark, medium_dir).groupBy("week", "product_id")
             .agg(F.countDistinct("client_id").alias("n")))
    joined = exact.join(est, ["week", "product_id"], "full")
    assert joined.where(F.col("n").isNull() | F.col("clients_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("clients_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_demand_quantiles_rank_error(spark, small_dir):
    est = {r.product_id: r for r in profile.approx_demand_quantiles(spark, small_dir).collect()}
    lines = distinct_lines(tables.deliveries(spark, small_dir), ["product_id", "demand"]).where("demand is not null")
    values = {}
    for r in lines.collect():
        values.setdefault(r.product_id, []).append(r.demand)
    assert set(values) == set(est)
    for product, demands in values.items():
        n = len(demands)
        assert est[product].lines == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            v = est[product][name]
            assert v in demands
            assert sum(d < v for d in demands) <= q * n + 0.01 * n
            assert sum(d <= v for d in demands) >= q * n - 0.01 * n
