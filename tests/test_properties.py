"""Laws of the weekly aggregates on random baskets, against brute-force Python."""

import itertools
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freshcast.operators import approx, demand, pairs

line = st.tuples(st.integers(3, 5), st.integers(1, 6), st.integers(1, 8), st.integers(1, 3),
                 st.one_of(st.none(), st.integers(0, 40)))

SCHEMA = "line_id long, week int, client_id long, product_id long, depot_id long, demand long"


def to_df(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)


def brute_pair_counts(rows, item_pos):
    baskets = defaultdict(Counter)
    for week, client, product, depot, _ in rows:
        item = product if item_pos == "product_id" else depot
        baskets[(week, client)][item] += 1
    counts = Counter()
    for (week, _), items in baskets.items():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(week, a, b)] += 1
        for a, n in items.items():
            if n >= 2:
                counts[(week, a, a)] += 1
    return counts


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_pair_counts_and_affinity_laws(spark, rows):
    df = to_df(spark, rows).withColumn("demand", F.coalesce("demand", F.lit(0)))
    got = {(r.week, r.item_a, r.item_b): r.clients
           for r in pairs.weekly_pair_counts(df).where("kind = 'product'").collect()}
    assert got == dict(brute_pair_counts(rows, "product_id"))
    weights = {(r.item_id, r.related_id): r.weight for r in pairs.affinity(df, "depot_id", [3, 4, 5]).collect()}
    for (a, b), w in weights.items():
        assert weights[(b, a)] == w
        if a == b:
            assert w % 2 == 0


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=1, max_size=40))
def test_popularity_adds_up_and_ignores_partitioning(spark, rows):
    df = to_df(spark, rows).withColumn("demand", F.coalesce("demand", F.lit(0)))
    total = sum(r[4] or 0 for r in rows)
    pop = demand.weekly_popularity_by_kind(df.repartition(3))
    for kind in ("product", "depot"):
        assert pop.where(F.col("kind") == kind).agg(F.sum("popularity")).first()[0] == total
    again = demand.weekly_popularity_by_kind(df.repartition(1).orderBy(F.rand(3)))
    assert sorted(pop.collect()) == sorted(again.collect())


def test_heavy_pairs_error_bounds(spark):
    import random
    rnd = random.Random(11)
    common = [(1, 2)] * 400 + [(3, 4)] * 150 + [(5, 6)] * 40
    rare = [(rnd.randint(10, 400), rnd.randint(401, 800)) for _ in range(9000)]
    rows = common + rare
    df = spark.createDataFrame(rows, "item_a long, item_b long").repartition(6)
    n, exact = len(rows), Counter(rows)
    got = {(r.item_a, r.item_b): r.count_estimate for r in approx.heavy_pairs(df, 0.01, 0.005).collect()}
    for pair, f in exact.items():
        if f >= 0.01 * n:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.005 * n
        assert exact[pair] - 0.005 * n <= est <= exact[pair]
