"""The hand-worked example: three clients, two history weeks (3, 4) and target week 5."""

from pyspark.sql import functions as F

from freshcast.operators import demand, features, pairs
from freshcast.operators.lines import demand_or_zero
from freshcast.spec import FeatureSpec

# (line_id, week, depot, client, product, demand)
GOLDEN = [
    (1, 3, 10, 1, 100, 2), (2, 3, 10, 1, 100, 3), (3, 3, 10, 1, 200, 4), (4, 3, 10, 2, 200, 1),
    (5, 3, 20, 2, 100, 6), (6, 3, 20, 2, 300, 0), (7, 3, 30, 3, 400, 7), (8, 4, 10, 1, 100, 1),
    (9, 4, 10, 1, 200, 2), (10, 4, 10, 1, 300, 3), (11, 4, 10, 1, 400, 4), (12, 4, 20, 2, 100, 5),
    (13, 5, 10, 1, 100, 9), (14, 5, 10, 2, 200, 2), (15, 5, 30, 3, 400, 0), (16, 5, 20, 9, 100, 4),
    (17, 5, 99, 1, 999, 1),
]

EXPECTED_ROWS = {
    13: [5, 12, 10, 0, 9, 36, 1, 6, 6, 4, 10, 40, 17, 20, 9],
    14: [1, 18, 0, 0, 1, 6, 0, 15, 0, 0, 0, 5, 7, 20, 2],
    15: [7, 0, 0, 0, 7, 0, 0, 0, 0, 0, 0, 0, 11, 7, 0],
    16: [0] * 12 + [17, 11, 4],
    17: [0] * 12 + [0, 0, 1],
}


def golden_lines(spark):
    df = spark.createDataFrame(GOLDEN, "line_id long, week int, depot_id long, client_id long, product_id long, demand long")
    return df.withColumn("demand", demand_or_zero())


def test_training_rows(spark):
    lines = golden_lines(spark)
    spec = FeatureSpec(history=(3, 4), targets=(5,))
    targets = lines.where("week = 5").select("line_id", "client_id", "product_id", "depot_id",
                                             F.col("demand").alias("label"))
    table = features.feature_table(lines, targets, spec, carry=["line_id", "label"])
    got = {r["line_id"]: [r[c] for c in spec.columns] + [r["label"]] for r in table.collect()}
    assert got == EXPECTED_ROWS


def test_training_rows_from_stored_weekly_tables(spark):
    lines = golden_lines(spark)
    spec = FeatureSpec(history=(3, 4), targets=(5,))
    targets = lines.where("week = 5").select("line_id", "client_id", "product_id", "depot_id", F.col("demand").alias("label"))
    weekly = features.WeeklyTables(demand.weekly_popularity_by_kind(lines), pairs.weekly_pair_counts(lines))
    table = features.feature_table(lines, targets, spec, carry=["line_id", "label"], weekly=weekly)
    assert {r["line_id"]: [r[c] for c in spec.columns] + [r["label"]] for r in table.collect()} == EXPECTED_ROWS


def test_related_scores_of_one_line(spark):
    """Client 1 had products 100 (5 units) and 200 (4) in week 3; both relate to product 100, with weights 2 and 3."""
    lines = golden_lines(spark)
    line = lines.where("line_id = 13").select("line_id", "client_id", "product_id", "depot_id")
    scores = features.related_score_rows(lines, line, "product_id", (3, 4)).where("slot = 1")
    assert sorted((r.related_id, r.score) for r in scores.collect()) == [(100, 10), (200, 12)]
    top = {r.slot: r.scores for r in features.top_related(lines, line, "product_id", (3, 4), 3).collect()}
    assert top == {1: [12, 10, 0], 2: [6, 6, 4]}
    depots = features.related_score_rows(lines, line, "depot_id", (3, 4)).collect()
    assert sorted((r.slot, r.related_id, r.score) for r in depots) == [(1, 10, 36), (2, 10, 40)]


def test_popularity(spark):
    lines = golden_lines(spark)
    weekly = {(r.week, r.product_id): r.popularity for r in demand.weekly_popularity(lines, "product_id").collect()}
    assert weekly[(3, 100)] == 11 and weekly[(3, 300)] == 0 and weekly[(4, 400)] == 4
    window = {r.depot_id: r.popularity for r in demand.popularity_window(lines, "depot_id", [3, 4]).collect()}
    assert window == {10: 20, 20: 11, 30: 7}


def test_pairs_and_affinity(spark):
    lines = golden_lines(spark)
    counts = {(r.kind, r.week, r.item_a, r.item_b): r.clients
              for r in pairs.weekly_pair_counts(lines.where("week in (3, 4)")).collect()}
    assert counts[("product", 3, 100, 100)] == 1
    assert counts[("product", 3, 100, 200)] == 2
    assert counts[("depot", 3, 10, 20)] == 1 and counts[("depot", 3, 20, 20)] == 1
    assert ("product", 3, 200, 200) not in counts
    weights = {(r.item_id, r.related_id): r.weight for r in pairs.affinity(lines, "product_id", [3, 4]).collect()}
    expected = {(100, 100): 2, (100, 200): 3, (100, 300): 2, (100, 400): 1, (200, 300): 2, (200, 400): 1, (300, 400): 1}
    for (a, b), w in expected.items():
        assert weights[(a, b)] == w and weights[(b, a)] == w
    depot = {(r.item_id, r.related_id): r.weight for r in pairs.affinity(lines, "depot_id", [3, 4]).collect()}
    assert depot == {(10, 10): 4, (10, 20): 1, (20, 10): 1, (20, 20): 2}


def test_target_must_follow_history():
    import pytest
    with pytest.raises(ValueError):
        FeatureSpec(history=(3, 5), targets=(4,))


def test_heavy_groups_split_give_same_rows(spark, monkeypatch):
    from freshcast.operators import skew
    lines = golden_lines(spark)
    spec = FeatureSpec(history=(3, 4), targets=(5,))
    targets = lines.where("week = 5").select("line_id", "client_id", "product_id", "depot_id",
                                             F.col("demand").alias("label"))
    plain = sorted(features.feature_table(lines, targets, spec, carry=["line_id", "label"]).collect())
    plain_pairs = sorted(pairs.weekly_pair_counts(lines).collect())
    monkeypatch.setattr(skew, "HEAVY_ROWS", 1)
    monkeypatch.setattr(skew, "PARTS", 3)
    assert sorted(features.feature_table(lines, targets, spec, carry=["line_id", "label"]).collect()) == plain
    assert sorted(pairs.weekly_pair_counts(lines).collect()) == plain_pairs
