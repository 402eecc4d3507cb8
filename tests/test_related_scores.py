"""Related scores of items that a client has in several weeks."""

from freshcast.operators import features


def test_an_item_bought_every_week_meets_the_affinity_edges_once(spark):
    keys = spark.createDataFrame([(1, 10)], "client_id long, product_id long")
    items = spark.createDataFrame([(w, 1, 20, 1, w * 2, w) for w in (1, 2, 3)], "week int, client_id long, item long, n_lines long, demand long, slot int")
    weights = spark.createDataFrame([(10, 20, 5)], "item_id long, related_id long, weight long")
    row = features.related_scores(keys, items, weights, "product_id", 3).collect()
    assert [r.asDict() for r in row] == [{"client_id": 1, "product_id": 10, "related_id": 20, "demand_1": 2, "demand_2": 4, "demand_3": 6, "weight": 5}]


def score_rows(spark):
    lines = spark.createDataFrame([(1, 1, 10, 2), (1, 1, 20, 0), (2, 1, 20, 3), (1, None, 10, 5), (1, 1, None, 5)], "week int, client_id long, product_id long, demand long")
    targets = spark.createDataFrame([(7, 1, 10), (8, 1, 10), (9, None, 10), (11, 1, None), (12, 2, 10)], "line_id long, client_id long, product_id long")
    return features.related_score_rows(lines, targets, "product_id", (1, 2))


def test_score_rows_keep_zeros_and_leave_out_slots_without_the_item(spark):
    assert sorted(tuple(r) for r in score_rows(spark).collect()) == [(7, 1, 20, 0), (7, 2, 20, 3), (8, 1, 20, 0), (8, 2, 20, 3)]


def test_scores_are_made_after_the_rows_are_dealt_to_the_target_lines(spark):
    plan = score_rows(spark)._jdf.queryExecution().optimizedPlan().toString()
    assert "struct(slot" in plan
    assert "struct(slot" not in plan[plan.index("Join"):]
