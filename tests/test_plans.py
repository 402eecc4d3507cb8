"""Physical plans: filters reach the scan, no Python in the hot path, no Cartesian products."""

import re

from freshcast.jobs import aggregates, features


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_training_table_plan(spark, small_dir):
    table = features.training_table_for_weeks(spark, small_dir, history=(3, 4), target=5)
    text = plan_text(table)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The feature plan reads the de-duplicated lines staged by week: weeks are pruned as partitions.
    assert re.search(r"PartitionFilters: \[[^\]]*week", text)


def test_popularity_window_prunes_columns_and_weeks(spark, small_dir):
    text = plan_text(aggregates.product_popularity_window(spark, small_dir, weeks=(3, 4)))
    assert "ReadSchema: struct<line_id:bigint,week:int,product_id:bigint,demand:bigint>" in text
    assert "In(week, [3,4])" in text


def test_pair_and_scoring_plans_have_no_cartesian_or_python(spark, small_dir):
    from freshcast.operators import pairs
    from freshcast.operators.lines import demand_lines
    from freshcast.sources import tables
    lines = demand_lines(tables.deliveries(spark, small_dir), extra=("line_id",))
    scoring = features.scoring_features(lines, tables.forecast_requests(spark, small_dir))
    for df in (pairs.weekly_pair_counts(lines), aggregates.basket_pairs(spark, small_dir),
               scoring, features.top_related_products(spark, small_dir)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_pairs_come_from_gathered_baskets_without_a_self_join(spark, small_dir):
    text = plan_text(aggregates.basket_pairs(spark, small_dir))
    assert "Join" not in text
    assert text.count("Exchange") <= 4
