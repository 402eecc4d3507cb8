"""Histories that hold all weeks of a client's item, and where their rows meet the affinity edges."""

import random

from freshcast.operators import features, pairs, skew
from tests.conftest import rows_of

WEEKS = (3, 4, 6)


def _lines(spark):
    """Made-up lines of a few clients that buy some items again and some twice in a week."""
    pick = random.Random(5)
    rows = [(n, pick.choice((3, 4, 5, 6, 8)), pick.randrange(6), pick.randrange(9), pick.randrange(3), pick.randrange(4)) for n in range(240)]
    return spark.createDataFrame(rows, "line_id long, week int, client_id long, product_id long, depot_id long, demand long")


def _block(lines):
    history = pairs.client_history(lines, "product_id", WEEKS)
    keys = lines.where("week = 8").select("client_id", "product_id").distinct()
    return features.item_feature_block(keys, history, pairs.affinity_from_history(history, len(WEEKS)), "product_id", "product", len(WEEKS), 3)


def test_pairing_items_once_for_all_weeks_gives_the_affinity_of_the_weeks(spark, monkeypatch):
    lines = _lines(spark)
    by_week = rows_of(pairs.affinity(lines, "product_id", WEEKS))
    history = pairs.client_history(lines, "product_id", WEEKS)
    assert rows_of(pairs.affinity_from_history(history, len(WEEKS))) == by_week
    monkeypatch.setattr(pairs, "WEEK_BITS", 2)
    assert rows_of(pairs.affinity_from_history(history, len(WEEKS))) == by_week


def test_scores_are_gathered_where_they_met_the_affinity_edges(spark):
    plan = _block(_lines(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Exchange" not in plan[:plan.index("Window")]


def test_an_item_of_many_clients_is_dealt_to_several_tasks_with_the_same_features(spark, monkeypatch):
    lines = _lines(spark)
    whole = rows_of(_block(lines).na.fill(-1))
    monkeypatch.setattr(skew, "SHARED_KEYS", 2)
    assert rows_of(_block(lines).na.fill(-1)) == whole
