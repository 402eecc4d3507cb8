"""Incremental upkeep and restartable runs."""

import os

import pytest
from freshcast.operators.demand import weekly_popularity_by_kind
from freshcast.operators.pairs import affinity
from freshcast.plans import upsert
from freshcast.plans.incremental import AffinityTable
from freshcast.plans.upsert import WeeklyAggregateStore
from freshcast.session import new_run_dir
from freshcast.sources import tables


def test_merge_adds_up_only_new_lines(spark, monkeypatch):
    """Lines without a client or an item, copies, and a merge that stopped before its tables were written."""
    schema = "line_id long, week int, client_id long, product_id long, depot_id long, demand long"
    first = spark.createDataFrame([(1, 3, 1, 10, 5, 2), (1, 3, 1, 10, 5, 2), (2, 3, None, 10, 5, None), (3, 4, 1, None, 5, 4), (4, None, 1, 10, 5, 9)], schema)
    second = spark.createDataFrame([(1, 3, 1, 10, 5, 2), (5, 3, 1, 10, 6, 7)], schema)
    store = WeeklyAggregateStore(spark, new_run_dir(spark, "upsert_test"))
    added = []
    monkeypatch.setattr(upsert, "weekly_popularity_by_kind", lambda lines: added.append(lines.count()) or weekly_popularity_by_kind(lines))
    store.merge(first.limit(0), merge_id=0)
    store.merge(first, merge_id=1)
    store.store.add(store.store.new_lines(second, 2), 2)
    store.merge(second, merge_id=3)
    store.merge(second, merge_id=4)
    assert added == [3, 1]
    assert sorted(tuple(r) for r in store.popularity().collect()) == [("depot", 3, 5, 2), ("depot", 3, 6, 7), ("depot", 4, 5, 4), ("product", 3, 10, 9)]
    assert [tuple(r) for r in store.client_product_demand().collect()] == [(3, 1, 10, 9)]


def test_affinity_slides_once_only(spark):
    lines = spark.createDataFrame([(w, c, p) for w in (1, 2, 3) for c in range(w + 1) for p in (7, 8)], "week int, client_id long, product_id long")
    table = AffinityTable(spark, new_run_dir(spark, "slide_test"))
    table.write(affinity(lines, "product_id", (1, 2)), version=0, weeks=(1, 2))
    table.slide(lines, "product_id", drop_week=1, add_week=3)
    assert table.weeks() == [2, 3]
    assert sorted(table.read().collect()) == sorted(affinity(lines, "product_id", (2, 3)).collect())
    with pytest.raises(ValueError):
        table.slide(lines, "product_id", drop_week=1, add_week=3)


def success_times(root):
    out = {}
    for dirpath, _, files in os.walk(root):
        for name in files:
            if name == "_SUCCESS":
                out[dirpath] = os.path.getmtime(os.path.join(dirpath, name))
    return out
