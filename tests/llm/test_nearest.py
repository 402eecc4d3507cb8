import numpy as np
from pyspark.sql import functions as F

from freshcast.llm.nearest import ForestSpec, nearest_vectors


def reference(vectors, queries, k):
    ids = np.array(sorted(vectors))
    table = np.array([vectors[i] for i in ids])
    result = {}
    for q in queries:
        scores = table @ vectors[q]
        order = [j for j in np.lexsort((ids, -np.round(scores, 9))) if ids[j] != q][:k]
        result[q] = [(int(ids[j]), round(float(scores[j]), 6)) for j in order]
    return result


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = {k: (centres[k % 12] + rng.normal(size=16) * 0.7) * rng.uniform(0.5, 2) for k in range(3000)}
    for k in range(0, 3000, 3):
        vectors[k] = vectors[0]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9000, [float("inf")] * 16), (9004, [None] * 16), (None, [1.0] * 16)]
    rows = [(k, v.tolist(), 1) for k, v in vectors.items()] + [(k, v, 1) for k, v in odd] + [(10, vectors[10].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    small = ForestSpec(sample_rows=1000, leaf_rows=60, leaves=30, block_rows=200)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0, k=7, spec=small).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 6)))
    exact = reference(vectors, range(0, 3000, 50), 7)
    assert set(found) == set(exact)
    assert found[0] == exact[0] and found[150] == exact[150]
    assert np.mean([len(set(found[q]) & set(exact[q])) / 7 for q in exact]) >= 0.9


def test_few_and_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, -1.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in nearest_vectors(table, F.col("vec_id") == 1).orderBy("rank").collect()] == [(1, 1, 2, 0.5), (1, 2, 3, 0.0)]
    assert nearest_vectors(table.limit(0), F.lit(True)).collect() == []
