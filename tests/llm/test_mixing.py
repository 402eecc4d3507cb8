import random

from freshcast.llm.mixing import mix_sources


def reference_targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_words_taken(spark):
    rng = random.Random(1)
    sources = ["a", "b", None, "c", "é", "zero"] + ["big"] * 6
    rows = []
    for k in range(3000):
        source = rng.choice(sources)
        size = 0 if source == "zero" else int(rng.paretovariate(1.3) * 20) % 3000
        rows.append((k, source, rng.choice([" ", "\n\t"]).join(["é"] * size) if size or k % 2 else None, 7.0))
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, target double")
    found = {r.doc_id: r for r in mix_sources(table).collect()}
    assert {i: r.size for i, r in found.items()} == {k: len((t or "").split()) for k, _, t, _ in rows}
    sizes = {s: sum(found[k].size for k, x, _, _ in rows if x == s) for s in set(sources)}
    targets = reference_targets(sizes)
    for source, size in sizes.items():
        own = [found[k] for k, s, _, _ in rows if s == source]
        assert all(r.source_size == size and abs(r.target - targets[source]) < 1e-6 for r in own)
        assert all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 20
    assert {r.doc_id: r.copies for r in mix_sources(table.repartition(5)).collect()} == {i: r.copies for i, r in found.items()}


def test_preferred_documents_are_drawn_more_often(spark):
    table = spark.range(4000).selectExpr("id doc_id", "if(id % 4 = 0, 'a', 'b') source", "repeat('w ', 10) text", "if(id % 2 = 0, 4.0, 1.0) liking")
    drawn = mix_sources(table, weights=(1,), share=0.5, preference=table["liking"]).filter("copies > 0").selectExpr("doc_id % 2 odd").collect()
    assert 1.5 * sum(r.odd for r in drawn) < sum(1 - r.odd for r in drawn)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).collect() == []
