import random

from pyspark.sql import functions as F

from freshcast.llm.quality import score_quality


def test_held_out_quality_with_few_labels(spark):
    """Made-up texts: sentences against repeated and symbol-ridden lines; one row in ten has a label."""
    rng = random.Random(6)
    vocabulary = [f"word{k}"[: rng.randint(3, 7)] for k in range(300)]
    rows = []
    for k in range(1200):
        good = rng.random() < 0.7
        words = [rng.choice(vocabulary) for _ in range(rng.randint(8, 80))]
        text = " ".join(words) + "." if good else rng.choice([" ### $$$ ".join(words), "\n".join([words[0]] * 30)])
        source = rng.choice("abc" if good == (rng.random() < 0.8) else "xyz")
        rows.append((k, text, "en", source, int(good), int(good) if k % 10 == 0 else None))
    rows += [(5000, None, None, None, 0, 3), (5001, "", "en", "a", 0, None), (5002, "x" * 200_000, "en", "a", 0, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, truth int, quality int")
    found = {r.doc_id: r for r in score_quality(table.drop("quality"), table.select("doc_id", "quality"), F.col("doc_id") % 3 != 1).collect()}
    assert set(found) == {r[0] for r in rows} and all(0 <= r.score <= 1 for r in found.values())
    right = [found[r[0]].predicted == r[4] for r in rows[:1200] if found[r[0]].held_out]
    assert sum(right) / len(right) > 0.95


def test_rare_labels_are_all_learned_from(spark):
    """Made-up texts, one label per 1,000 of them: the sample of unlabelled rows leaves the labelled ones in place."""
    good = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    word = lambda k: F.substring(F.md5(F.concat("doc_id", F.lit(f"-{k}"))), 1, 5)
    sentence = F.concat_ws(" ", *(word(k) for k in range(12)))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id")).select(
        "doc_id", F.when(good, sentence).otherwise(F.concat_ws(" ### ", *(word(k % 2) for k in range(12)))).alias("text"),
        F.lit("en").alias("lang"), F.when(good, "a").otherwise("b").alias("source"), good.cast("int").alias("truth"), F.lit(0).alias("label"))
    labels = docs.filter("doc_id % 1000 = 0").select("doc_id", F.col("truth").alias("quality"))
    found = score_quality(docs, labels, F.lit(True), max_unlabelled=500).join(docs.select("doc_id", "truth"), "doc_id")
    assert found.filter("predicted = truth").count() > 0.97 * 60_000


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "text", "en", "a")], "doc_id long, text string, lang string, source string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in score_quality(docs, none, F.lit(True)).collect()] == [0.5]
    assert score_quality(docs.limit(0), none, F.lit(True)).collect() == []
