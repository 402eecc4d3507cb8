import random

import numpy as np

from pyspark.sql import functions as F

from freshcast.llm.toxicity import posterior_labels, score_toxicity


def test_held_out_texts_are_told_apart(spark):
    """Made-up texts: plain words, some with a few insults; a tenth of the labels are wrong."""
    rng = random.Random(2)
    plain = ["river", "la", "über", "table", "when", "green", "you", "stone"]
    rows = []
    for k in range(600):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 400))]
        if toxic := k % 5 == 0:
            for _ in range(2 + len(words) // 80):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "SCUM", "worthless,", "clown"]))
        rows.append((k, " ".join(words), int(toxic), int(toxic) if rng.random() > 0.1 else 1 - int(toxic)))
    rows += [(1000, None, 0, None), (1001, "", 0, 7), (1002, "idiot " * 30_000, 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, truth int, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 1).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out == (i % 3 == 1) for i, r in found.items())
    assert [i for i, _, truth, _ in rows if found[i].predicted != truth] == []


def test_copied_voters_do_not_outvote_others():
    rng = np.random.default_rng(0)
    truth = rng.random(4000) < 0.4
    voter = lambda accuracy: np.where(rng.random(4000) < accuracy, truth, ~truth) * 2 - 1
    poor = voter(0.55)
    ballots = np.stack([voter(0.8), voter(0.8), voter(0.8), voter(0.8), poor, poor, poor], axis=1).astype(np.int8)
    assert ((posterior_labels(ballots) > 0.5) == truth).mean() > 0.85


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "stupid idiot")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, none, F.lit(True)).collect()] == [0.0]
    assert score_toxicity(docs.limit(0), none, F.lit(True)).collect() == []


def test_toxic_words_missing_from_the_lexicon_are_learned(spark):
    """Made-up languages: toxic texts use many words with one beginning, or one whole word, that clean texts use rarely."""
    rng = random.Random(5)
    ends = ["ka", "lu", "mé", "to", "ri", "só", "ve", "na"]
    word = lambda start="": start + "".join(rng.choice(ends) for _ in range(rng.randint(1, 4)))
    rows = []
    for k in range(900):
        toxic = k % 6 == 0
        marker = (lambda: word("zörg")) if k % 4 < 2 else (lambda: "blé")
        words = [marker() if rng.random() < (0.05 if toxic else 0.001) else word() for _ in range(rng.randint(100, 300))]
        rows.append((k, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 5 != 1).collect()}
    wrong = [k for k, _, toxic in rows if found[k].held_out and found[k].predicted != toxic]
    assert len(wrong) <= 2
