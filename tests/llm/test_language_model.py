"""Language-model scores against exact counts and on unseen texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from freshcast.llm.language_model import LogFrequencyFilter, ModelSpec, score_texts

SMALL = dict(filter_bits=1 << 20, capacity=1 << 16, segment_tokens=1 << 16)
SCHEMA = "doc_id long, text string, hash string, n long, tokens int"


def tokens_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("dictionary_words", [0, 3, 1 << 19])
def test_unigram_figures_equal_exact_counts(spark, dictionary_words):
    """Words in the shipped dictionary and words counted by a join give the same figures."""
    texts = ["The cat the CAT", None, "", "  \t\n", "Ünder ünder under", "the\u00a0cat the", "a b c " * 3000, "x", "x", "new words the"]
    rows = [(k, text, "clash", 5, 1) for k, text in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, SCHEMA), learn_from=F.col("doc_id") < 8, spec=ModelSpec(dictionary_words=dictionary_words, **SMALL))
    counts = Counter(token for text in texts[:8] for token in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    results = {r.doc_id: r for r in found.collect()}
    assert sorted(results) == list(range(len(texts)))
    for k, text in enumerate(texts):
        tokens, row = tokens_of(text), results[k]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (k >= 8, len(tokens), sum(t in counts for t in tokens), total)
        expected = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert row.base_score == pytest.approx(expected, rel=1e-9)
        assert row.score <= 0


def test_word_pairs_help_on_unseen_texts(spark):
    """Made-up texts in which every word has two usual followers: the pair model must beat single words."""
    rng, rows = random.Random(1), []
    for k in range(600):
        words = [rng.randrange(50)]
        for _ in range(80):
            words.append((words[-1] * 7 + rng.choice([1, 2])) % 50)
        rows.append((k, " ".join(f"w{w}" for w in words), "", 0, 0))
    found = score_texts(spark.createDataFrame(rows, SCHEMA), learn_from=F.col("doc_id") % 5 != 1, spec=ModelSpec(**SMALL))
    unseen = found.filter("held_out").agg(F.sum("score").alias("pairs"), F.sum("base_score").alias("words")).first()
    assert unseen.pairs > 0.75 * unseen.words


def pair_probability(learned, frequent_words):
    """The exact pair model: (context, word) -> probability, with all words outside ``frequent_words`` as one class."""
    counts = Counter(token for text in learned for token in tokens_of(text))
    total, distinct = sum(counts.values()), len(counts)
    single = lambda word: (counts[word] + 0.5) / (total + 0.5 * (distinct + 1))
    group = lambda word: word if word in frequent_words else "other"
    pairs, contexts, shares = Counter(), Counter(), Counter()
    for text in learned:
        before = "start"
        for token in tokens_of(text):
            pairs[before, group(token)] += 1
            contexts[before] += 1
            before = group(token)
    for word in [*counts, "never seen"]:
        shares[group(word)] += single(word)

    def probability(context, word):
        context = context if context == "start" else group(context)
        chance = (pairs[context, group(word)] + 300 * shares[group(word)]) / (contexts[context] + 300)
        return chance * single(word) / shares[group(word)]

    for context in ("start", *counts):
        assert sum(probability(context, word) for word in [*counts, "never seen"]) == pytest.approx(1)
    return probability


@pytest.mark.parametrize("capacity", [1 << 16, 3_000])
@pytest.mark.parametrize("dictionary_words", [0, 1 << 19])
def test_scores_equal_an_exact_pair_model(spark, dictionary_words, capacity):
    """Made-up texts; every pair counts, whether it is frequent or stands in one of several further filters."""
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(rng.randrange(60))) for _ in range(400)] + ["only here twice"] * 2 + [None]
    learned = [text for k, text in enumerate(texts) if k % 5 != 1]
    frequent = {None} | ({t for text in learned for t in tokens_of(text)} if dictionary_words else set())
    probability = pair_probability(learned, frequent)
    spec = ModelSpec(filter_bits=1 << 22, capacity=capacity, segment_tokens=4_000, scale=1.0001, dictionary_words=dictionary_words, probes=8)
    rows = spark.createDataFrame([(k, text, "", 0, 0) for k, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.score for r in score_texts(rows, learn_from=F.col("doc_id") % 5 != 1, spec=spec).collect()}
    exact = {}
    for k, text in enumerate(texts):
        tokens = tokens_of(text)
        exact[k] = sum(math.log10(probability(a, b)) for a, b in zip(["start", *tokens], tokens))
    assert found == pytest.approx(exact, abs=1e-2)


def test_filter_counts_are_right_on_average():
    rng = np.random.default_rng(3)
    hashes, counts = rng.integers(0, 1 << 63, 20_000).astype(np.uint64), 1 + rng.geometric(0.01, 20_000)
    store = LogFrequencyFilter(1 << 23, 64, 2, ModelSpec())
    store.add(hashes, counts)
    found = store.lookup(hashes)
    assert (found >= counts / 1.5 - 1).all() and found.mean() == pytest.approx(counts.mean(), rel=0.02)
    assert (store.lookup(rng.integers(0, 1 << 63, 20_000).astype(np.uint64)) > 0).mean() < 0.05


def test_tables_without_rows_or_learning_rows(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), learn_from=F.lit(True), spec=ModelSpec(**SMALL)).isEmpty()
    row = score_texts(spark.createDataFrame([(None, "a b", "", 0, 0)], SCHEMA), learn_from=F.lit(False), spec=ModelSpec(**SMALL)).first()
    assert (row.doc_id, row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (None, True, 3, 0, 0)
