"""Spelling variants against a comparison of every word with every other. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from freshcast.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(texts, min_letters=7, min_count=2, ratio=10):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    found = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(word, w)]
        form = min(near, key=lambda w: (-words[w], w), default=None)
        found[word] = n, len(near), form if form and words[form] >= ratio * n else None
    def root(word):
        return root(found[word][2]) if found[word][2] else word
    return {w: (n, near, form, words.get(form), root(w)) for w, (n, near, form) in found.items()}


def grouped(spark, texts, **options):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "n long, text string, word string")
    rows = spelling.group_spellings(docs, **options).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows}


def edited(rng, word):
    k, letter = rng.randrange(len(word) + 1), rng.choice("abé")
    return rng.choice([word[:k] + letter + word[k:], word[:k] + word[k + 1:], word[:k] + letter + word[k + 1:]])


@pytest.mark.parametrize("comparisons", [spelling.COMPARISONS, 0])
def test_forms_equal_brute_force(spark, monkeypatch, comparisons):
    """With 0 every shared chunk is cut further, down to the last letter."""
    monkeypatch.setattr(spelling, "COMPARISONS", comparisons)
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 11))) for _ in range(60)]
    words += [edited(rng, w) for w in words for _ in range(3)]
    words += [edited(rng, w) for w in words[-60:]]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=400)) for _ in range(20)]
    texts += [None, "", "a", "MIXTURE mixture mixtures-mixtures MixturE" * 3, "thinking " * 1000 + "thinkin thinkin", "×÷×÷×÷× " * 2]
    assert grouped(spark, texts) == expected(texts)


def test_forms_are_followed_to_the_last(spark):
    chain = [("aaaaaaaa", 2), ("aaaaaaab", 20), ("aaaaaabb", 200), ("aaaaabbb", 2000), ("aaaabbbb", 20_000)]
    texts = [" ".join([word] * n) for word, n in chain]
    found = grouped(spark, texts)
    assert {row[-1] for row in found.values()} == {"aaaabbbb"} and found == expected(texts)


def test_no_words(spark):
    assert grouped(spark, []) == {} == grouped(spark, ["", None, "short once twice"])
