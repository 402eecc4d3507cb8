"""All addresses and numbers here are made up for the tests."""
import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from freshcast.llm import personal_data as pd_
from freshcast.llm.words import words_of


def reference(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and pd_._luhn(digits(m))]
    return spans + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]


def random_text(rng, pieces, n):
    return "".join(rng.choice(pieces) for _ in range(n))


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(8)
    pieces = ["a", "@", ".", "-", "+", "1", "25", "7", " ", "_", "é", "(", ")", "4111 1111 1111 1111", "4111111111111111", "me@x.org", "10.0.0.1", "+1 (202) 555-0100"]
    for _ in range(5000):
        text = random_text(rng, pieces, rng.randint(0, 25))
        assert pd_.pattern_spans(text) == reference(text), text


def sample_texts(rng, count):
    words = ["river", "Été", "the", "und,", "stone.", "7", "la"]
    data = [lambda: f"n{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com", lambda: ".".join(str(rng.randint(1, 255)) for _ in range(4)),
            lambda: f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"]
    return [" ".join(rng.choice(data)() if rng.random() < 0.06 else rng.choice(words) for _ in range(rng.randint(20, 80))) for _ in range(count)]


def test_random_field_learns_shapes_and_decodes_the_best_path():
    rng = random.Random(1)
    texts = sample_texts(rng, 200)
    field = pd_.train_on_texts(texts, [pd_.pattern_spans(t) for t in texts])
    wanted = hits = found = 0
    for text in sample_texts(rng, 100):
        words = next(words_of(pa.array([text])))
        spans = pd_.field_spans(field, words).get(0, [])
        strict = pd_.pattern_spans(text)
        wanted, found, hits = wanted + len(strict), found + len(spans), hits + len(set(strict) & set(spans))
    assert hits > 0.9 * wanted and hits > 0.9 * found
    features = np.column_stack([np.random.default_rng(0).integers(0, n, 300) for n in pd_.FEATURE_SIZES])
    noisy = pd_.RandomField(tuple(np.random.default_rng(k).normal(size=t.shape) * 2 for k, t in enumerate(field.emissions)), np.random.default_rng(9).normal(size=(5, 5)))
    texts_of_words = np.repeat([0, 1, 2], 100)
    whole = np.concatenate([noisy._viterbi(noisy.scores(features[None, k:k + 100]), np.array([False]), np.array([False]))[0] for k in (0, 100, 200)])
    assert (noisy.decode(features, texts_of_words) == whole).all()


def test_table(spark):
    rng = random.Random(3)
    texts = [*sample_texts(rng, 60), None, "", "9" * 50_000, "a" * 50_000 + "@", "é 1.2.3.4 x@y.zz"]
    table = spark.createDataFrame([(k, t, "c") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in pd_.find_personal_data(table, pd_.label_by_pattern(table)).collect()}
    for k, text in enumerate(texts):
        spans = pd_.pattern_spans(text or "")
        shown = [f"{pd_.KINDS[a]}:{b}:{c}" for a, b, c in spans]
        assert found[k].base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert set(shown) <= set(found[k].spans.split(","))
        assert [found[k][f"n_{kind}"] for kind in pd_.KINDS] == [sum(a == n for a, _, _ in spans) for n in range(4)]
    assert found[len(texts) - 1].spans.startswith("email:10:16,ip:2:9")
    empty = table.limit(0)
    assert pd_.find_personal_data(empty, pd_.label_by_pattern(empty)).collect() == []
