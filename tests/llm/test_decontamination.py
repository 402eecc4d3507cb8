import hashlib
import random
import re

from freshcast.llm.decontamination import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def reference(docs, items, span=10):
    result = {}
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        size = min(span, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k:k + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc, text in docs:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= items_here
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        result[doc] = (len(words), len(hit), len(found), digest, bool(hit))
    return result


def test_report_equals_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["a", "b", "été", "The", "x1", "zz"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(rng.choice([1, 4, 9, 10, 11, 25, 40]))) for k in range(1, 14)] + [(20, None), (21, ""), (22, "..."), (23, "a a a a a a a a a a a a")]
    items += [items[3], (24, items[4][1])]
    docs = []
    for k in range(80):
        body = text(rng.choice([0, 3, 12, 60]))
        if k % 2:
            words = rng.choice(items[:13])[1].split()
            first = rng.randrange(len(words))
            body += " " + " ".join(words[first:first + rng.randint(5, 20)]).upper().replace("É", "é") + " " + text(5)
        docs.append((k, body))
    docs += [(100, None), (101, ""), (102, "a " * 3000), (103, "y" * 100_000)]
    found = contamination_report(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
                                 spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == reference(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id long, text string")
    row = contamination_report(docs, nothing).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert contamination_report(docs.limit(0), nothing).collect() == []
