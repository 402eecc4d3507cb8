import re

import pytest
import xxhash

from freshcast.llm.components import connected_components
from freshcast.llm.simhash import near_duplicates


def reference_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reference_groups(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    long = " ".join(f"word{k}" for k in range(400))
    texts = ([long + f" tail{k}" for k in range(12)] + [long.replace("word7 ", "other ", 1), "", None, " \n\t", "One two", "one TWO", "été\x0bà la", "x" * 50_000]
             + [f"{k} plain text number {k * 7}" for k in range(20)])
    rows = [(100 - k, text, k) for k, text in enumerate(texts)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()}
    prints = {i: reference_fingerprint(text, 4) for i, text, _ in rows}
    assert {i: int(r.fingerprint, 16) for i, r in found.items()} == prints
    groups = reference_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in found.items()} == groups
    assert len(set(groups.values())) < len(rows) - 10


def test_links_equal_brute_force_on_chosen_fingerprints(spark, monkeypatch):
    """Chains of fingerprints with 1 to 5 bits between neighbours, on both sides of the limit."""
    import random

    from freshcast.llm import simhash
    rng = random.Random(5)
    values = [rng.getrandbits(64)]
    for _ in range(150):
        step = rng.choice([1, 2, 3, 4, 4, 5, 6, 40])
        values.append(values[-1] ^ sum(1 << b for b in rng.sample(range(64), step)))
    prints = dict(enumerate(values))
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in prints.items()], "id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda *a: table)
    found = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    assert found == reference_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_empty_table_and_odd_distance(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).collect() == []
    with pytest.raises(ValueError):
        near_duplicates(empty, max_bits=3)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(1, 60)]
    star = [(1000, 1000 + k) for k in range(1, 200)] + [(7777, 7777), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path + star, "node long, other long")).collect()}
    assert found == {k: 1 for k in range(1, 61)} | {k: 1000 for k in range(1000, 1200)}
