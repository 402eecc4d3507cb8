"""The tree of shared beginnings against one built turn by turn. All conversations are made up."""

import random
import re
from collections import defaultdict

import pytest

from freshcast.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, length long"


def expected(conversations):
    """By (conv_id, depth): parent, members, children, leaves, saved words and conversations ending there."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = {node: [m for m in members if len(m) == len(node) + 1 and m[:-1] == node] for node in members}

    def leaves(node):
        return sum(map(leaves, below[node])) or 1

    def saved(node):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        return (len(members[node]) - 1) * words + sum(map(saved, below[node]))

    return {(min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), len(below[node]), leaves(node), saved(node),
                                  sorted(c for c in m if len(conversations[c]) == len(node))) for node, m in members.items()}


def found(spark, rows, silent=()):
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    more = spark.createDataFrame([(c,) for c in silent], "conv_id long")
    result = tree.prefix_tree(turns, more)
    ends = defaultdict(list)
    for r in result.ends.collect():
        ends[r.node_conv_id, r.depth].append(r.conv_id)
    nodes = result.nodes.collect()
    assert len({(r.conv_id, r.depth) for r in nodes}) == len(nodes)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, sorted(ends[r.conv_id, r.depth])) for r in nodes}


@pytest.mark.parametrize("widths", [tree.WIDTHS, (1, 2)])
def test_tree_equals_brute_force(spark, monkeypatch, widths):
    """Narrow blocks make most conversations continue in further ones."""
    monkeypatch.setattr(tree, "WIDTHS", widths)
    rng = random.Random(4)
    turns = [("user", "a b"), ("assistant", "c  d\ne"), ("user", ""), ("", "long " * 9)]
    conversations = {rng.randrange(10_000): [rng.choice(turns) for _ in range(rng.randrange(7))] for _ in range(80)}
    conversations |= {20_000 + k: turns[:3] * 4 for k in range(30)} | {-5: turns[:3] * 4 + turns[:1], 30_000: turns * 4, 30_001: turns * 4 + turns[:1], 30_002: turns[::-1] * 15}
    rows = [(c, 3 * k - 5, *turn) for c, told in conversations.items() for k, turn in enumerate(told)]
    rng.shuffle(rows)
    assert found(spark, rows, [c for c, told in conversations.items() if not told]) == expected(conversations)


def test_odd_rows(spark, monkeypatch):
    """Missing turn numbers come first, missing roles and texts are empty, and equal rows are turns of their own."""
    monkeypatch.setattr(tree, "RANGE", 2)
    rows = [(1, None, None, "z"), (1, 9, "u", None), (1, 4, "u", "same"), (1, 4, "u", "same"), (None, 1, "u", "nobody"), (2, 0, "", "z"), (2, 1, "u", "same")]
    assert found(spark, rows) == expected({1: [("", "z"), ("u", "same"), ("u", "same"), ("u", "")], 2: [("", "z"), ("u", "same")]})


def test_no_turns(spark):
    assert found(spark, []) == {}
    assert found(spark, [], [4, 3]) == {(3, 0): (None, 2, 0, 1, 0, [3, 4])}
