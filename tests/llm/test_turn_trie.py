"""The tree of conversation openings against a plain one, on conversations made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from skyboard.llm.turn_trie import opening_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_nodes(conversations):
    """``conversations``: id -> list of (role, text)."""
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out, sums = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(sums[c][0] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        sums[node] = leaves, own + sum(sums[c][1] for c in children[node])
    for node, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *sums[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


def _got(nodes):
    rows = nodes.collect()
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_equals_plain_tree(spark, shards):
    rng = random.Random(shards)
    texts = ["yes", "no or yes", "", "a\tb  c\n", "é"]
    talks = {c: [("user", rng.choice(texts)) for _ in range(rng.randrange(6))] for c in range(-5, 120)}
    talks |= {c: [("user", "hello you"), ("bot", "hello")] for c in range(200, 1500)}  # one very common conversation
    talks |= {c: talks[200] + [("user", f"x{c % 3}")] for c in range(2000, 2100)}
    rows = [(c, k, role, text, "x") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert _got(opening_nodes(spark.createDataFrame(rows, SCHEMA), ids, shards)) == plain_nodes(talks)


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 0, "a", "b c", None), (1, 0, "a", "b c", None), (None, 0, "a", "b", None), (2, 5, "", "", None)]
    want = plain_nodes({1: [("", ""), ("a", "b c"), ("a", "b c")], 2: [("", "")]})
    assert _got(opening_nodes(spark.createDataFrame(rows, SCHEMA))) == want
    assert opening_nodes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_very_long_conversation(spark):
    talks = {c: [("u", str(k)) for k in range(3000 + c)] for c in range(3)}
    rows = [(c, k, role, text, "") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    got = _got(opening_nodes(spark.createDataFrame(rows, SCHEMA), shards=3))
    assert len(got) == 3003 and got[0, 0][1:5] == (3, 1, 1, 2 * 3000 + 1)
