"""The conversation trie against a dictionary of all beginnings. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from medsafe.llm.parentheses import Parentheses
from medsafe.llm.queries import prefix_savings

SCHEMA = "conv_id long, turn long, role string, text string, node string, path string, depth string"


def test_each_node_closes_where_its_subtree_ends():
    r = random.Random(3)
    for size in (1, 2, 3, 50, 3000):
        bits, depth = [], 0
        while len(bits) < 2 * size or depth:
            opening = depth == 0 or (len(bits) < 2 * size and r.random() < 0.5)
            depth += 1 if opening else -1
            bits.append(opening)
        stack, closes = [], {}
        for place, opening in enumerate(bits):
            if opening:
                stack.append(place)
            else:
                closes[stack.pop()] = place
        tree = Parentheses(np.array(bits))
        opens = np.flatnonzero(bits)
        assert tree.closing(opens).tolist() == [closes[p] for p in opens]
        assert np.flatnonzero(tree.leaves()).tolist() == [p for p in opens if closes[p] == p + 1]


def _expected(conversations: dict[int | None, list[tuple[str, str]]]) -> Counter:
    def order(i):
        return (i is None, i or 0)

    members, children = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    below, rows = {}, []
    for n in sorted(members, key=len, reverse=True):
        leaves = sum(below[k][0] for k in children[n]) or 1
        saved = sum(below[k][1] for k in children[n]) + ((len(members[n]) - 1) * len(n[-1][1]) if n else 0)
        below[n] = leaves, saved
        if n:
            children[n[:-1]].append(n)
        ends = sorted(i for i in members[n] if i is not None and len(conversations[i]) == len(n))
        parent = min(members[n[:-1]], key=order) if n else None
        rows.append((
            min(members[n], key=order), len(n), parent, len(members[n]), len(children[n]), leaves, saved,
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return Counter(rows)


def _table(spark, conversations):
    rows = [(i, t if t else None, r, x, "extra", "extra", "extra") for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(params=[1, 3, 10_000])
def batch(spark, request):
    """Small batches put the edges between shards everywhere."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_nodes_match_all_beginnings(spark, batch):
    r = random.Random(batch)
    said = ["", "yes", "no", "naïve 🙂", "yes " * 50]
    conversations = {i: [(r.choice(["user", ""]), r.choice(said)) for _ in range(r.randint(1, 5))] for i in range(-5, 60)}
    conversations |= {i: conversations[0] for i in range(100, 140)}
    conversations |= {i: conversations[0][:1] for i in range(200, 210)}
    conversations[300] = [("user", "on and on")] * 500
    conversations[301] = conversations[300][:499] + [("user", "stop")]
    conversations[302] = []
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    got = prefix_savings(_table(spark, conversations), ids)
    assert Counter(tuple(x) for x in got.collect()) == _expected(conversations)


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, "", ""), (2, 0, "user", "first"), (None, 5, "user", "first")]
    got = prefix_savings(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    first = ("user", "first")
    assert Counter(tuple(x) for x in got.collect()) == _expected({1: [first, ("", ""), ("", "")], 2: [first], None: [first]})


def test_no_conversations(spark):
    assert prefix_savings(spark.createDataFrame([], SCHEMA)).collect() == []
