import hashlib
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adlytics.llm.centroids import forest_sums
from adlytics.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn int, role string, text string, node string"


@given(st.lists(st.integers(0, 10**6), max_size=60), st.booleans())
def test_forest_sums(choices, deep):
    parents = [-1 if x % 7 == 0 or not i else i - 1 if deep else x % i for i, x in enumerate(choices)]
    values = np.array(choices, np.int64).reshape(-1, 1)
    weights, wanted = np.ones(len(choices), np.int64), values.copy()
    for i in reversed(range(len(choices))):
        if parents[i] >= 0:
            weights[parents[i]] += weights[i]
            wanted[parents[i]] += wanted[i]
    assert np.array_equal(forest_sums(np.array(parents, np.int64), weights, values), wanted)


def expected(talks):
    """The tree of lists of (role, text), by looking at every beginning."""
    members = {}
    for key, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    found = []
    for node, own in members.items():
        below = [x for x in members if x[: len(node)] == node]
        ends = sorted(key for key in own if len(talks[key]) == len(node))
        found.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(x) == len(node) + 1 for x in below),
            sum(not any(len(y) > len(x) and y[: len(x)] == x for y in members) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def rows_of(talks):
    rows = [(key, i, role, text, "extra") for key, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("task_weight", [3, 10**6])
def test_trie_matches_every_beginning(spark, task_weight):
    # conversations made up for the test: short ones over few turns, copies, and a long one that two others follow for a while
    dice = random.Random(6)
    talks = {k: [(dice.choice(["user", "tool"]), dice.choice("ab")) for _ in range(dice.randrange(6))] for k in range(40)}
    long = [("user", str(i % 3)) for i in range(40)]
    talks |= {100: long, 101: long[:25], 102: long[:25] + [("user", "other")], -5: talks[3], 9: []}
    given_ids = spark.createDataFrame([(k,) for k in talks], "conv_id bigint")
    found = conversation_trie(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(6), given_ids, task_weight=task_weight)
    assert sorted(map(tuple, found.collect()), key=str) == expected(talks)


def test_conversations_go_on_in_other_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # made up for the test: all turns are dealt over eight tasks
        talks = {k: [("user", str(i % 5)) for i in range(200)] for k in (1, 2)} | {3: [("user", "0")]}
        found = conversation_trie(spark.createDataFrame(rows_of(talks), SCHEMA))
        assert sorted(map(tuple, found.collect()), key=str) == expected(talks)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_order_nulls_and_missing_ids(spark):
    # turns made up for the test
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "left out")]
    found = conversation_trie(spark.createDataFrame([(*x, "extra") for x in rows], SCHEMA))
    assert sorted(map(tuple, found.collect()), key=str) == expected({1: [("", ""), ("user", "b"), ("user", "b"), ("user", "c")]})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sizes_may_be_other_than_characters(spark):
    rows = [(k, 0, "user", "two words", "extra") for k in range(3)]  # made up for the test
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), size="size(split(text, ' '))")
    assert {r.depth: r.saved for r in found.collect()} == {0: 4, 1: 4}
