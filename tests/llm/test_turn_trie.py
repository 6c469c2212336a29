import hashlib
import random
from collections import defaultdict

import pytest

from vitrina.llm import turn_trie
from vitrina.llm.turn_trie import trie_nodes, with_turns


def by_hand(conversations):
    """The same nodes from the set of all openings."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for key, turns in conversations:
        turns = tuple(turns or ())
        ends[turns].append(key)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = defaultdict(int), defaultdict(int)
    for opening, keys in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += not children.get(opening)
            saved[opening[:depth]] += (len(keys) - 1) * len(opening[-1][1]) if opening else 0
    return [(min(keys), len(o), min(members[o[:-1]]) if o else None, len(keys), len(children.get(o, ())), leaves[o], saved[o],
             hashlib.sha256(",".join(map(str, sorted(ends.get(o, ())))).encode()).hexdigest()) for o, keys in members.items()]


@pytest.mark.parametrize("container", [1, 4, 1000])
def test_nodes_equal_those_found_by_hand(spark, monkeypatch, container):
    monkeypatch.setattr(turn_trie, "PIECE", 3)
    draw = random.Random(container)
    # Made-up chat turns: many equal openings, many equal conversations, one long one and some without turns.
    turns = [("user", "hi"), ("bot", "hi"), ("user", ""), ("us", "erhi"), ("bot", "é" * 5)]
    shared = [turns[0]] * 6
    rows = [(i, (shared if i % 3 else []) + [draw.choice(turns) for _ in range(draw.randrange(5))]) for i in range(300)]
    rows += [(i, shared) for i in range(300, 360)] + [(1000, turns * 200), (1001, []), (1002, None)]
    found = trie_nodes(spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>"), container=container)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, by_hand(rows)))


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, "a", None), (1, 2, "a", "y"), (1, 2, "a", "y"), (None, 1, "a", "z"), (2, 1, None, "q")]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in with_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [("a", ""), ("a", "y"), ("a", "y"), ("b", "x")], 2: [("", "q")]}


def test_odd_tables(spark):
    kind = "conv_id string, turns array<struct<role string, text string>>, depth int"
    assert trie_nodes(spark.createDataFrame([], kind)).collect() == []
    only = trie_nodes(spark.createDataFrame([("b", [], 1), ("a", None, 2), (None, [], 3)], kind)).collect()
    assert [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_leaves) for r in only] == [("a", 0, None, 2, 1)]
