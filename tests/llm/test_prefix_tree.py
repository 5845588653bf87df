"""Prefix trees of conversations made up here, against trees built one conversation at a time."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from cohortis.llm.prefix_tree import numbered_turns, prefix_tree


def direct(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(int)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    totals = defaultdict(lambda: [0, 0])
    for prefix in sorted(members, key=len, reverse=True):
        totals[prefix][0] += children[prefix] == 0
        if prefix:
            totals[prefix][1] += (len(members[prefix]) - 1) * len(prefix[-1][1].encode())
            children[prefix[:-1]] += 1
            for i in (0, 1):
                totals[prefix[:-1]][i] += totals[prefix][i]
    rows = []
    for prefix, ids in members.items():
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(prefix))
        above = members[prefix[:-1]][0] if prefix else None
        rows.append((ids[0], len(prefix), above, len(ids), children[prefix], *totals[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def tree(spark, conversations):
    turns = [(c, i + 1, *turn, "x") for c, turns in conversations.items() for i, turn in enumerate(turns)]
    frame = spark.createDataFrame(turns, "conv_id long, position int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefix_tree(frame, ids).collect()), key=lambda r: r[:2])


# Chat turns made up for this test.
CASES = {
    "random": lambda rng: {i: [("user" if k % 2 else "bot", rng.choice(["yes", "no", "é"])) for k in range(rng.randrange(7))] for i in range(80)},
    "one long chain, left in two places": lambda rng: {3: [("u", str(i)) for i in range(200)], 4: [("u", str(i)) for i in range(120)] + [("u", "bye")], 9: [("u", "0")]},
    "copies": lambda rng: {i: [("u", "hello"), ("b", "")] for i in range(1, 1200)},
    "without turns": lambda rng: {7: [], 5: []},
}


@pytest.mark.parametrize("name", CASES)
def test_tree_matches_one_built_directly(spark, name):
    conversations = CASES[name](random.Random(1))
    assert tree(spark, conversations) == direct(conversations)


def test_turns_are_numbered_with_nulls_and_ties(spark):
    turns = [(1, 5, "b", "late"), (1, None, None, "first"), (1, 2, "a", None), (1, 2, "a", None), (None, 1, "a", "lost"), (2, 0, "", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    assert sorted(map(tuple, numbered_turns(table).collect())) == [(1, 1, "", "first"), (1, 2, "a", ""), (1, 3, "a", ""), (1, 4, "b", "late"), (2, 1, "", "x")]
    long = spark.range(3000).selectExpr("id % 2 * (id % 3) as conv_id", "id as turn", "'u' as role", "string(id) as text")
    assert numbered_turns(long).where("conv_id = 0").selectExpr("max(position)", "count(distinct position)").first() == (2000, 2000)
    none = table.limit(0)
    assert prefix_tree(numbered_turns(none), none).count() == 0
