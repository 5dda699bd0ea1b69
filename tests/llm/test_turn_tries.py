"""The conversation trie against a dictionary of all beginnings."""

import collections
import random
from hashlib import sha256

import pytest

from courtline.llm import turn_tries

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def by_hand(talks):
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id in sorted(talks):
        said = tuple(talks[conv_id])
        ends[said].append(conv_id)
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
    kids = collections.defaultdict(list)
    for node in members:
        if node:
            kids[node[:-1]].append(node)

    def below(node):
        found = [below(child) for child in kids[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return sum(leaves for leaves, _ in found) or 1, own + sum(saved for _, saved in found)

    return sorted(((members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(kids[n]), *below(n),
                    sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members), key=str)


@pytest.mark.parametrize("shard", [100_000, 20])
def test_equals_a_dictionary_of_beginnings(spark, monkeypatch, shard):
    """Made-up chats with few different turns, a third of them the same one, and some without any."""
    monkeypatch.setattr(turn_tries, "SHARD_TURNS", shard)
    pick = random.Random(1)
    turns = [("user", "Hi"), ("assistant", "Hi"), ("", "é" * 9), ("user", ""), ("user", "x" * 70_000)]
    talks = {i: [("user", "Hi"), ("", "é" * 9)] if i % 3 == 0 else pick.choices(turns, k=pick.randrange(6)) for i in range(-5, 200)}
    rows = [(i, None if k == 0 else k, role or None, text or None, "p", 1)
            for i, said in talks.items() for k, (role, text) in enumerate(said)]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = turn_tries.prefix_nodes(spark.createDataFrame(rows + [(None, 1, "user", "lost", "p", 1)], SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(talks)


def test_empty_table(spark):
    assert turn_tries.prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
