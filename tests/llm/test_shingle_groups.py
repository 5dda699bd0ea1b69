"""The grouped prefix join against comparing every pair."""

import random

import pytest

from courtline.llm import shingle_groups

SCHEMA = "doc_id long, text string, node string"


def by_hand(rows, size, percent):
    sets = []
    for _, text, _ in rows:
        w = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for k, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label = [label[k] if x == label[i] else x for x in label]
    ids = lambda i: [rows[k][0] for k in range(len(rows)) if label[k] == label[i] and rows[k][0] is not None]
    return sorted(((r[0], len(s), min(ids(i), default=None)) for i, (r, s) in enumerate(zip(rows, sets))), key=str)


def copies(seed, count):
    """Made-up texts: families in which each copy changes some words, and odd rows."""
    pick, rows = random.Random(seed), []
    word = lambda: pick.choice("abcdefghij") + str(pick.randrange(300))
    common = " ".join(word() for _ in range(12))
    for family in range(count):
        base = [word() for _ in range(pick.choice([3, 6, 40, 90]))]
        for _ in range(pick.choice([1, 2, 12])):
            own = [word() if pick.random() < pick.choice([0, 0.01, 0.04]) else w for w in base]
            rows.append((len(rows) * 7 % 1009, " ".join(own) + pick.choice(["", " " + common]), "x"))
    odd = [None, "", " \n", "One", "ONE", "one", rows[0][1], rows[0][1].upper(), "long " * 30_000]
    return rows + [(2000 + i, text, None) for i, text in enumerate(odd)] + [(None, rows[5][1], None), (None, "lost text", None)] * 2


@pytest.mark.parametrize("run, block", [(4096, 1 << 21), (5, 300)])
def test_finds_every_link(spark, monkeypatch, run, block):
    monkeypatch.setattr(shingle_groups, "RUN", run)
    monkeypatch.setattr(shingle_groups, "BLOCK", block)
    rows = copies(3, 30)
    got = shingle_groups.similar_documents(spark.createDataFrame(rows, SCHEMA), size=4, threshold=0.85).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, 4, 85)


def test_empty_table(spark):
    assert shingle_groups.similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_groups_of_other_sizes_are_left_out(spark):
    """A shingle leads to comparisons only among groups of near sizes."""
    groups = spark.createDataFrame([(1, 100, [7, 8]), (2, 90, [7, 9]), (3, 40, [7]), (4, 36, [9, 7]), (5, 10, [7, 8]), (6, 500, [6])],
                                   "group_id long, n long, prefix array<long>")
    runs = {}
    for r in shingle_groups.prefix_runs(groups, 85).collect():
        runs.setdefault((r.shingle, r.run), set()).add((r.group_id, r.place, r.groups))
    assert sorted(map(sorted, runs.values())) == [[(1, 0, 2), (2, 0, 2)], [(3, 0, 2), (4, 1, 2)]]
