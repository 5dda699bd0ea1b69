"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

from courtline.llm import chosen_path
from courtline.llm.components import connected

SCHEMA = "doc_id long, text string, key string, tokens int"


def brute(rows):
    sets = []
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = [i for i, *_ in rows]
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), c) for (i, *_), s, c in zip(rows, sets, label)}


def made_up(n, edits, seed=1):
    """Made-up originals with chains of edited copies."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(n):
        text = [word() for _ in range(rng.randint(3, 90))]
        for k in range(4):
            rows.append((1000 - 4 * i - k, " ".join(text), "x", 1))
            for _ in range(rng.randint(0, edits)):
                text[rng.randrange(len(text))] = word()
    return rows + [(2001, None, "x", 1), (2002, "", "x", 1), (2003, " \n", "x", 1), (2004, "One two", "x", 1),
                   (2005, "one\ttwo", "x", 1), (2006, rows[0][1].upper(), "x", 1)]


def check(spark, rows):
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_groups_match_brute_force(spark):
    check(spark, made_up(40, 3))


def test_nodes_over_the_size_limit(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE", 8)
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):  # one made-up group far larger than a node
        text = list(base)
        text[rng.randrange(120)] = f"edit{i}"
        rows.append((i, " ".join(text), "x", 1))
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.component_id for r in found} == {0}


def test_separate_pairs_in_a_family_over_the_size_limit(spark, monkeypatch):
    monkeypatch.setattr(chosen_path, "NODE", 8)
    rng = random.Random(5)
    frame, rows = [f"w{i}" for i in range(160)], []
    for i in range(60):  # made-up pages on one template, two versions of each
        own = [f"p{i}x{k}" for k in range(rng.randint(34, 44))]
        rows.append((2 * i, " ".join(frame + own), "x", 1))
        rows.append((2 * i + 1, " ".join(frame + own[:-3] + ["new"]), "x", 1))
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(120)}


def test_missing_and_repeated_ids(spark):
    text = "a b c d e f g"
    rows = [(None, text), (5, text), (5, text), (5, "other words here"), (None, None)]
    found = chosen_path.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in found) == [
        ("5", 1, "5", True), ("5", 3, "5", True), ("5", 3, "5", True), ("None", 0, "None", True), ("None", 3, "5", False)]


def test_an_empty_table(spark):
    assert chosen_path.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.label for r in connected(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(1, 51)}, **{i: 100 for i in range(101, 160)}}


def test_texts_without_ids_are_compared_once_each(spark):
    rows = [(None, text) for _, text, *_ in made_up(30, 3)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string")
    found = chosen_path.near_duplicates(docs).collect()
    expected = chosen_path.near_duplicates(spark.createDataFrame(
        [(i, t) for i, (_, t) in enumerate(rows + rows[:5])], "doc_id long, text string")).collect()
    assert sorted(r.n_shingles for r in found) == sorted(r.n_shingles for r in expected)
    assert all(r.component_id is None and r.kept for r in found)
