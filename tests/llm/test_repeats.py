"""Passage and string removal against brute-force versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from courtline.llm import parts
from courtline.llm.radix_suffixes import remove_repeated_strings
from courtline.llm.seed_extend import remove_repeats

SCHEMA = "doc_id long, text string, part string, keys int"


@pytest.fixture(scope="module")
def made_up():
    """Made-up texts that share passages, with odd rows among them."""
    rng = random.Random(5)
    vocabulary = ["é" * rng.randint(1, 3) + chr(97 + i % 26) * rng.randint(1, 5) for i in range(400)]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passages = [say(n) for n in (19, 20, 45, 90)]
    rows = []
    for i in range(60):
        pieces = [say(rng.randint(0, 60)) for _ in range(3)]
        pieces.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((i * 7 % 61, "\n ".join(pieces)))
    long = say(3000) + passages[2]
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, "a " * 500), (104, long), (105, long), (106, "word")]
    return [(i, t, "clash", 1) for i, t in rows]


def test_words_that_an_earlier_document_holds(spark, made_up):
    expected, seen = {}, set()
    for i, text, *_ in sorted(made_up):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - 19):
            window = tuple(words[s:s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = remove_repeats(spark.createDataFrame(made_up, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all(sum(b - a for a, b in zip(r.removed[::2], r.removed[1::2])) == r.n_removed for r in rows)
    assert expected[105][2] == ""


def test_repeated_ids_and_missing_ids_are_documents_of_their_own(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, None)], "doc_id long, text string")).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]
    rows = remove_repeats(spark.createDataFrame([(1, text), (None, text)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {None: 0, 1: 30}


def brute_strings(rows):
    data = [(i, (t or "").encode()) for i, t, *_ in rows]
    count = Counter(x[s:s + 200] for _, x in data for s in range(len(x) - 199))
    for i, x in data:
        gone = set()
        for s in range(len(x) - 199):
            if count[x[s:s + 200]] > 1:
                gone |= set(range(s, s + 200))
        yield i, len(x), len(gone), bytes(c for k, c in enumerate(x) if k not in gone)


def test_strings_that_occur_twice(spark, made_up):
    rows = remove_repeated_strings(spark.createDataFrame(made_up, SCHEMA).repartition(5)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows) == sorted(brute_strings(made_up))


def test_whole_characters_stay_valid_text(spark):
    shared = "é" * 150
    rows = [(1, "ä" + shared + "x"), (2, "ñ" + shared + "y")]  # ä and ñ end in different bytes, é begins alike
    for r in remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect():
        assert bytes(r.kept).decode() in ("äx", "ñy")


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(none).collect() == []
    assert remove_repeated_strings(none).collect() == []


def test_many_parts_tell_a_common_banner_once_each(spark, made_up, monkeypatch):
    rng, sent, answer = random.Random(9), [], parts.answer
    banner = "Accept all cookies to read on, or choose which partners may store what they learn about you on your own device"
    pages = [(200 + i, f"{rng.random()} {rng.random()} " * 6 + banner + f" {rng.random()}" * 12, "clash", 1) for i in range(300)]
    monkeypatch.setattr(parts, "PART_BYTES", 20_000)
    monkeypatch.setattr(parts, "answer", lambda rows, judge: sent.append(rows) or answer(rows, judge))
    rows = remove_repeated_strings(spark.createDataFrame(made_up + pages, SCHEMA)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows) == sorted(brute_strings(made_up + pages))
    digits = sent[0].collect()
    common = Counter(k for r in digits for k in np.frombuffer(r["keys"], np.uint64).tolist()).most_common(1)[0][1]
    assert 10 < common <= len({r.part for r in digits}) < 50
