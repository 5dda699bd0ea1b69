"""Quality rules, licence scan, piece codec and source mix on small rows."""

import heapq
import os
import random
from collections import Counter
from fractions import Fraction

import pytest
import sentencepiece
from pyspark.sql import functions as F

from courtline.llm.licenses import NOTICES, TEXTS, find_licenses
from courtline.llm.mixture import apportion, mix
from courtline.llm.perplexity import quality_rules
from courtline.llm.piece_codec import decode, encode, encode_words, load_pieces

ODD = [None, "", " \n\t", "word", "日本語 🎉 ok", "  two  spaces\n\nand <s> <0x0A>", "a" * 3000, "x y " * 400]
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def made_up(n, seed=3):
    rng = random.Random(seed)
    words = ["the", "of", "river", "stone", "walks", "quietly", "house", "under", "green", "and", "morning", "light"]
    return [" ".join(rng.choice(words) + rng.choice(["", "", ",", ".\n"]) for _ in range(rng.randint(30, 90))) for _ in range(n)]


def test_quality_counts_and_bands(spark):
    noise = "qzx jkv wqp " + " ".join(random.Random(1).choice("bcdfgjkqvwxz") * 2 + str(i) + "$#" for i in range(90))
    texts = made_up(200) + [noise] + ODD
    rows = quality_rules(spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)],
                                               "doc_id long, text string, lang string, low int")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        count = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {k for i in range(len(words) - 7) if count[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
    kept = {r.doc_id for r in rows if r.kept}
    assert 200 not in kept and len(kept & set(range(200))) == 200


@pytest.mark.parametrize("share", [0.02, 0.34])
def test_noise_is_rejected_however_frequent(spark, share):
    rng, good = random.Random(5), made_up(300)
    noise = [" ".join("".join(rng.choice("bcdfgjkqvwxz") for _ in range(rng.randint(2, 9))) for _ in range(60))
             for _ in range(int(300 * share / (1 - share)))]  # made-up junk words
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + noise)], "doc_id long, text string, lang string")
    clean = spark.createDataFrame([(i,) for i in range(0, 300, 3)], "doc_id long")
    assert {r.doc_id for r in quality_rules(docs, clean).collect() if r.kept} == set(range(300))
    assert quality_rules(docs.limit(0), clean).collect() == []


def test_seats_go_to_the_highest_quotients(spark):
    cases = [([100_000] + [49] * 1000, 1490), ([5, 3, 3, 0, 1], 7), ([1] * 10, 3), ([9, 3, 1], 0), ([0, 0], 4)]
    rows = [(g, i, w, s) for g, (weights, s) in enumerate(cases) for i, w in enumerate(weights)]
    found = apportion(spark.createDataFrame(rows, "g int, i int, w long, s long"), ["g"], [F.col("i")], "w", "s", "got").collect()
    for g, (weights, seats) in enumerate(cases):
        won, queue = Counter(), [(-Fraction(w), i) for i, w in enumerate(weights) if w]
        heapq.heapify(queue)
        for _ in range(seats if queue else 0):
            _, i = heapq.heappop(queue)
            won[i] += 1
            heapq.heappush(queue, (-Fraction(weights[i], 2 * won[i] + 1), i))
        assert {r.i: r.got for r in found if r.g == g} == {i: won[i] for i in range(len(weights))}


def test_licences(spark):
    texts = ["Some text.\nreleased under the MIT  license\nmore", "Licensed under the Apache License, Version 2.0.",
             "The license of this poem is unknown", *ODD]
    rows = {r.doc_id: r for r in find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [rows[i].license for i in range(len(texts))] == ["MIT", "Apache-2.0"] + [None] * (len(texts) - 2)
    assert rows[0].matched == "under the MIT  license"


def test_whole_licences_headers_and_mentions_in_prose(spark):
    notice, code = NOTICES["MPL-2.0"].split(), "x = compute(y) + 1\n" * 3000
    header = "".join(f" * {' '.join(notice[i:i + 9])}\n" for i in range(0, len(notice), 9))
    texts = {p.stem: "Copyright (c) 2020 Someone\n\n" + p.read_text() for p in TEXTS.glob("*.txt")}
    texts["MPL-2.0 "] = f"/*\n{header} */\n{code}"
    texts["MIT "] = "We thank all who helped. The tools are released\nunder the MIT\nLicense, and the data are not."
    texts["none"] = "It was sold under the terms of the contract. The MIT licence office is a short walk from here."
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts.values())], "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == [[] if k == "none" else [k.strip()] for k in texts]
    assert find_licenses(rows.limit(0)).collect() == []


def test_licence_windows_equal_a_plain_search(spark):
    rng, words = random.Random(8), "a b c d e f g h".split()
    template = [rng.choice(words) for _ in range(24)]
    texts = []
    for _ in range(150):
        part = [w if rng.random() > 0.06 else rng.choice(words) for w in template[rng.randint(0, 3):]]
        texts.append([rng.choice(words) for _ in range(rng.randint(0, 9))] + part + [rng.choice(words) for _ in range(rng.randint(0, 9))])
    pairs = lambda x: list(zip(x, x[1:]))
    wanted, length = set(pairs(template)), len(template) - 1
    best = []
    for text in texts:
        windows = [set(pairs(text)[i:i + length]) for i, p in enumerate(pairs(text)) if p in wanted]
        best.append(max((2 * len(x & wanted) / (len(x) + len(wanted)) for x in windows), default=0))
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.score for r in find_licenses(rows, {"own": [" ".join(template)]}, 0.8).collect()}
    assert [found[i] or 0 for i in range(len(texts))] == pytest.approx([b if b >= 0.8 else 0 for b in best])
    assert 20 < sum(b >= 0.8 for b in best) < 140


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    texts, pieces = ODD + made_up(20) + ["naïve  co-operation;\r\n\tdef f(x): return x+1"], load_pieces(MODEL)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in decode(encode(docs, pieces), pieces).collect():
        assert r.decoded == texts[r.doc_id]
        assert r.token_ids == (None if r.text is None else library.encode(r.text))


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no tokenizer files")
def test_long_words_equal_the_library():
    rng, pieces = random.Random(6), load_pieces(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    signs = "".join(map(chr, range(48, 123)))
    words = ["a" * 10_001, "ab=" * 900, "x" * 255 + "yz", "".join(rng.choice(signs) for _ in range(20_000)),
             "".join(chr(rng.randint(0x4E00, 0x5200)) for _ in range(5000)), "internationalisation" * 400]
    ids, counts = encode_words(["▁" + w for w in words], pieces)
    assert ids.tolist() == [i for w in words for i in library.encode(w)] and len(counts) == len(words)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(4)
    size = {"a": 300, "b": 300, "c": 40, None: 4}
    rows = [(i, "w " * rng.randint(0, 90), s) for i, s in enumerate(s for s, n in size.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(9999, None, "a"), (9999, None, "a")], "doc_id long, text string, source string")
    found = mix(docs).collect()
    assert len(found) == len(rows) + 2 and sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(3)).collect()))
    taken, words = Counter(), Counter()
    for r in found:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        words[r.source] += r.size
    # what room allows, the rest by weight 5, 2, 1 and again 5
    target, weight, total = {}, dict(zip(size, (5, 2, 1, 5))), sum(words.values())
    while any(total * w > sum(weight.values()) * 3 * words[s] for s, w in weight.items()):
        over = [s for s, w in weight.items() if total * w > sum(weight.values()) * 3 * words[s]]
        for s in over:
            target[s] = 3 * words[s]
            total -= target[s]
            del weight[s]
    target |= {s: total * w / sum(weight.values()) for s, w in weight.items()}
    for r in found:
        assert abs(r.target - target[r.source]) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 130 for s in size)
    assert mix(docs.limit(0)).collect() == []
