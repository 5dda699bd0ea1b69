"""Archives, URL verdicts and exact search on small made-up rows."""

import gzip
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import functions as F

from courtline.llm import web_archive
from courtline.llm.exact_topk import top_products
from courtline.llm.url_templates import judge_urls
from courtline.llm.web_archive import read_archives, write_archives


def test_archives_give_back_every_payload(spark, tmp_path):
    pages = [(1, "http://a/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/\r\nX: y", None), (4, "u", ""), (5, "u", "z" * 99999)]
    folder = f"file://{tmp_path}/warc"
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), folder)
    rows = {r.page_id: r for r in read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert bytes(rows[2].payload).decode() == "<p>é</p>" and len(rows[5].payload) == 99999
    assert all(r.intact for r in rows.values())
    assert [r.page_id for r in read_archives(index.where("page_id = 5"), folder).collect()] == [5]


def test_records_have_the_fields_that_readers_need(spark, tmp_path):
    folder = f"file://{tmp_path}/warc"
    pages = spark.createDataFrame([(1, "http://a/x", "same"), (2, "http://a/y", "same")], "page_id long, url string, html string")
    for r in write_archives(pages.coalesce(1), folder, datetime(2024, 5, 1, tzinfo=timezone.utc)).collect():
        with open(r.file, "rb") as file:
            file.seek(r.offset)
            head, _, block = gzip.decompress(file.read(r.length)).partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
        assert fields["WARC-Date"] == "2024-05-01T00:00:00Z" and int(fields["Content-Length"]) == len(block) - 4
        assert ("WARC-Profile" in fields) == (r.page_id == 1) and block.endswith(b"same\r\n\r\n" if r.page_id == 2 else b"")


def test_a_changed_payload_is_told_and_large_archives_have_several_readers(spark, tmp_path, monkeypatch):
    folder = f"file://{tmp_path}/warc"
    rng = np.random.default_rng(1)
    rows = [(i, "u", rng.bytes(3000).hex()) for i in range(40)]  # made-up payloads that hardly compress
    index = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    row = index.where("page_id = 7").first()
    with open(row.file, "r+b") as file:  # deliberately changed, with the gzip member whole
        file.seek(row.offset)
        record = gzip.decompress(file.read(row.length)).replace(rows[7][2].encode(), b"0" * 6000)
        file.seek(row.offset)
        packed = gzip.compress(record)
        extra = row.length - len(packed)  # pads the member with a header field to keep its length
        file.write(packed[:3] + b"\x04" + packed[4:10] + (extra - 2).to_bytes(2, "little") + b"x" * (extra - 2) + packed[10:])
    monkeypatch.setattr(web_archive, "READ", 40_000)
    found = read_archives(index, folder)
    assert found.rdd.getNumPartitions() > 2
    assert {r.page_id for r in found.collect() if not r.intact} == {7}
    assert read_archives(index.limit(0), folder).collect() == []


def test_url_rules_and_learned_templates(spark):
    urls = ["http://A.Example.ORG/x", "https://example.org/es/1", "https://b.example.org/en/12?q", "http://x.com/de/", None, "no url"]
    rows = [(i, u) for i, u in enumerate(urls)]
    rows += [(100 + i, f"http://s.net/{'ads' if i % 2 else 'blog'}/{i}") for i in range(200)]  # made-up good and bad branches
    labels = [(100 + i, i % 2) for i in range(0, 150)]
    found = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                              spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(4)] == [
        ("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/de/", "block")]
    assert (found[0].host, found[0].path, found[5].host, found[4].path) == ("a.example.org", "/x", "", "")
    assert all(found[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(200))
    assert found[101].template == "/ads/*"


def test_small_and_deep_bad_sections_of_a_large_host(spark):
    deep = "/a/b/c/d/e/f/g/h"
    urls = [f"/users/u{i % 100}/{i}" for i in range(3000)] + [f"{deep}/{'bad' if i % 2 else 'good'}/{i}" for i in range(100)]
    bad = [int("/u7/" in u or "/bad/" in u) for u in urls]  # made-up labels: one user of a hundred, one deep section
    found = judge_urls(spark.createDataFrame([(i, f"http://s.net{u}") for i, u in enumerate(urls)], "page_id long, url string"),
                       spark.createDataFrame(list(enumerate(bad)), "page_id long, bad int")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {i for i, b in enumerate(bad) if b}


def test_top_products_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 12).astype(np.float32)]) for i in range(400)]
    rows[30] = (30, rows[31][1])  # a tie
    odd = [(1000, None), (1050, [float("nan")] * 12), (1100, [0.1, None]), (None, [0.1] * 12)]
    found = top_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    v = np.floor(256 * np.array([e for _, e in rows])).astype(int)
    expected = []
    for q in range(0, 400, 50):
        score = v @ v[q]
        best = [i for i in np.lexsort((np.arange(400), -score)) if i != q][:5]
        expected += [(q, k + 1, int(i), int(score[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected
