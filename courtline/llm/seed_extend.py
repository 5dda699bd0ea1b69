"""Removal of passages that an earlier document already holds.

Seed and extend: of every window of ``length`` words one short run of words,
its winnowed anchor, is the seed; equal windows have equal seeds at the same
place. Seeds that two places share are extended word by word to both sides,
up to every window of the full length around them, and a window stays a
match if the same words also start earlier. Matches that overlap or touch
make up one maximal repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm import parts as P
from courtline.llm import textarrays as T

_OUT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                  ("removed", pa.list_(pa.int32())), ("kept_text", pa.string())])


def _windows(t: T.Texts, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, T.Words]:
    """Starts (as word numbers), fingerprints and seeds of all windows."""
    w = T.words(t)
    starts = T.window_starts(w.bounds, length)
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return starts, none, none, w
    sums = T.prefix_sums(T.word_hashes(t, w))
    at = np.arange(len(w.start) - seed + 1)
    grams = T.span_hash(sums, at, at + seed)
    anchors = T.minimisers(grams, length - seed + 1)
    return starts, T.span_hash(sums, starts, starts + length), grams[anchors[starts]], w


def _order_ids(docs: pa.Table) -> np.ndarray:
    """Ids to compare documents by; a missing one comes first."""
    return docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy().astype(np.int64)


def remove_repeats(docs: DataFrame, length: int = 20, seed: int = 8) -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also
    starts earlier: in a document with a smaller ``doc_id``, or further up in
    the same one. Windows are judged on the input, not on what is left.

    Returns a row for each row of ``docs``: doc_id, n_words, n_removed,
    removed (first and last+1 word of each maximal repeat, one after the
    other) and kept_text (kept words, joined by one space). A missing or
    empty text has no words. Rows that repeat a doc_id are documents of their
    own, of which none is earlier; a missing doc_id comes before all others.
    """
    total = P.text_bytes(docs)
    dealt, n = P.in_parts(docs, total), P.buckets(total)

    def seeds(docs: pa.Table) -> pa.Table:
        found = [np.unique(_windows(t, length, seed)[2]) for t in T.texts(docs["text"])]
        return P.send(docs["part"][0].as_py(), np.unique(P.joined(found)), n)

    def extended(docs: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(docs) or not len(shared):
            return P.send(0, np.zeros(0, np.uint64), n)
        among, ids, keys, own = P.answers(shared), _order_ids(docs), [], []
        for t in T.texts(docs["text"]):
            starts, windows, anchors, w = _windows(t, length, seed)
            hit = T.member(anchors, among)
            keys.append(windows[hit])
            own.append(ids[t.first + w.row[starts[hit]]])
        keys, own = P.joined(keys), P.joined(own, np.int64)
        order = np.lexsort((own, keys))
        keys, own = keys[order], own[order]
        first = P.starts_group(keys)
        return P.send(docs["part"][0].as_py(), keys[first], n, own[first])

    def earlier(keys: np.ndarray, parts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        order = np.lexsort((ids, keys))
        start = P.starts_group(keys[order])
        out = np.zeros(len(keys), bool)
        out[order] = ids[order] > ids[order][start][np.cumsum(start) - 1]
        return out

    def cut(docs: pa.Table, late: pa.Table) -> pa.Table:
        if not len(docs):
            return _OUT.empty_table()
        late = P.answers(late) if len(late) else np.zeros(0, np.uint64)
        ids, pieces = _order_ids(docs), []
        for t in T.texts(docs["text"]):
            starts, windows, _, w = _windows(t, length, seed)
            pieces.append((t, w, starts, windows))
        keys = P.joined([x[3] for x in pieces])
        rows = P.joined([t.first + w.row[starts] for t, w, starts, _ in pieces], np.int64)
        order = np.lexsort((rows, ids[rows], keys))  # and by start: the sort is stable
        k, r = keys[order], rows[order]
        start = P.starts_group(k)
        gone = np.zeros(len(k), bool)
        if len(k):
            again = np.append(False, (r[1:] == r[:-1]) & ~start[1:])
            gone[order] = again | (ids[r] > ids[r[start]][np.cumsum(start) - 1])
            gone |= T.member(keys, late)
        counts, removed, spans, kept, done = [], [], [], [], 0
        for t, w, starts, windows in pieces:
            out = T.covered(starts[gone[done:done + len(starts)]], length, len(w.start))
            done += len(starts)
            for i, (a, b) in enumerate(zip(w.bounds, w.bounds[1:])):
                drop, found = out[a:b], t.bytes_of(i).split()
                if drop.any():
                    found = [x for x, d in zip(found, drop.tolist()) if not d]
                counts.append(b - a)
                removed.append(b - a - len(found))
                spans.append(np.flatnonzero(np.diff(np.concatenate([[0], drop.view(np.int8), [0]]))).astype(np.int32))
                kept.append(b" ".join(found))
        return pa.Table.from_arrays([
            docs["doc_id"].combine_chunks().cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary()).cast(pa.string()),
        ], schema=_OUT)

    by_part = lambda df: df.groupBy("part")
    shared = P.answer(by_part(dealt).applyInArrow(seeds, P.SENT), lambda keys, parts, ids: P.repeated(keys))
    windows = by_part(dealt).cogroup(by_part(shared)).applyInArrow(extended, P.SENT)
    late = P.answer(windows, earlier)
    return by_part(dealt).cogroup(by_part(late)).applyInArrow(
        cut, "doc_id long, n_words long, n_removed long, removed array<int>, kept_text string")


def repeated_passages(spark, folder: str) -> DataFrame:
    """Words that stay of each document once passages of 20 or more words
    that an earlier document holds are cut, as counts and a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
