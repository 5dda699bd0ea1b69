"""Removal of every byte string that the corpus holds more than once.

Two suffixes of the corpus that agree in their first ``length`` bytes are two
places of one repeated string, so suffixes need no ordering beyond that
depth. They are ordered by most-significant-digit passes, and whatever is
alone after a pass leaves at once; equal groups at full depth are exactly the
repeated windows. A digit here is the fingerprint of a stretch of bytes:

1. The first digit is a stretch that all windows around one anchor share.
   Anchors are picked by content, so equal windows have equal anchors, and
   one entry stands for the run of suffixes that has the anchor in common.
2. The next digit is everything that such a run of suffixes reads. Runs that
   agree in it are repeated as a whole, and go no further. Each part of the
   corpus tells this once for each first digit, however many pages share it.
3. Only where one anchor has different surroundings, at the ends of repeated
   strings, are single suffixes ordered through all ``length`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm import parts as P
from courtline.llm import textarrays as T

WHOLE, SPLIT, WINDOW = 1, 2, 4
_OUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                  ("removed", pa.list_(pa.int32())), ("kept", pa.binary())])


@dataclass
class Runs:
    """Runs of suffixes with one anchor: first and last start, and digits."""

    first: np.ndarray
    last: np.ndarray
    digit: np.ndarray
    whole: np.ndarray
    sums: np.ndarray


def _runs(t: T.Texts, length: int, digit: int) -> Runs:
    starts = T.window_starts(t.bounds, length)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none.astype(np.uint64), np.zeros(1, np.uint64))
    grams = np.ndarray((len(t.data) - 7,), "<u8", np.ascontiguousarray(t.data), strides=(1,))
    anchors = T.minimisers(grams * np.uint64(0x9FB21C651E98DF25), length - digit + 1)[starts]
    begin = np.flatnonzero(P.starts_group(anchors, starts - np.arange(len(starts))))
    first, last = starts[begin], starts[np.append(begin[1:], len(starts)) - 1]
    sums, at = T.byte_sums(t.data), anchors[begin]
    return Runs(first, last, T.span_hash(sums, at, at + digit), T.span_hash(sums, first, last + length), sums)


def _each(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of some runs, one after the other."""
    size = last - first + 1
    ends = np.cumsum(size)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first - (ends - size), size)


def _shared_digits(digits: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """Entries, sorted by both, whose digit has more than one whole."""
    new = P.starts_group(digits)
    group = np.cumsum(new) - 1
    kinds = np.bincount(group, weights=P.starts_group(digits, wholes), minlength=0)
    return kinds[group] > 1


def remove_repeated_strings(docs: DataFrame, length: int = 200, digit: int = 80,
                            whole_characters: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also
    starts anywhere else in the texts, in the same one included. Strings are
    judged on the input and never cross from one document to the next.

    Returns a row for each row of ``docs``: doc_id, n_bytes, n_removed,
    removed (start and end of each removed run, one after the other) and kept
    (the remaining bytes). A missing text has no bytes. Rows that repeat
    others, with or without an id, are documents of their own and so repeat
    each other. With ``whole_characters`` a character that would lose only
    some of its bytes stays, so that kept is valid UTF-8. The columns named in
    ``carry`` come back in the struct carried.
    """
    total = P.text_bytes(docs)
    dealt, n = P.in_parts(docs, total, carry), P.buckets(total)
    more = f", carried {dealt.schema['carried'].dataType.simpleString()}" if carry else ""
    runs_of = lambda docs: [(t, _runs(t, length, digit)) for t in T.texts(docs["text"], 1 << 17)]

    def first_digits(docs: pa.Table) -> pa.Table:
        """Each digit once, with what its runs read, or 0 if that differs here."""
        found = [(r.digit, r.whole) for _, r in runs_of(docs)]
        digits, wholes = P.joined([d for d, _ in found]), P.joined([w for _, w in found])
        order = np.lexsort((wholes, digits))
        digits, wholes = digits[order], wholes[order]
        wholes = np.where(_shared_digits(digits, wholes), np.uint64(0), wholes)
        new = P.starts_group(digits)
        return P.send(docs["part"][0].as_py(), digits[new], n, wholes[new].view(np.int64))

    def order_runs(digits: np.ndarray, parts: np.ndarray, wholes: np.ndarray) -> np.ndarray:
        order = np.lexsort((wholes, digits))
        d, w = digits[order], wholes[order]
        new = P.starts_group(d, w)
        count = lambda starts: np.bincount(np.cumsum(starts) - 1)[np.cumsum(starts) - 1]
        again, elsewhere = count(new) > 1, count(P.starts_group(d)) > 1
        codes = np.zeros(len(order), np.uint8)
        # of equal runs, one part's suffixes speak for all
        codes[order] = np.where(w == 0, SPLIT * elsewhere, WHOLE * again + SPLIT * (new & _shared_digits(d, w)))
        return codes

    def single_suffixes(docs: pa.Table, runs: pa.Table) -> pa.Table:
        if not len(docs) or not len(runs):
            return P.send(0, np.zeros(0, np.uint64), n)
        split, keys = P.answers(runs, SPLIT), []
        for _, r in runs_of(docs):
            at = np.flatnonzero(T.member(r.digit, split))
            starts = _each(r.first[at], r.last[at])
            keys.append(np.unique(T.span_hash(r.sums, starts, starts + length)))
        return P.send(docs["part"][0].as_py(), np.unique(P.joined(keys)), n)

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        if not len(docs):
            table = _OUT.empty_table()
            return table.append_column("carried", docs["carried"]) if carry else table
        whole, split, windows = (P.answers(found, c) if len(found) else np.zeros(0, np.uint64)
                                 for c in (WHOLE, SPLIT, WINDOW))
        pieces = runs_of(docs)
        wholes, digits = P.joined([r.whole for _, r in pieces]), P.joined([r.digit for _, r in pieces])
        order = np.lexsort((wholes, digits))
        here = np.zeros(len(order), bool)
        here[order] = _shared_digits(digits[order], wholes[order])
        one = np.zeros(len(order), bool)
        one[np.unique(wholes, return_index=True)[1]] = True
        gone = P.repeated(wholes) | T.member(digits, whole)
        single = one & (here | (T.member(digits, split) & ~gone))
        starts, keys, done = [], [], 0
        for _, r in pieces:
            at = np.flatnonzero(single[done:done + len(r.first)])
            done += len(r.first)
            starts.append(_each(r.first[at], r.last[at]))
            keys.append(T.span_hash(r.sums, starts[-1], starts[-1] + length))
        keys = P.joined(keys)
        again, done, seen = P.repeated(keys) | T.member(keys, windows), 0, 0
        counts, removed, spans, kept = [], [], [], []
        for (t, r), own in zip(pieces, starts):
            at = np.flatnonzero(gone[done:done + len(r.first)])
            done += len(r.first)
            hit = np.concatenate([_each(r.first[at], r.last[at]), own[again[seen:seen + len(own)]]])
            seen += len(own)
            out = T.covered(hit, length, len(t.data))
            if whole_characters and out.any():
                lead = np.flatnonzero((t.data & 0xC0) != 0x80)
                out = np.repeat(np.minimum.reduceat(out, lead), np.diff(np.append(lead, len(out))))
            for a, b in zip(t.bounds, t.bounds[1:]):
                drop = out[a:b]
                counts.append(b - a)
                removed.append(int(drop.sum()))
                spans.append(np.flatnonzero(np.diff(np.concatenate([[0], drop.view(np.int8), [0]]))).astype(np.int32))
                kept.append((t.data[a:b][~drop] if removed[-1] else t.data[a:b]).tobytes())
        table = pa.Table.from_arrays([
            docs["doc_id"].combine_chunks().cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
            pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary()),
        ], schema=_OUT)
        return table.append_column("carried", docs["carried"]) if carry else table

    by_part = lambda df: df.groupBy("part")
    runs = P.answer(by_part(dealt).applyInArrow(first_digits, P.SENT),
                    lambda digits, parts, ids: order_runs(digits, parts, ids.view(np.uint64)))
    windows = P.answer(by_part(dealt).cogroup(by_part(runs)).applyInArrow(single_suffixes, P.SENT),
                       lambda keys, parts, ids: WINDOW * P.repeated(keys))
    return by_part(dealt).cogroup(by_part(runs.unionByName(windows))).applyInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, removed array<int>, kept binary" + more)


def repeated_strings(spark, folder: str) -> DataFrame:
    """What stays of each document once every byte string of 200 or more
    bytes that occurs twice in the corpus is cut, as counts and a digest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", (F.size("removed") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
