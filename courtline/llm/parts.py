"""Corpus-wide questions about fingerprints, asked in bulk.

Documents are dealt into parts of a few megabytes. A part sends its distinct
fingerprints as packed arrays, one row for each bucket of the fingerprint
space, and gets packed arrays back. A fingerprint that a third of all
documents share is thus sent once a part, and Spark moves a few large rows
instead of billions of small ones. All steps that start from the parts share
one shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 2 << 20
BUCKET_BYTES = 16 << 20
SENT = "bucket int, part int, keys binary, ids binary"
ANSWERED = "part int, keys binary, codes binary"
_SENT = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("ids", pa.binary())])
_ANSWERED = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("codes", pa.binary())])


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_parts(docs: DataFrame, total: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Id and text of each row, the part that it is dealt to, and the struct
    ``carried`` of any columns that should stay with it."""
    parts = max(1, -(-total // PART_BYTES))
    more = [F.struct(*carry).alias("carried")] if carry else []
    return docs.select("doc_id", "text", *more, F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part"))


def buckets(total: int) -> int:
    return max(12, -(-total // BUCKET_BYTES))


def send(part: int, keys: np.ndarray, n: int, ids: np.ndarray | None = None,
         by: np.ndarray | None = None) -> pa.Table:
    """One row a bucket with the keys that fall into it (those whose ``by``
    does, if given), and their ids."""
    bucket = ((keys if by is None else by) % np.uint64(n)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, keys = bucket[order], keys[order]
    found, at = np.unique(bucket, return_index=True)
    at = np.append(at, len(keys))
    return pa.Table.from_arrays([
        pa.array(found, pa.int32()), pa.array(np.full(len(found), part), pa.int32()),
        pa.array([keys[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
        pa.array([None if ids is None else ids[order[a:b]].tobytes() for a, b in zip(at, at[1:])], pa.binary()),
    ], schema=_SENT)


def unpack(column: pa.ChunkedArray, kind: type = np.uint64) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def joined(arrays: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.zeros(0, kind)


def answer(sent: DataFrame, judge: Callable[..., np.ndarray]) -> DataFrame:
    """Send each part the codes that ``judge(keys, parts, ids)`` gives to its
    keys, without those of code 0. It sees all that was sent to one bucket."""

    def resolve(rows: pa.Table) -> pa.Table:
        keys = unpack(rows["keys"])
        parts = np.repeat(rows["part"].to_numpy(), [len(x) for x in keys])
        ids = None if rows["ids"].null_count else joined(unpack(rows["ids"], np.int64), np.int64)
        keys = joined(keys)
        codes = judge(keys, parts, ids).astype(np.uint8)
        hit = np.flatnonzero(codes)
        hit = hit[np.argsort(parts[hit], kind="stable")]
        found, at = np.unique(parts[hit], return_index=True)
        own = [hit[a:b] for a, b in zip(at, np.append(at[1:], len(hit)))]
        return pa.Table.from_arrays([
            pa.array(found, pa.int32()),
            pa.array([keys[x].tobytes() for x in own], pa.binary()),
            pa.array([codes[x].tobytes() for x in own], pa.binary()),
        ], schema=_ANSWERED)

    return sent.groupBy("bucket").applyInArrow(resolve, ANSWERED)


def answers(rows: pa.Table, code: int = 1) -> np.ndarray:
    """The keys that one part got back with this bit in their code, sorted."""
    keys, codes = joined(unpack(rows["keys"])), joined(unpack(rows["codes"], np.uint8), np.uint8)
    return np.sort(keys[(codes & code) > 0])


def starts_group(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins, in arrays sorted by them."""
    out = np.ones(len(sorted_keys[0]), bool)
    out[1:] = np.any([k[1:] != k[:-1] for k in sorted_keys], axis=0)
    return out


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out
