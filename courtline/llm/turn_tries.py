"""A trie of the beginnings that conversations share.

Each turn becomes a short fingerprint, and each conversation the path of its
turns' fingerprints. Paths are sorted, so that those with one beginning are
neighbours, and dealt into range shards. A shard numbers its turns, builds a
ternary search tree over them and adds up the members, leaves and savings of
every node. Only the nodes on a shard's first and last path can reach into its
neighbours; they are merged in one pass over the shards' edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count as numbers
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtline.session import scratch_path

#: Bytes of a turn in a path: 16 of its digest, then the length of its text.
TURN = 20
SHARD_TURNS = 100_000
_FIGURES = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_PART = f"struct<{_FIGURES.replace(' ', ':').replace(',:', ',')},ends:string>"
_SHARD = (f"depth long, {_FIGURES}, ends_sha256 string, parent_conv_id long, shard int, open int, "
          f"edge struct<first:binary,last:binary,parts:array<{_PART}>>")
_MERGED = f"depth long, {_FIGURES}, ends_sha256 string, node long, parent long, shard int, open int"


class SearchTree:
    """A ternary search tree: node i has the turn ``key[i]``; ``low`` and
    ``high`` lead to other turns at its place, ``equal`` to the next place.
    Node 0 stands before the first turn."""

    def __init__(self) -> None:
        self.key, self.low, self.high, self.equal = [-1], [0], [0], [0]

    def insert(self, path: list[int]) -> int:
        """Add a path and return the node of its last turn."""
        key, low, high, equal, node = self.key, self.low, self.high, self.equal, 0
        for turn in path:
            links, at = equal, node
            while child := links[at]:
                if key[child] == turn:
                    break
                links, at = (low if turn < key[child] else high), child
            else:
                child = links[at] = len(key)
                key.append(turn)
                low.append(0)
                high.append(0)
                equal.append(0)
            node = child
        return node

    def children(self, node: int) -> list[int]:
        """The nodes of the turns that follow on ``node``."""
        found, waiting = [], [self.equal[node]]
        while waiting:
            if child := waiting.pop():
                found.append(child)
                waiting += self.low[child], self.high[child]
        return found


def balanced(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves."""
    waiting = [(0, n)]
    while waiting:
        a, b = waiting.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            waiting += (a, middle), (middle + 1, b)


def _turns(path: bytes) -> np.ndarray:
    return np.frombuffer(path, f"V{TURN}")


def _lengths(turns: np.ndarray) -> list[int]:
    """Code points in the text of each turn."""
    return np.frombuffer(turns.tobytes(), np.uint8).reshape(-1, TURN)[:, 16:].copy().view(">u4").ravel().tolist()


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many turns two paths have in common at their beginning."""
    n = min(len(a), len(b))
    other = np.flatnonzero(a[:n] != b[:n])
    return int(other[0]) if len(other) else n


def _decimals(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def _digest(ids: list[int]) -> str:
    return hashlib.sha256(_decimals(ids).encode()).hexdigest()


def _grow(paths: list[bytes], members: list[list[int]], shard: int) -> Iterator[dict]:
    """Rows of one shard, from its different paths in order and the ids of the
    conversations that have each: its finished nodes, then one row for its
    edge, the nodes on the first and the last path."""
    start = np.cumsum([0, *(len(p) // TURN for p in paths)]).tolist()
    turns, codes = np.unique(_turns(b"".join(paths)), return_inverse=True)
    codes, lengths = codes.tolist(), _lengths(turns)
    tree, ends = SearchTree(), {}
    for i in balanced(len(paths)):
        ends[tree.insert(codes[start[i]:start[i + 1]])] = members[i]

    size = len(tree.key)
    order, kids, above, depth = [0], [[]] * size, [0] * size, [0] * size
    for node in order:
        kids[node] = tree.children(node)
        for child in kids[node]:
            above[child], depth[child] = node, depth[node] + 1
        order += kids[node]
    edge = {}
    for i in (0, len(paths) - 1):
        node = 0
        edge.setdefault(node, len(edge))
        for turn in codes[start[i]:start[i + 1]]:
            node = next(child for child in kids[node] if tree.key[child] == turn)
            edge.setdefault(node, len(edge))

    count, least, inner, leaves, saved = ([0] * size for _ in range(5))
    for node in reversed(order):
        own = ends.get(node, [])
        done = [child for child in kids[node] if child not in edge]
        count[node] = len(own) + sum(count[child] for child in kids[node])
        least[node] = min([*own[:1], *(least[child] for child in kids[node])])
        inner[node], leaves[node] = len(done), sum(leaves[child] for child in done)
        saved[node] = sum(saved[child] for child in done)
        if node not in edge:
            leaves[node] = leaves[node] or 1
            saved[node] += (count[node] - 1) * lengths[tree.key[node]]
    figures = lambda x: {"conv_id": least[x], "n_convs": count[x], "n_children": inner[x], "n_leaves": leaves[x],
                         "saved_tokens": saved[x]}
    for node in order:
        if node not in edge:
            up = edge.get(above[node])
            yield figures(node) | {"depth": depth[node], "ends_sha256": _digest(ends.get(node, [])), "shard": shard, "open": up,
                                   "parent_conv_id": least[above[node]] if up is None else None}
    yield {"shard": shard, "edge": {"first": paths[0], "last": paths[-1], "parts": [
        figures(x) | {"ends": _decimals(ends[x]) if x in ends else None} for x in edge]}}


def _tables(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 10_000)):
        yield from pa.Table.from_pylist(some, schema).to_batches()


def _shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    paths, members = [], []
    for batch in batches:
        for path, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist()):
            if not paths or path != paths[-1]:
                paths.append(path)
                members.append([])
            members[-1].append(conv_id)
    if paths:
        yield from _grow(paths, members, TaskContext.get().partitionId())


class _Open:
    """A node that later shards may still add to."""

    def __init__(self, node: int, length: int) -> None:
        self.node, self.length, self.hash, self.ends = node, length, hashlib.sha256(), 0
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved_tokens = None, 0, 0, 0, 0

    def add(self, part: dict) -> None:
        self.conv_id = part["conv_id"] if self.conv_id is None else min(self.conv_id, part["conv_id"])
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(self, name, getattr(self, name) + part[name])
        if part["ends"] is not None:
            self.hash.update(("," * (self.ends > 0) + part["ends"]).encode())
            self.ends += 1


def _merged_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The nodes on the shards' edges, from the edges in order. A node is
    finished once a path leaves it; rows with a shard tell which node each of
    its parts belongs to."""
    way, path, number = [], _turns(b""), numbers()

    def close(keep: int) -> Iterator[dict]:
        while len(way) > keep:
            x = way.pop()
            x.n_leaves = x.n_leaves or 1
            x.saved_tokens += (x.n_convs - 1) * x.length
            if way:
                way[-1].n_leaves += x.n_leaves
                way[-1].saved_tokens += x.saved_tokens
            yield {"depth": len(way), "node": x.node, "parent": way[-1].node if way else None, "conv_id": x.conv_id,
                   "n_convs": x.n_convs, "n_children": x.n_children, "n_leaves": x.n_leaves,
                   "saved_tokens": x.saved_tokens, "ends_sha256": x.hash.hexdigest()}

    for batch in batches:
        for row in batch.to_pylist():
            parts = enumerate(row["parts"])
            for k, end in enumerate(("first", "last")):
                turns = _turns(row[end])
                same = _shared(path, turns)
                yield from close(same + 1)
                # the first path adds to all of its nodes, the last one to those that the first lacks
                lengths = [0, *_lengths(turns)]
                for depth in range(same + 1 if k else 0, len(turns) + 1):
                    if depth == len(way):
                        if way:
                            way[-1].n_children += 1
                        way.append(_Open(next(number), lengths[depth]))
                    place, part = next(parts)
                    way[depth].add(part)
                    yield {"shard": row["shard"], "open": place, "node": way[depth].node}
                path = turns
    yield from close(0)


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    coded = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", coded.alias("code")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = F.sort_array(F.collect_list("said"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(said.alias("said")).select(
        "conv_id", F.unhex(F.array_join("said.code", "")).alias("path"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations have, from ``turns`` (conv_id, turn,
    role, text). ``conversations`` adds the conv_id of those without a turn.

    A node stands for one sequence of first turns, told apart by role and text;
    its members are the conversations that begin with it. Returns a row for each
    node: conv_id (the smallest member), depth (its number of turns),
    parent_conv_id (the parent's conv_id, missing for the root), n_convs
    (members), n_children, n_leaves (childless nodes below, or itself),
    saved_tokens (code points that need not be read again if each node's last
    text is read once, summed over the nodes below and itself) and ends_sha256
    (digest of the decimal ids, by rising number and with commas between, of the
    members that end there).

    Turns are ordered by number, missing ones first, and those with one number
    by their fingerprint. A missing role or text is empty. Turns without a
    conv_id are left out; without any conversation there is no node. The turns
    of one conversation have to fit into a row, at 20 bytes each.
    """
    paths = _staged(conversation_paths(turns, conversations), "turn-paths")
    total = paths.agg(F.sum(F.octet_length("path") / TURN + 1)).first()[0] or 0
    shards = int(max(total // SHARD_TURNS + 1, min(total // 1000 + 1, turns.sparkSession.sparkContext.defaultParallelism)))
    shard_schema, merged_schema = (to_arrow_schema(StructType.fromDDL(x)) for x in (_SHARD, _MERGED))
    rows = _staged(paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        lambda batches: _tables(_shard_rows(batches), shard_schema), _SHARD), "trie-shards")
    merged = _staged(rows.where("edge is not null").select("shard", "edge.*").repartition(1).sortWithinPartitions("shard")
                     .mapInArrow(lambda batches: _tables(_merged_rows(batches), merged_schema), _MERGED), "trie-edges")

    nodes = merged.where("shard is null")
    named = nodes.select(F.col("node").alias("named"), F.col("conv_id").alias("above"))
    places = merged.where("shard is not null").select("shard", "open", "node").join(named, F.col("node") == F.col("named"))
    inside = rows.where("edge is null").join(places.select("shard", "open", "above"), ["shard", "open"], "left")
    figures = lambda parent: ["conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                              "saved_tokens", "ends_sha256"]
    return inside.select(*figures(F.coalesce("parent_conv_id", "above"))).unionByName(
        nodes.join(named, F.col("parent") == F.col("named"), "left").select(*figures(F.col("above"))))
