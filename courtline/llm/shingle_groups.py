"""Documents linked by the Jaccard similarity of their word n-grams, exactly.

A grouped prefix join. The shingles of all documents have one common order,
rare ones first, and two similar sets share one among their first few, their
prefixes. Documents with the same size and prefix form one group. Groups that
share a prefix shingle are compared by sizes and prefixes alone, which leaves
families of groups that may hold links. Only then are groups expanded into
their members, whose full sets decide. All steps pass on a spanning set of
links at most, never every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from courtline.functions.near import near_rows
from courtline.llm import parts as P
from courtline.llm import textarrays as T
from courtline.llm.chosen_path import shingle_sets
from courtline.llm.components import connected
from courtline.session import scratch_path

#: Shingles are counted in 2**SLOT_BITS slots, by which they are ordered.
SLOT_BITS = 18
#: Groups of one run that one task compares.
RUN = 4096
#: Shingles of the documents that one task compares.
BLOCK = 1 << 21
_LINKS = pa.schema([("u", pa.int64()), ("v", pa.int64())])
_LOW = np.uint64((1 << 64 - SLOT_BITS) - 1)
_SHIFT = np.uint64(64 - SLOT_BITS)


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slot_ranks(docs: DataFrame, size: int) -> np.ndarray:
    """The rank of each slot by how many shingles of all sets fall into it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for t in T.texts(batch["text"]):
                total += np.bincount((shingle_sets(t, size)[0] >> _SHIFT).astype(np.int64), minlength=len(total))
        found = np.flatnonzero(total)
        for i in range(0, len(found), 1 << 16):
            own = found[i:i + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["slot", "n"])

    table = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def _set_ids(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.add.reduceat(T.mix(shingles), at).view(np.int64) if len(at) else np.zeros(0, np.int64)


def prefixes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_id, n_shingles, set_id, group_id, prefix) of every row.
    Equal sets share a set_id; equal sizes and prefixes share a group_id."""
    ranks = docs.sparkSession.sparkContext.broadcast(slot_ranks(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, set_id, group_id = (np.zeros(len(batch), np.int64) for _ in range(3))
            kept = np.zeros(len(batch), np.int64)
            found = []
            for t in T.texts(batch["text"]):
                shingles, row = shingle_sets(t, size)
                at = np.flatnonzero(P.starts_group(row))
                if not len(at):
                    continue
                own, sizes = t.first + row[at], np.diff(np.append(at, len(row)))
                n[own], set_id[own] = sizes, _set_ids(shingles, at)
                ordered = ranks.value[shingles >> _SHIFT] << _SHIFT | shingles & _LOW
                ordered = ordered[np.lexsort((ordered, row))]
                length = sizes - -(-percent * sizes // 100) + 1
                first = ordered[np.arange(len(row)) - np.repeat(at, sizes) < np.repeat(length, sizes)]
                kept[own] = length
                start = np.cumsum(length) - length
                group_id[own] = _set_ids(first ^ np.repeat(sizes.astype(np.uint64), length), start)
                found.append(first)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)).astype(np.int32)),
                                             pa.array(P.joined(found).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), batch["text_id"], pa.array(n), pa.array(set_id), pa.array(group_id), lists],
                ["doc_id", "text_id", "n_shingles", "set_id", "group_id", "prefix"])

    return _staged(docs.mapInArrow(run, "doc_id long, text_id long, n_shingles long, set_id long, group_id long, "
                                        "prefix array<long>"), "prefixes")


def _forest(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of n items the one that it was reached from, or itself.
    ``alike(i, rest)`` tells which of ``rest`` link to ``i``."""
    reached, rest = np.arange(n), np.arange(n)
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            i = waiting.pop()
            hit = alike(i, rest)
            reached[rest[hit]] = i
            waiting.extend(rest[hit])
            rest = rest[~hit]
    return reached


class _Sets:
    """Sets of values in the common order, to compare one with many. ``places``
    has the place of each value in its full set, from 1."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray, places: np.ndarray | None = None) -> None:
        self.sizes, self.numbers, self.places = sizes, np.unique(values, return_inverse=True)[1], places
        self.start = np.cumsum(sizes) - sizes
        self.place = np.zeros(len(values) + 1, np.int64)

    def common(self, i: int, rest: np.ndarray) -> tuple[np.ndarray, ...]:
        """How many values each of ``rest`` has in common with set i, and the
        places of the last of them in both, if places are known."""
        span = slice(self.start[i], self.start[i] + self.sizes[i])
        self.place[self.numbers[span]] = 1 if self.places is None else self.places[span]
        size = self.sizes[rest]
        ends = np.cumsum(size)
        at = np.arange(ends[-1]) + np.repeat(self.start[rest] - (ends - size), size)
        found = self.place[self.numbers[at]]
        self.place[self.numbers[span]] = 0
        both = np.add.reduceat(found > 0, ends - size, dtype=np.int64)
        if self.places is None:
            return both,
        return both, np.maximum.reduceat(found, ends - size), np.maximum.reduceat(self.places[at] * (found > 0), ends - size)


def _common_in_pairs(values: np.ndarray, places: np.ndarray, start: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``_Sets.common``, for each set at ``pair`` with the next one."""
    size = start[pair + 2] - start[pair]
    of = np.repeat(np.arange(len(pair)), size)
    at = np.arange(len(of)) + np.repeat(start[pair] - (np.cumsum(size) - size), size)
    order = np.lexsort((values[at], of))
    of, at = of[order], at[order]
    second = np.flatnonzero(~P.starts_group(of, values[at]))
    last = np.zeros((2, len(pair)), np.int64)
    np.maximum.at(last[0], of[second], places[at[second - 1]])
    np.maximum.at(last[1], of[second], places[at[second]])
    return np.bincount(of[second], minlength=len(pair)), *last


def _near_size(n: np.ndarray, i: int, rest: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``rest`` are of a size that lets them link to i."""
    return 100 * np.minimum(n[i], n[rest]) >= percent * np.maximum(n[i], n[rest])


def _picked(rest: np.ndarray, near: np.ndarray, alike: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Which of ``rest`` are near and alike, asked only where near."""
    hit = near.copy()
    if near.any():
        hit[near] = alike(rest[near])
    return hit


def _links(ids: np.ndarray, reached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hung = reached != np.arange(len(ids))
    return ids[hung], ids[reached[hung]]


def _table(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    return pa.Table.from_arrays([pa.array(P.joined([x[k] for x in found], np.int64)) for k in (0, 1)], schema=_LINKS)


def _least_common(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """What two sets of these sizes have in common at least, if they link."""
    return -(-percent * (a + b) // (100 + percent))


def _flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    return column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())


def _similar_groups(rows: pa.Table, percent: int) -> pa.Table:
    """Groups of each run that may link. Two sets have no more in common than
    what their prefixes share, plus what the shorter rest holds after the last
    shared shingle, or what follows on one of the prefixes."""
    rows = rows.sort_by([("run", "ascending"), ("group_id", "ascending")])
    ids, n = rows["group_id"].to_numpy(), rows["n"].to_numpy().astype(np.int64)
    beyond = -(-percent * n // 100) - 1
    (values, sizes), places = _flat(rows["shared"]), _flat(rows["places"])[0].astype(np.int64)
    start, found = np.append(0, np.cumsum(sizes)), []
    at = np.append(np.flatnonzero(P.starts_group(rows["run"].to_numpy())), len(ids))

    def alike(both: np.ndarray, here: np.ndarray, there: np.ndarray, i: np.ndarray, k: np.ndarray) -> np.ndarray:
        most = np.minimum(np.minimum(n[i] - here, n[k] - there), np.maximum(beyond[i], beyond[k]))
        return both + most >= _least_common(n[i], n[k], percent)

    # most runs are pairs
    pair = at[:-1][np.diff(at) == 2]
    pair = pair[_near_size(n, pair, pair + 1, percent)]
    near = pair[alike(*_common_in_pairs(values, places, start, pair), pair, pair + 1)]
    found.append((ids[near + 1], ids[near]))
    for a, b in zip(at, at[1:]):
        if b - a < 3:
            continue
        own = _Sets(values[start[a]:start[b]], sizes[a:b], places[start[a]:start[b]])
        found.append(_links(ids[a:b], _forest(b - a, lambda i, rest: _picked(
            rest, _near_size(n, a + i, a + rest, percent), lambda near: alike(*own.common(i, near), a + i, a + near)))))
    return _table(found)


def _by_task(rows: DataFrame, *keys: str) -> GroupedData:
    """The rows grouped by a number, so that applyInArrow gets many small
    groups at once. Comparing takes longer than the size of the rows tells, so
    the number of tasks is fixed."""
    n = 4 * max(12, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn("task", F.pmod(F.xxhash64(*keys), F.lit(n))).repartition(n, "task").groupBy("task")


def prefix_runs(groups: DataFrame, percent: int) -> DataFrame:
    """(shingle, place, group_id, n, run, groups, members) of the groups that
    share a prefix shingle with others of near sizes.

    In order of size, the groups of a shingle fall into runs wherever the next
    one is too large to link to the one before. Most shingles have one group, so
    they are shuffled once and dropped where they arrive.
    """
    single = groups.select("group_id", F.col("n").cast("long").alias("n"), F.posexplode("prefix").alias("place", "shingle"))
    by_size = Window.partitionBy("shingle").orderBy("n", "group_id")
    near = lambda smaller, larger: F.coalesce(100 * smaller >= percent * larger, F.lit(False))
    met = single.withColumns({"follows": near(F.lag("n").over(by_size), F.col("n")),
                              "leads": near(F.col("n"), F.lead("n").over(by_size))}).where("follows or leads")
    begun = F.count_if(~F.col("follows")).over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    own = Window.partitionBy("shingle", "begun")
    return met.withColumn("begun", begun).select(
        "shingle", "place", "group_id", "n", F.xxhash64("shingle", "begun").alias("run"),
        F.count("*").over(own).alias("groups"), F.bit_xor(F.xxhash64("group_id")).over(own).alias("members"))


def group_families(rows: DataFrame, percent: int) -> DataFrame:
    """(node, label) of the groups that may hold links to others."""
    groups = rows.where("n_shingles > 0").groupBy("group_id").agg(
        F.first("n_shingles").alias("n"), F.first("prefix").alias("prefix"))
    runs = _staged(prefix_runs(groups, percent), "prefix-runs")
    of = F.collect_list(F.struct("shingle", (F.col("place") + 1).alias("place")))
    shared = runs.groupBy("group_id").agg(of.alias("of")).select(
        "group_id", F.col("of.shingle").alias("shared"), F.col("of.place").alias("places"))
    # copies share many shingles: runs of the same groups are compared once
    first = _staged(runs.where(F.col("groups") <= RUN).groupBy("groups", "members").agg(F.min("run").alias("run"))
                    .select("run"), "different-runs")
    links = _by_task(runs.join(first, "run", "left_semi").select("run", "group_id", "n").join(shared, "group_id"), "run") \
        .applyInArrow(lambda t: _similar_groups(t, percent), "u long, v long")
    # a longer run is one family as it stands
    long = runs.where(F.col("groups") > RUN).select("run", "group_id")
    crowds = long.join(long.groupBy("run").agg(F.min("group_id").alias("v")), "run")
    return connected(_staged(links.unionByName(crowds.select(F.col("group_id").alias("u"), "v")), "group-links"))


def _linked_members(rows: pa.Table, size: int, percent: int) -> pa.Table:
    """Links between the full sets of each block of a family."""
    rows = rows.sort_by([(name, "ascending") for name in ("family", "block", "set_id")])
    rows = rows.filter(pa.array(P.starts_group(*(rows[name].to_numpy() for name in ("family", "block", "set_id")))))
    at = np.append(np.flatnonzero(P.starts_group(rows["family"].to_numpy(), rows["block"].to_numpy())), len(rows))
    found = []
    for a, b in zip(at, at[1:]):
        ids, sets, sizes = rows["set_id"].to_numpy()[a:b], [], np.zeros(b - a, np.int64)
        for t in T.texts(rows["text"].slice(a, b - a)):
            shingles, row = shingle_sets(t, size)
            sets.append(shingles)
            sizes[t.first:t.first + len(t)] = np.bincount(row, minlength=len(t))
        own = _Sets(P.joined(sets), sizes)

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            both = own.common(i, rest)[0]
            return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

        found.append(_links(ids, _forest(b - a, lambda i, rest: _picked(
            rest, _near_size(sizes, i, rest, percent), lambda near: alike(i, near)))))
    return _table(found)


def _compared(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links among the members of each block, by the texts that they name."""
    wanted = _staged(members.select("family", "block", "set_id", "text_id", "id"), "wanted-texts")
    # most texts are not wanted, and are left out before the join moves them
    docs = near_rows(docs, F.col("text_id"), wanted.select("text_id"))
    # rows that repeat a text have one set
    found = docs.where("doc_id is not null").join(
        wanted.withColumnRenamed("id", "doc_id"), ["text_id", "doc_id"]).select("family", "block", "set_id", "text")
    nameless = docs.where("doc_id is null").dropDuplicates(["text_id"]).join(
        wanted.where("id is null"), "text_id").select("family", "block", "set_id", "text")
    return _staged(_by_task(found.unionByName(nameless), "family", "block").applyInArrow(
        lambda t: _linked_members(t, size, percent), "u long, v long"), "set-links")


def _across_blocks(members: DataFrame, label: DataFrame) -> DataFrame:
    """Members of families of several blocks that still fall into parts, in a
    block for each pair of blocks that may hold a link between two parts: those
    outside the family's largest part meet all others."""
    parts = members.where("blocks > 1").join(label, F.col("set_id") == F.col("node"), "left") \
        .withColumn("part", F.coalesce("label", "set_id")).drop("node", "label")
    sizes = parts.groupBy("family", "part").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("family").agg(F.max_by("part", F.struct("n", "part")).alias("largest"),
                                          F.count("*").alias("parts")).where("parts > 1")
    parts = parts.join(largest, "family").withColumn("outside", F.col("part") != F.col("largest"))
    other = parts.where("outside").groupBy("family").agg((F.floor(F.sum("n") / BLOCK) + 1).alias("others"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("others"))
    every = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    pair = lambda i, j: i * F.col("blocks") + j
    both = F.array_union(F.transform(every(F.col("others")), lambda i: pair(i, own)),
                         F.when(F.col("outside"), F.transform(every(F.col("blocks")), lambda j: pair(mine, j))).otherwise(F.array()))
    return parts.join(other, "family").withColumn("block", F.explode(both))


def similar_documents(docs: DataFrame, size: int = 5, threshold: float = 0.75) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of ``threshold`` or more, a whole percentage.

    Returns a row for each row of ``docs`` (doc_id, text): doc_id, n_shingles
    and component_id, the smallest doc_id that links lead to, its own included.
    A text with fewer words has one shingle, all its words; a missing text or
    one without words has none and links with nothing. A missing doc_id names
    a component only if all its documents lack one. Rows that repeat a doc_id
    are judged one by one. Other columns are ignored.

    Every link counts. A family of over BLOCK shingles is dealt into blocks, and
    what is left in parts after that is compared across them; this grows with
    the documents outside the largest part times the family's blocks.
    """
    percent = round(100 * threshold)
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    rows = prefixes(docs, size, percent)
    family = group_families(rows, percent)
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.first("group_id").alias("group_id"), F.first("n_shingles").alias("n"),
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_id")).alias("of"))
    classes = _staged(classes.join(family, F.col("group_id") == F.col("node"), "left").select(
        "set_id", "n", "of", F.coalesce("label", "group_id").alias("family")), "set-classes")
    sizes = classes.groupBy("family").agg(F.count("*").alias("sets"), (F.floor(F.sum("n") / BLOCK) + 1).alias("blocks"))

    wanted = classes.join(sizes.where("sets > 1"), "family").select(
        "set_id", "family", "blocks", "n", F.col("of.text_id").alias("text_id"), F.col("of.doc_id").alias("id"))
    members = _staged(wanted, "family-members")
    label = connected(_compared(members.withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks"))), docs, size, percent))
    if not members.where("blocks > 1").isEmpty():
        more = _compared(_across_blocks(members, label), docs, size, percent)
        label = connected(label.select(F.col("node").alias("u"), F.col("label").alias("v")).unionByName(more))

    named = classes.select("set_id", "of.doc_id").join(label, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    names = named.join(named.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label").select("set_id", "component_id")
    full = rows.where("n_shingles > 0").select("doc_id", "n_shingles", "set_id").join(names, "set_id")
    return full.select("doc_id", "n_shingles", "component_id").unionByName(
        rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest one that links of 85 % of their 4-word shingles lead to."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), size=4, threshold=0.85)
