"""Near-duplicate documents by a chosen-path set similarity join.

A document's set holds its distinct word shingles. Equal sets make up one
class, so copies cost nothing from there on. Several independent trees branch
the classes by minwise tokens: at each level the documents of a node go on to
the child named by their next token, which two documents share with a chance
equal to their similarity. Nodes stop branching once they are small enough to
compare exhaustively, by sketches that estimate similarity. What the sketches
hold together is a family, and so is a node that never gets small; full sets
decide about every link. A large family is compared in blocks first, which
joins what is alike in bulk, and then by the rarest shingles of its sets, which
finds every link that is left between the groups so far.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm import parts as P
from courtline.llm import textarrays as T
from courtline.llm.components import connected
from courtline.session import checkpointed, scratch_path

TREES, DEPTH = 16, 8
TOKENS = TREES * DEPTH
#: A node or family of so many classes is compared within one task.
NODE = 2048
#: Each band of set sizes reaches so many times as far as the one below.
BAND = 1.05
_MIXERS = np.random.default_rng(77).integers(0, 2**32, (TOKENS, 2), dtype=np.uint32) | np.uint32(1)
_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                     ("digest", pa.int64()), ("tokens", pa.list_(pa.int32()))])


def shingle_sets(t: T.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row and the row numbers, sorted by row."""
    w = T.words(t)
    sums, starts = T.prefix_sums(T.word_hashes(t, w, lower=True)), T.window_starts(w.bounds, size)
    short = np.flatnonzero((np.diff(w.bounds) > 0) & (np.diff(w.bounds) < size))
    found = np.concatenate([T.span_hash(sums, starts, starts + size),
                            T.span_hash(sums, w.bounds[short], w.bounds[short + 1])])
    row = np.concatenate([w.row[starts], short])
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    first = P.starts_group(row, found)
    return found[first], row[first]


def _digest() -> Column:
    """What finds the text of a row without an id again."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("digest")


def _sketch(docs: pa.Table, size: int) -> pa.Table:
    n = len(docs)
    count, set_id, tokens = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros((n, TOKENS), np.uint32)
    for t in T.texts(docs["text"]):
        shingles, row = shingle_sets(t, size)
        at = np.flatnonzero(P.starts_group(row))
        if len(at):
            own, short = t.first + row[at], (shingles >> np.uint64(32)).astype(np.uint32)
            count[own] = np.diff(np.append(at, len(row)))
            set_id[own] = np.add.reduceat(T.mix(shingles), at)
            for k, (a, b) in enumerate(_MIXERS):
                tokens[own, k] = np.minimum.reduceat((short ^ a) * b, at)
    return pa.Table.from_arrays([
        docs["doc_id"].combine_chunks().cast(pa.int64()), pa.array(count), pa.array(set_id.view(np.int64)),
        docs["digest"].combine_chunks(),
        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * TOKENS), pa.array(tokens.view(np.int32).ravel())),
    ], schema=_SKETCH)


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            yield from _sketch(pa.Table.from_batches([batch]), size).to_batches()

    return _staged(docs.select("doc_id", _digest(), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id long, digest long, tokens array<int>"), "sketches")


def blocks(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Members (key, set_id) with a block each: one for a key of up to NODE
    members. More are spread over blocks by hash, and a random quarter of a
    block's worth is in every block, so that large groups hang together across
    blocks. What they miss is left to ``_links_by_rare_shingles``."""
    n = F.ceil(F.col("n") / NODE).cast("int")
    spread = F.pmod(F.xxhash64("set_id"), n).cast("int")
    common = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("n")) < NODE // 4
    return members.join(sizes, "key").withColumn("block", F.explode(
        F.when((n > 1) & common, F.sequence(F.lit(0), n - 1)).otherwise(F.array(spread)))).drop("n")


def _leaves(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, set_id) of the nodes that became small enough to compare, and
    links (u, v) that hold together each node that is large to the last."""
    open_nodes = classes.select("set_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    leaves = []
    for depth in range(1, DEPTH + 1):
        keyed = open_nodes.select("set_id", "tree", F.xxhash64(
            "tree", F.slice("tokens", F.col("tree") * DEPTH + 1, depth)).alias("key"))
        sizes = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("set_id").alias("first")).where("n > 1")
        placed = checkpointed(keyed.join(sizes, "key"))
        leaves.append(placed.where(F.col("n") <= NODE).select("key", "set_id"))
        large = placed.where(F.col("n") > NODE)
        if large.isEmpty():
            break
        open_nodes = large.select("set_id", "tree").join(classes.select("set_id", "tokens"), "set_id")
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionByName(more)
    return out, large.select(F.col("set_id").alias("u"), F.col("first").alias("v"))


def _groups(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label items by the first one that links lead to. ``alike(i, rest)``
    tells which of ``rest`` link to ``i``; reached items are not asked again."""
    label, rest = np.arange(n), np.arange(n)
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        queue = [first]
        while queue and len(rest):
            hit = alike(queue.pop(), rest)
            label[rest[hit]] = first
            queue.extend(rest[hit])
            rest = rest[~hit]
    return label


def _links(ids: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hung = label != np.arange(len(ids))
    return ids[hung], ids[label[hung]]


def _edges(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    return pa.table({"u": P.joined([u for u, _ in found], np.int64), "v": P.joined([v for _, v in found], np.int64)})


def _by_group(rows: pa.Table, *names: str) -> tuple[pa.Table, np.ndarray]:
    """The rows sorted by some columns, and where each group starts."""
    rows = rows.sort_by([(name, "ascending") for name in (*names, "set_id")])
    return rows, np.append(np.flatnonzero(P.starts_group(*(rows[x].to_numpy() for x in names))), len(rows))


def _families(classes: DataFrame, threshold: float) -> DataFrame:
    """(node, label): classes that sketches link, at a lower threshold that
    holds four deviations of the estimate, or that share a large node."""
    least = threshold - 4 * (threshold * (1 - threshold) / TOKENS) ** 0.5

    def compare(rows: pa.Table) -> pa.Table:
        rows, at = _by_group(rows, "key")
        ids, found = rows["set_id"].to_numpy(), []
        tokens = rows["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS).astype(np.uint8)
        pair = at[:-1][np.diff(at) == 2]
        pair = pair[(tokens[pair] == tokens[pair + 1]).mean(1) >= least]
        found.append((ids[pair + 1], ids[pair]))
        for a, b in zip(at, at[1:]):
            if b - a > 2:
                own = tokens[a:b]
                found.append(_links(ids[a:b], _groups(b - a, lambda i, rest: (own[rest] == own[i]).mean(1) >= least)))
        return _edges(found)

    leaves, crowds = _leaves(classes)
    leaves = leaves.join(classes.select("set_id", "tokens"), "set_id")
    buckets = F.lit(max(12, int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))) * 4)
    edges = leaves.withColumn("bucket", F.pmod(F.xxhash64("key"), buckets)).groupBy("bucket") \
        .applyInArrow(compare, "u long, v long")
    return connected(edges.unionByName(crowds))


def _exact(rows: pa.Table, size: int, threshold: float) -> pa.Table:
    """Links between the full sets of each family in ``rows``."""
    found = []
    rows, at = _by_group(rows, "key", "block")
    for a, b in zip(at, at[1:]):
        own, sets, ids = rows.slice(a, b - a), [], rows["set_id"].to_numpy()[a:b]
        for t in T.texts(own["text"]):
            shingles, row = shingle_sets(t, size)
            sets += np.split(shingles, np.searchsorted(row, np.arange(1, len(t))))
        # a doc_id may have rows with other texts: only those of the class count
        true = np.array([len(s) > 0 and int(T.mix(s).sum(dtype=np.uint64).view(np.int64)) == i for s, i in zip(sets, ids)])
        pick = np.flatnonzero(true)
        pick = pick[P.starts_group(ids[pick])]
        if len(pick) < 2:
            continue
        ids, sets = ids[pick], [sets[i] for i in pick]
        sizes = np.array([len(s) for s in sets])
        _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        numbers = np.split(numbers, np.cumsum(sizes)[:-1])
        flag = np.zeros(max(int(x.max()) for x in numbers) + 1, np.int32)

        def alike(i: int, rest: np.ndarray) -> np.ndarray:
            flag[numbers[i]] = 1
            both = np.add.reduceat(flag[np.concatenate([numbers[k] for k in rest])],
                                   np.append(0, np.cumsum(sizes[rest])[:-1]))
            flag[numbers[i]] = 0
            return 100 * both >= round(100 * threshold) * (sizes[i] + sizes[rest] - both)

        found.append(_links(ids, _groups(len(ids), alike)))
    return _edges(found)


def _full_sets(rows: DataFrame, size: int) -> DataFrame:
    """(set_id, part, n, shingles) of rows (set_id, part, text) whose text has
    the set that set_id names."""

    def run(batches):
        for batch in batches:
            for t in T.texts(batch["text"]):
                shingles, row = shingle_sets(t, size)
                at = np.append(np.flatnonzero(P.starts_group(row)), len(row)) if len(row) else np.zeros(1, np.int64)
                own = t.first + row[at[:-1]]
                lists = pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(shingles.view(np.int64)))
                ids = np.add.reduceat(T.mix(shingles), at[:-1]).view(np.int64) if len(own) else np.zeros(0, np.int64)
                true = pa.array(ids == batch["set_id"].to_numpy(zero_copy_only=False)[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), batch["part"].take(pa.array(own)), pa.array(np.diff(at)), lists],
                    ["set_id", "part", "n", "shingles"]).filter(true)

    return rows.mapInArrow(run, "set_id long, part long, n long, shingles array<long>").dropDuplicates(["set_id"])


def _links_by_rare_shingles(rows: DataFrame, size: int, threshold: float) -> DataFrame:
    """All links (u, v) between sets of different parts.

    Two sets that share at least k shingles share one among the first n - k + 1
    of each, in any common order. Here those come first that the fewest parts
    hold; one that a single part holds can't link anything. k depends on both
    sizes, so sets meet by bands of size as well.
    """
    percent = round(100 * threshold)
    sets = _staged(_full_sets(rows, size), "full-sets")
    single = sets.select("set_id", "part", F.explode("shingles").alias("shingle"))
    shared = _staged(single.select("shingle", "part").distinct().groupBy("shingle").agg(F.count("*").alias("parts"))
                     .where("parts > 1"), "shared-shingles")
    ordered = single.join(shared, "shingle").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct("parts", "shingle"))).alias("common")).join(sets.drop("shingles"), "set_id")
    band = lambda n: F.floor(F.log(n) / float(np.log(BAND)))
    least = lambda n, other: F.ceil(percent * (n + other) / (100 + percent) - 1e-6)
    near = ordered.select("set_id", "part", "n", (F.col("n") - F.size("common")).alias("before"), F.posexplode("common")) \
        .select("set_id", "part", "n", (F.col("before") + F.col("pos")).alias("at"), "col.shingle") \
        .where(F.col("at") <= F.col("n") - F.ceil(percent * F.col("n") / 100 - 1e-6)) \
        .withColumn("band", band(F.col("n"))).withColumn("other", F.explode(F.sequence(
            band(F.greatest(percent * F.col("n") / 100 - 1e-6, F.lit(1.0))), band(100 * F.col("n") / percent + 1e-6)))) \
        .where(F.col("at") <= F.col("n") - least(F.col("n"), F.pow(F.lit(BAND), F.col("other")) * (1 - 1e-9)))
    near = _staged(near, "rare-shingles")
    a, b = near.alias("a"), near.alias("b")
    overlap = least(F.col("a.n"), F.col("b.n"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.band") == F.col("b.other"))
                   & (F.col("a.other") == F.col("b.band")) & (F.col("a.set_id") < F.col("b.set_id"))
                   & (F.col("a.part") != F.col("b.part")) & (F.col("a.at") <= F.col("a.n") - overlap)
                   & (F.col("b.at") <= F.col("b.n") - overlap)) \
        .select(F.col("a.set_id").alias("u"), F.col("b.set_id").alias("v")).distinct()
    full = lambda end: sets.select(F.col("set_id").alias(end), F.col("shingles").alias(f"of_{end}"))
    both = F.size(F.array_intersect("of_u", "of_v"))
    return pairs.join(full("u"), "u").join(full("v"), "v").where(
        100 * both >= percent * (F.size("of_u") + F.size("of_v") - both)).select("u", "v")


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.75) -> DataFrame:
    """Link documents whose sets of ``size``-word shingles (A-Z lower-cased)
    have a Jaccard similarity of ``threshold`` or more, a whole percentage.

    Returns a row for each row of ``docs``: doc_id, n_shingles, component_id
    (smallest doc_id that links lead to, its own included) and kept (whether
    that is its own). A text with fewer words has one shingle, all its words;
    a missing text or one without words has none and links with nothing. Rows
    that repeat a doc_id share its component only if links join them. A
    missing doc_id is never a component's name if there is another.

    Two documents at the threshold meet in one of the trees with a chance of
    1 - 0.25**16, and of 1 - (1 - 0.75**d)**16 where thousands of others share
    their first d - 1 tokens. All links within a family are found.
    """
    rows = sketches(docs, size)
    classes = _staged(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("digest").alias("digest"), F.first("tokens").alias("tokens")), "classes")
    unnamed = docs.where("doc_id is null").select(_digest(), "text")
    family = _families(classes, threshold)
    member = checkpointed(family.select(F.col("label").alias("key"), F.col("node").alias("set_id")).unionByName(
        family.select(F.col("label").alias("key"), F.col("label").alias("set_id")).distinct()))
    sizes = checkpointed(member.groupBy("key").agg(F.count("*").alias("n")))

    def with_text(members: DataFrame) -> DataFrame:
        known = members.join(classes.select("set_id", "doc_id", "digest"), "set_id")
        named = known.drop("digest").join(docs.select("doc_id", "text"), "doc_id").drop("doc_id")
        return named.unionByName(known.where("doc_id is null").drop("doc_id").join(
            unnamed.dropDuplicates(["digest"]), "digest").drop("digest"))

    full = with_text(blocks(member, sizes)).select("key", "block", "set_id", "text")
    groups = F.lit(4 * max(12, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    edges = full.withColumn("bucket", F.pmod(F.xxhash64("key", "block"), groups)).groupBy("bucket") \
        .applyInArrow(lambda t: _exact(t, size, threshold), "u long, v long")
    label = connected(edges)
    large = sizes.where(F.col("n") > NODE).select("key")
    if not large.isEmpty():
        parts = checkpointed(member.join(large, "key").join(label, F.col("set_id") == F.col("node"), "left").select(
            "key", "set_id", F.coalesce("label", "set_id").alias("part")))
        several = parts.groupBy("key").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a <> b").select("key")
        if not several.isEmpty():
            more = _links_by_rare_shingles(with_text(parts.join(several, "key")).select("set_id", "part", "text"), size, threshold)
            label = connected(label.select(F.col("node").alias("u"), F.col("label").alias("v")).unionByName(more))
    named = classes.select("set_id", "doc_id").join(label, F.col("set_id") == F.col("node"), "left") \
        .select("set_id", "doc_id", F.coalesce("label", "set_id").alias("label"))
    component = named.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    names = named.join(component, "label").select("set_id", "component_id")
    linked = rows.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")) \
        .join(names, "set_id", "left")
    component_id = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return linked.select("doc_id", "n_shingles", component_id.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component_id).alias("kept"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
