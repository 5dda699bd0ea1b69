"""A hash tree over a table of documents, with a proof for each of them.

The leaves of a source, by rising doc_id, form a tree in which every 16
neighbours have one parent, and the sources' roots form one more tree. A block
of 4,096 neighbouring nodes keeps each of its levels as one string of hex
digests: the parents are digests of its 1,024-character pieces, and the
siblings of a node are the text to the left and right of it in its piece. The
blocks' roots are the nodes of the next pass, so a source of any size takes a
few passes, and no task ever holds more than some blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.functions.ordering import sequence_number
from courtline.session import scratch_path

#: A node has 2**BITS children, and a block three levels below its root.
BITS, LEVELS, DIGEST = 4, 3, 64
FAN, BLOCK = 1 << BITS, 1 << BITS * LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of some fields: ``-`` for a missing one, else its length in
    bytes, a colon and its value."""
    written = [F.when(f.isNull(), "-").otherwise(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                                         f.cast("string"))) for f in fields]
    return F.sha2(F.concat(*written), 256)


def _staged(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _parents(level: Column) -> Column:
    """The level above one that is given as the bytes of its hex digests."""
    run = FAN * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(level.substr(i * run + 1, F.lit(run)), 256)), "").cast("binary")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (tree, n, at, digest, item): the n nodes of a tree
    are numbered from 0. A level that the tree doesn't have is missing; ``top``
    is the block's last digest."""
    rows = nodes.groupBy("tree", "n", F.shiftright("at", BITS * LEVELS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("items"))
    rows = rows.withColumn("level0", F.array_join("items.digest", "").cast("binary"))
    for k in range(LEVELS):
        rows = rows.withColumn(f"level{k + 1}", F.when(F.col("n") > FAN**k, _parents(F.col(f"level{k}"))))
    top = F.coalesce(*(f"level{k}" for k in range(LEVELS, -1, -1))).cast("string")
    return _staged(rows.withColumn("top", top), "hash-levels")


def _passes(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of the nodes, of those blocks' roots, and so on, until each tree
    has a single block."""
    out = [_blocks(nodes)]
    while not out[-1].where(F.col("n") > BLOCK).isEmpty():
        out.append(_blocks(out[-1].select(
            "tree", F.ceil(F.col("n") / BLOCK).alias("n"), F.col("block").alias("at"), F.col("top").alias("digest"),
            F.lit(None).cast("int").alias("item"))))
    return out


def _with_steps(blocks: DataFrame, above: DataFrame | None) -> DataFrame:
    """The blocks, with ``steps`` for each item: what stands to the left and
    right of its line on each level, up to the root. ``above`` has the steps of
    the blocks' own nodes (tree, at, steps)."""
    if above is None:
        blocks = blocks.withColumn("above", F.array().cast(_STEPS))
    else:
        blocks = blocks.join(above.select("tree", F.col("at").alias("block"), F.col("steps").alias("above")), ["tree", "block"])

    def steps(item: Column) -> Column:
        own = []
        for k in range(LEVELS):
            place = F.shiftright(item["at"].bitwiseAND(F.lit(BLOCK - 1)), BITS * k)
            left, level = place % FAN, F.col(f"level{k}")
            part = lambda start, size: level.substr((start * DIGEST + 1).cast("int"), (size * DIGEST).cast("int")).cast("string")
            own.append(F.when(F.col("n") > FAN**k, F.struct(
                part(place - left, left).alias("left"), part(place + 1, FAN - 1 - left).alias("right"))))
        return F.concat(F.filter(F.array(*own), lambda s: s.isNotNull()), F.col("above"))

    return blocks.withColumn("steps", F.transform("items", steps))


def _steps(passes: list[DataFrame], above: DataFrame | None) -> DataFrame | None:
    """The steps of the blocks of the first pass, given those of the trees."""
    for blocks in reversed(passes[1:]):
        above = _with_steps(blocks, above).select("tree", F.inline(F.arrays_zip(
            F.col("items.at").alias("at"), F.col("steps").alias("steps"))))
    return above


def manifest(docs: DataFrame, received: str | None = None) -> DataFrame:
    """The hash tree of ``docs`` (doc_id, source, lang, n_chars, text), and
    whether texts received from elsewhere still belong to it.

    Returns a row for each row of ``docs``: doc_id, leaf, subroot (of its
    source), root, proof_sha256 (digest of all siblings from the leaf to the
    root), folded_root (computed from the received leaf and those siblings) and
    verified (whether that is the root). ``received`` names the column with the
    received text; without it, the text itself is checked.

    Missing values have a digest of their own, missing sources come first, and
    rows without a doc_id come first in their source. Rows that share a doc_id
    are ordered by their leaves. Other columns are ignored, and an empty table
    gives no rows.
    """
    own = [F.col(c) for c in FIELDS]
    leaves = docs.select("source", "doc_id", leaf_digest(*own).alias("leaf"),
                         leaf_digest(*own[:-1], F.col(received or "text")).alias("received"))
    order = [F.asc_nulls_first("source"), F.asc_nulls_first("doc_id"), F.asc("leaf"), F.asc("received")]
    leaves = sequence_number(leaves, order, "number")
    sources = sequence_number(leaves.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("n")),
                              [F.asc_nulls_first("source")], "tree")
    trees = sources.withColumnRenamed("source", "name")
    passes = _passes(leaves.join(trees, F.col("source").eqNullSafe(F.col("name"))).select(
        "tree", "n", (F.col("number") - F.col("first")).alias("at"), F.col("leaf").alias("digest"),
        F.struct("doc_id", "received").alias("item")))

    subroots = passes[-1].select(F.lit(0).alias("tree"), F.lit(sources.count()).alias("n"), (F.col("tree") - 1).alias("at"),
                                 F.col("top").alias("digest"), F.lit(None).cast("int").alias("item"))
    upper = _passes(subroots)
    root = upper[-1].select("top").first()
    root = F.lit(root and root.top).cast("string")
    of_source = _with_steps(upper[0], _steps(upper, None)).select(F.inline(F.arrays_zip(
        F.col("items.at").alias("at"), F.col("items.digest").alias("subroot"), F.col("steps").alias("steps"))))
    of_source = _staged(of_source.select((F.col("at") + 1).alias("tree"), F.lit(0).cast("long").alias("at"), "subroot", "steps"),
                        "source-steps")

    above = of_source.drop("subroot") if len(passes) == 1 else _steps(passes, of_source.drop("subroot"))
    siblings = lambda steps: F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")
    fold = lambda leaf, steps: F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
    proved = _with_steps(passes[0], above).select("tree", F.inline(F.zip_with("items", "steps", lambda x, steps: F.struct(
        x["item"]["doc_id"].alias("doc_id"), x["digest"].alias("leaf"), F.sha2(siblings(steps), 256).alias("proof_sha256"),
        fold(x["item"]["received"], steps).alias("folded_root")))))
    return proved.join(of_source.select("tree", "subroot"), "tree").select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
