"""Exact search for the largest inner products, score at a time.

Each block of vectors is an index of postings (vector, dimension, impact) in
segments by descending quantised impact: a segment holds the impacts between
two powers of two. Queries add up their scores segment by segment. What is
still to come for a vector is at most the length of the query times the
length of the vector's remaining impacts, so after each segment the bounds
prove which vectors can't be among the best. The search stops once few are
left; those are scored again, exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries in a block.
VECTORS, QUERIES = 8192, 512
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    """Impacts, filled up with zeros where a vector is shorter."""
    sizes = np.array([len(x) for x in rows["embedding"]], np.int64)
    flat = np.concatenate([np.asarray(x.values, np.float64) for x in rows["embedding"]]) if sizes.sum() else np.zeros(0)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return np.floor(256 * out)


def _search(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, vector) numbers of all that may be among the k best of a query.
    ``own`` marks pairs that don't count."""
    level = np.frexp(np.abs(vectors))[1]
    score = np.where(own, -np.inf, 0.0)
    length = np.sqrt((queries**2).sum(1))[:, None]
    rest = (vectors**2).sum(1)
    for segment in np.unique(level[vectors != 0])[::-1]:
        impacts = np.where(level == segment, vectors, 0)
        score += queries @ impacts.T
        rest = rest - (impacts**2).sum(1)
        open_part = length * np.sqrt(np.maximum(rest, 0)) * (1 + 1e-9) + 1e-6
        low = score - open_part
        if vectors.shape[0] <= k:
            continue
        floor = np.partition(low, -k, axis=1)[:, -k][:, None]
        maybe = score + open_part >= floor
        if maybe.sum() <= 4 * k * len(queries):
            break
    else:
        slack = 1e-9 * length * np.sqrt((vectors**2).sum(1)) + 1e-6
        floor = np.partition(score - slack, -k, axis=1)[:, -k][:, None] if vectors.shape[0] > k else -np.inf
        maybe = score + slack >= floor
    return np.nonzero(maybe & ~own)


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` largest inner products of each query with all other vectors.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among
    them. Components count as floor(256 * x). Rows without an id, or whose
    vector is missing or has a missing or non-finite component, take no part.
    Shorter vectors count as if filled up with zeros. Rows with one vec_id are
    one vector's versions: none finds another, and of equal scores for one
    vec_id one is kept. Scores must fit into 64 bits.

    Returns query_id, rank (from 1; ties to the smaller vec_id), vec_id, score.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()) \
        .where(finite).select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asked, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("embedding"))).first()
    blocks, turns = max(1, -(-n // VECTORS)), max(1, -(-asked // QUERIES))
    every = lambda name, count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    block = lambda count: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(count)).cast("int")
    held = rows.select("vec_id", "embedding", block(blocks).alias("block"), every("turn", turns))
    asking = rows.where("asks").select("vec_id", "embedding", block(turns).alias("turn"), every("block", blocks))

    def compare(held: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(held) or not len(asking):
            return _FOUND.empty_table()
        ids, names = held["vec_id"].to_numpy(), asking["vec_id"].to_numpy()
        v, q = _matrix(held, width), _matrix(asking, width)
        a, b = _search(v, q, names[:, None] == ids[None, :], k)
        score = np.concatenate([np.einsum("ij,ij->i", q[a[i:i + 65536]].astype(np.int64), v[b[i:i + 65536]].astype(np.int64))
                                for i in range(0, len(a), 65536)]) if len(a) else np.zeros(0, np.int64)
        order = np.lexsort((ids[b], -score, a))
        first = np.searchsorted(a[order], a[order])
        order = order[np.arange(len(order)) - first < k] if len(np.unique(ids)) == len(ids) else order
        return pa.Table.from_arrays([pa.array(names[a[order]]), pa.array(ids[b[order]]), pa.array(score[order])], schema=_FOUND)

    found = held.groupBy("block", "turn").cogroup(asking.groupBy("block", "turn")).applyInArrow(
        compare, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
