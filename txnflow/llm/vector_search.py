"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound."""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.texts import store

LEAF = 256


class BallTree:
    """Vectors split in halves by their widest component; each node knows a ball around its vectors."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.nodes: list[tuple[np.ndarray, float, int, int, int]] = []  # centre, radius, from, to, right child (0: leaf)
        order = np.arange(len(ids))
        self._split(points, order, 0, len(ids))
        self.ids, self.points = ids[order], points[order]

    def _split(self, points: np.ndarray, order: np.ndarray, start: int, end: int) -> int:
        own = points[order[start:end]]
        centre = own.mean(axis=0)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max()))
        at = len(self.nodes)
        self.nodes.append((centre, radius, start, end, 0))
        if end - start > LEAF and radius > 0:
            middle = (start + end) // 2
            widest = np.argmax(own.max(axis=0) - own.min(axis=0))
            order[start:end] = order[start:end][np.argpartition(own[:, widest], middle - start)]
            self._split(points, order, start, middle)
            self.nodes[at] = (centre, radius, start, end, self._split(points, order, middle, end))
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) in this tree for each query, itself excepted; -1 where there are fewer.

        Nodes come in the order of their best upper bound. A query skips a node
        whose bound is below its k-th best score so far, or below `known`, the
        k-th best score it has found in another shard.
        """
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), -1, "int64")
        length = np.sqrt((queries ** 2).sum(axis=1))
        heap = [(0.0, 0, np.arange(len(queries)))]
        while heap:
            _, node, rows = heapq.heappop(heap)
            centre, radius, start, end, right = self.nodes[node]
            bound = queries[rows] @ centre + length[rows] * radius
            bound += 1e-9 * (np.abs(bound) + 1)
            need = np.maximum(scores[rows, -1], known[rows])
            rows = rows[bound >= need]
            if not len(rows):
                continue
            if right:
                for child in (node + 1, right):
                    c, r, *_ = self.nodes[child]
                    heapq.heappush(heap, (-float((queries[rows] @ c + length[rows] * r).max()), child, rows))
                continue
            found = queries[rows] @ self.points[start:end].T
            own = self.ids[start:end]
            found[query_ids[rows][:, None] == own] = -np.inf
            better = (found >= np.maximum(scores[rows, -1], known[rows])[:, None]).any(axis=1)
            rows, found = rows[better], found[better]
            all_scores = np.concatenate([scores[rows], found], axis=1)
            all_ids = np.concatenate([ids[rows], np.broadcast_to(own, found.shape)], axis=1)
            best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(all_scores, best, 1)
            ids[rows] = np.where(np.isfinite(scores[rows]), np.take_along_axis(all_ids, best, 1), -1)
        return scores, ids


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components are 0."""
    out = np.zeros((len(column), width))
    for row, vector in enumerate(column):
        values = vector.values.to_numpy()
        out[row, :len(values)] = values
    return out


def top_inner_products(vectors: DataFrame, query_every: int = 50, k: int = 5, shard_rows: int = 16_384, query_rows: int = 16_384) -> DataFrame:
    """query_id, rank, vec_id, score: the `k` largest inner products of each query with all other rows.

    `vectors` has vec_id and embedding; queries are the rows whose vec_id is
    divisible by `query_every`. Each component x counts as floor(256 * x), so
    scores are whole numbers and ties are exact; they go to the smaller
    vec_id. Rows that are null, or hold a null, infinite or NaN component,
    take no part, nor do rows without a vec_id. Shorter vectors are filled up
    with zeros. Rows that repeat a vec_id with the same vector count once.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = store(vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(~bad)
                  .select(F.col("vec_id").cast("long"), whole.alias("v")).distinct(), "whole-vectors")
    total = clean.agg(F.count(F.lit(1)), F.max(F.size("v"))).first()
    rows, width = total[0], total[1] or 0
    shards, parts = rows // shard_rows + 1, rows // query_every // query_rows + 1

    def build(table: pa.Table) -> pa.Table:
        tree = BallTree(table["vec_id"].to_numpy(), _matrix(table["v"], width))
        return pa.table({"shard": table["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def search(trees: pa.Table, queries: pa.Table) -> pa.Table:
        out = [np.empty(0, "int64")] * 2 + [np.empty(0)]
        if len(trees) and len(queries):
            tree, ids = pickle.loads(trees["tree"][0].as_py()), queries["vec_id"].to_numpy()
            scores, found = tree.search(ids, _matrix(queries["v"], width), queries["known"].to_numpy(), k)
            hit = found >= 0
            out = [np.repeat(ids, k)[hit.ravel()], found[hit], scores[hit]]
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()), "score": pa.array(out[2].astype("int64"))})

    trees = store(clean.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).groupBy("shard")
                  .applyInArrow(build, "shard long, tree binary"), "ball-trees")
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    queries = clean.where(F.col("vec_id") % query_every == 0).withColumn("part", F.pmod(F.hash("vec_id"), F.lit(parts)))
    found = "query_id long, vec_id long, score long"

    def run(asked: DataFrame) -> DataFrame:
        return trees.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInArrow(search, found)

    # One shard first: its k-th best score is a bound that all other shards share.
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    first = store(run(queries.withColumn("shard", home).withColumn("known", F.lit(float("-inf")))), "first-shard")
    known = first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    others = queries.join(known, queries["vec_id"] == known["query_id"], "left") \
        .withColumn("known", F.coalesce(F.col("kth").cast("double"), F.lit(float("-inf")))) \
        .withColumn("home", home).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))) \
        .where("shard <> home").select("vec_id", "v", "known", "shard", "part")
    ranked = first.unionByName(run(others)).withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
