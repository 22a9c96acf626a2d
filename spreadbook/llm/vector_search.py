"""Exact top-k search by inner product: a ball tree for each shard, searched by branch and bound.

Queries are grouped in blocks. A block visits the shards of a lane one after another and carries each query's best
scores along, so a shard starts with the k-th score that the shards before it have reached. A node whose upper bound
is below that score is left out, which never changes a result.

Each block reads all shards once, so blocks are large: one copy of the vectors is shuffled for every 8192 queries.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, BLOCK_ROWS, LEAF_ROWS, LANES = 8192, 8192, 64, 32
LAST = np.iinfo(np.int64).max


def build_tree(ids: np.ndarray, points: np.ndarray) -> dict:
    """A ball tree over the rows of `points`: nodes are (start, end, left child, right child), -1 for no child."""
    order, nodes, centers, radii, least = np.arange(len(ids)), [], [], [], []

    def grow(start: int, end: int) -> int:
        rows = order[start:end]
        inside, node = points[rows], len(nodes)
        center = inside.mean(axis=0)
        far = ((inside - center) ** 2).sum(axis=1)
        nodes.append((start, end, -1, -1))
        centers.append(center)
        radii.append(far.max() ** 0.5)
        least.append(ids[rows].min())
        if end - start > LEAF_ROWS and far.max() > 0:
            one = inside[far.argmax()]
            other = inside[((inside - one) ** 2).sum(axis=1).argmax()]
            order[start:end] = rows[np.argsort(inside @ (other - one), kind="stable")]
            half = (start + end) // 2
            nodes[node] = (start, end, grow(start, half), grow(half, end))
        return node

    grow(0, len(ids))
    return {"ids": ids[order], "points": points[order], "nodes": nodes, "centers": np.array(centers), "radii": np.array(radii), "least": np.array(least)}


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search(tree: dict, ids: np.ndarray, points: np.ndarray, top: tuple[np.ndarray, np.ndarray]) -> None:
    """Updates `top`, the best scores and ids of each query so far, with the vectors of one tree."""
    scores, found = top
    k, norms, waiting = scores.shape[1], np.linalg.norm(points, axis=1), [(0, np.arange(len(ids)))]

    def bounds(node: int, rows: np.ndarray) -> np.ndarray:
        return points[rows] @ tree["centers"][node] + norms[rows] * tree["radii"][node]

    while waiting:
        node, rows = waiting.pop()
        last, last_id = scores[rows, -1], found[rows, -1]
        bound = bounds(node, rows)
        bound += 1e-9 * np.abs(bound) + 1e-6
        rows = rows[(bound >= last) & ((np.floor(bound) > last) | (tree["least"][node] < last_id))]
        if not len(rows):
            continue
        start, end, left, right = tree["nodes"][node]
        if left >= 0:  # the child with the higher bound is searched first
            waiting += sorted(((child, rows) for child in (left, right)), key=lambda x: bounds(x[0], rows).mean())
            continue
        here, own = points[rows] @ tree["points"][start:end].T, tree["ids"][start:end]
        here[ids[rows, None] == own] = -np.inf
        better = here.max(axis=1) >= scores[rows, -1]
        rows, here = rows[better], here[better]
        both = np.hstack([scores[rows], here]), np.hstack([found[rows], np.broadcast_to(own, here.shape)])
        scores[rows], found[rows] = best(*both, k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256) -> DataFrame:
    """The k vectors with the highest inner product for each query: query_id, rank from 1, vec_id and score.

    Both tables have vec_id and embedding; a query never finds its own vec_id. Components become floor(scale * x),
    so scores are whole numbers, exact up to 2^53. Vectors that are null, empty or hold null or non-finite
    components take no part. Vectors are compared with those of the same length. Ties go to the smaller vec_id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(df: DataFrame) -> DataFrame:
        return df.where((F.size("embedding") > 0) & finite).select("vec_id", "embedding", F.size("embedding").alias("dims"))

    vectors, queries = whole(vectors), whole(queries)
    shards = -(-vectors.count() // SHARD_ROWS) or 1
    blocks = -(-queries.count() // BLOCK_ROWS) or 1
    packed = "dims int, part int, is_shard boolean, data binary"

    def pack(is_shard: bool):
        def one_row(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            ids = group["vec_id"].to_numpy()
            flat = group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
            points = np.floor(scale * flat).reshape(len(ids), -1)
            data = build_tree(ids, points) if is_shard else (ids, points)
            values = zip((key[0].as_py(), key[1].as_py(), is_shard, pickle.dumps(data)), (pa.int32(), pa.int32(), pa.bool_(), pa.binary()))
            return pa.table([pa.array([v], t) for v, t in values], ["dims", "part", "is_shard", "data"])

        return one_row

    def parts(df: DataFrame, n: int, is_shard: bool) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
        return df.withColumn("part", part).groupBy("dims", "part").applyInArrow(pack(is_shard), packed)

    lanes = min(LANES, shards)
    trees = parts(vectors, shards, True).select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), (F.col("part") % lanes).alias("lane"))
    asked = parts(queries, blocks, False).select("*", F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))

    def visit(batches):
        block = top = None

        def rows():
            hits = np.isfinite(top[0])
            columns = np.broadcast_to(block[0][:, None], hits.shape)[hits], top[1][hits], top[0][hits].astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if not row["is_shard"]:
                if block:
                    yield rows()
                ids, points = pickle.loads(row["data"])
                block = ids, points
                top = np.full((len(ids), k), -np.inf), np.full((len(ids), k), LAST)
                at = row["dims"], row["block"], row["lane"]
            elif block and at == (row["dims"], row["block"], row["lane"]):
                search(pickle.loads(row["data"]), *block, top)
        if block:
            yield rows()

    lane = ["dims", "block", "lane"]
    found = (
        asked.unionByName(trees).repartition(blocks * lanes, *lane).sortWithinPartitions(*lane, "is_shard", "part")
        .mapInArrow(visit, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
