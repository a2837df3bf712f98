"""Exact search for the vectors with the largest inner product, in KD-trees.

The candidates are dealt into shards, and each shard is stored as a KD-tree:
median splits along the widest dimension, and for every node the tight bounding
box of its vectors.  A box bounds the score of a query with anything inside it.
A query visits the boxes of a tree from the best bound down and stops when no
bound reaches its k-th best score so far.  Every block of queries first searches
one shard; the k-th scores found there go with it to all other shards, so
that most of their boxes are never opened.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpost.llm.batches import read_table, stored
from pinpost.llm.vectors import usable
from pinpost.session import ship_package

SHARD_SIZE = 8_192
QUERIES_AT_ONCE = 1_024
LEAF_SIZE = 128
# A vector's product with itself stays below this.  So all scores fit into 64 bits, and components into 32.
MOST_SCORE = 1 << 62


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A KD-tree over the rows of ``points``: their order, and for every node of a
    complete binary tree its bounds (start, end) in that order and its box (lowest
    and highest corner).  The children of node i are 2i + 1 and 2i + 2."""
    order, levels = np.arange(len(points)), max(0, int(np.ceil(np.log2(max(1, len(points) / LEAF_SIZE)))))
    bounds, boxes = [], []
    spans = [(0, len(points))]
    for level in range(levels + 1):
        below = []
        for start, end in spans:
            own = points[order[start:end]]
            low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(points.shape[1]),) * 2
            bounds.append((start, end))
            boxes.append((low, high))
            mid = (start + end) // 2
            if level < levels and len(own) > 1:
                widest = own[:, int((high - low).argmax())]
                order[start:end] = order[start:end][np.argpartition(widest, mid - start)]
            below += [(start, mid), (mid, end)]
        spans = below
    return order, np.array(bounds, np.int32), np.array(boxes, np.int32)


def search_tree(queries: np.ndarray, own_ids: np.ndarray, least: np.ndarray, points: np.ndarray, ids: np.ndarray,
                bounds: np.ndarray, boxes: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """For each query the (query id, id, score) of its k best points, ties to the
    smaller id, without the point of its own id and without scores under ``least``.
    Scores are exact if ``queries`` and ``points`` are integers, or small enough for floats."""
    # A component's largest product lies at the box's high end if the query's is positive.
    reach = np.maximum(queries, 0) @ boxes[:, 1].T + np.minimum(queries, 0) @ boxes[:, 0].T
    if queries.dtype.kind == "i":  # the bounds are floats all the same, so they are widened by more than their rounding
        reach += np.abs(queries) @ np.abs(boxes).max(1).T * 2.0**-36
    for query, own, kth, best_of in zip(queries, own_ids.tolist(), least.tolist(), reach):
        found: list[tuple[float | int, int]] = []  # the k best, the worst of them first
        heap = [(-best_of[0], 0)]
        while heap and -heap[0][0] >= kth:
            node = heapq.heappop(heap)[1]
            start, end = bounds[node]
            if 2 * node + 2 < len(bounds):
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child][0] < bounds[child][1] and best_of[child] >= kth:
                        heapq.heappush(heap, (-best_of[child], child))
                continue
            scores = points[start:end] @ query
            for i in np.flatnonzero(scores >= kth).tolist():
                item = (scores[i].item(), -int(ids[start + i]))
                if -item[1] == own:
                    continue
                if len(found) < k:
                    heapq.heappush(found, item)
                elif item > found[0]:
                    heapq.heapreplace(found, item)
            if len(found) == k:
                kth = max(kth, found[0][0])
        for score, minus_id in found:
            yield own, -minus_id, int(score)


def _as_matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["point"]), np.int32).reshape(len(rows), -1)


def _build_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["id", "point"]).drop_duplicates("id")
    points = _as_matrix(rows)
    order, bounds, boxes = build_tree(points)
    return pd.DataFrame({"shard": [key[0]], "width": [points.shape[1]], "ids": [rows["id"].to_numpy()[order].tobytes()],
                         "points": [points[order].tobytes()], "bounds": [bounds.tobytes()], "boxes": [boxes.tobytes()]})


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both have ``vec_id`` (long) and ``embedding``; a component x counts as
    floor(scale * x).  A query never finds the row of its own id.  Vectors that are
    null or empty or hold null, NaN or infinite components take no part, nor do rows
    without an id, and only vectors of the same length are compared.  Of several
    rows with one id, one counts.  A vector whose
    product with itself needs more than 62 bits raises an error.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores rank by ``vec_id``."""
    spark = candidates.sparkSession
    ship_package(spark)

    def point(vector: list[float]) -> bytes:
        found = np.floor(scale * np.asarray(vector, np.float64))
        if not found @ found < MOST_SCORE:
            raise ValueError(f"scores of a vector with components up to {np.abs(vector).max():g} don't fit into 64 bits")
        return found.astype(np.int32).tobytes()

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [point(v) for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(points, pa.binary())], names=["id", "point"])

    def points_of(df: DataFrame) -> DataFrame:
        return (df.select("vec_id", "embedding").where(f"vec_id is not null and {usable('embedding')}")
                .mapInArrow(whole, "id long, point binary"))

    points = stored(points_of(candidates), "search-points")
    asked = stored(points_of(queries).groupBy("id").agg(F.min("point").alias("point")), "search-queries")
    shards = max(1, -(-points.count() // SHARD_SIZE))
    blocks = max(1, -(-asked.count() // QUERIES_AT_ONCE))
    width = F.octet_length("point")
    trees = stored(points.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
                   .groupBy("shard", width.alias("bytes")).applyInPandas(
        _build_shard, "shard int, width int, ids binary, points binary, bounds binary, boxes binary"), "search-trees")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("width", (width / 4).cast("int"))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        for tree in right.itertuples() if len(left) else []:
            get = lambda name, kind: np.frombuffer(getattr(tree, name), kind)
            ids = get("ids", np.int64)
            asked, points = _as_matrix(left), get("points", np.int32).reshape(len(ids), -1)
            largest = [max(abs(int(m.min())), abs(int(m.max()))) for m in (asked, points)]
            # Floats are faster, and exact up to 53 bits.
            kind = np.float64 if tree.width * largest[0] * largest[1] < 1 << 53 else np.int64
            found += search_tree(asked.astype(kind), left["id"].to_numpy(), left["least"].to_numpy(), points.astype(kind), ids,
                                 get("bounds", np.int32).reshape(-1, 2),
                                 get("boxes", np.int32).reshape(-1, 2, tree.width).astype(np.float64), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    def visit(block: DataFrame) -> DataFrame:
        keys = ["shard", "block", "width"]
        wanted = block.select(*[F.col(key).alias(key) for key in keys]).distinct()
        return (block.groupBy(*keys).cogroup(trees.join(wanted, ["shard", "width"]).groupBy(*keys))
                .applyInPandas(search, "query_id long, vec_id long, score long"))

    home = F.pmod(F.col("block"), F.lit(shards))
    first = stored(visit(asked.withColumns({"shard": home, "least": F.lit(-MOST_SCORE)})), "search-first")
    kth = (first.groupBy("query_id").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= k).select(F.col("query_id").alias("id"), "kth"))
    others = (asked.join(kth, "id", "left").withColumn("least", F.coalesce("kth", F.lit(-MOST_SCORE))).drop("kth")
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(visit(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """The five best matches among all embeddings for each one whose id is
    divisible by ``every``, the standing set of evaluation queries."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0))
