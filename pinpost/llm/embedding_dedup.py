"""Near-duplicate vectors by an epsilon grid order join.

Vectors are scaled to length 1, where a cosine of at least LEAST_COSINE is a
distance of at most epsilon.  They are projected on their leading principal
dimensions, which never lengthens a distance, and sorted by the grid cells of
width epsilon that they fall into, first dimension first.  The order is cut into
blocks.  The join of the whole sequence with itself is split again and again
into joins of halves; a join whose two intervals lie further apart than epsilon
in the projected space is skipped.  Only pairs of blocks that remain meet in a
task, which splits them further in the same way.  There are as many blocks as keep all
cores busy, and more only where a block would outgrow a task, so each vector travels to a few tasks.

Equal vectors are joined as one with a weight.  Links are counted, not listed:
a pair of blocks returns a count for each vector and a few edges that keep its
linked vectors connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm.batches import in_sections, read_table, stored
from pinpost.llm.components import Forest, tree_edges
from pinpost.llm.vectors import matrix, usable
from pinpost.operators.components import connected_components
from pinpost.operators.skew import lookup
from pinpost.session import ship_package

LEAST_COSINE = 0.95
# Projected dimensions, and how many of them order the grid cells.
DIMENSIONS = 12
ORDERED = 6
CELL_BITS = 5
# Vectors that the principal dimensions are fitted on.
FITTED_ON = 8_192
# Most vectors of a block, and pairs of blocks for each core.
BLOCK_SIZE = 32_768
PAIRS_PER_CORE = 2
LEAF_SIZE = 256


def far_apart(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], epsilon: float) -> bool:
    """Whether two boxes (lowest, highest corner) are more than epsilon apart."""
    gap = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return float(gap @ gap) > epsilon * epsilon


def interval_pairs(low: np.ndarray, high: np.ndarray, epsilon: float) -> Iterator[tuple[int, int]]:
    """Pairs i <= j of boxes (rows of ``low`` and ``high``) in sequence order
    that are not provably further apart than epsilon.  Joins of intervals are
    halved until single boxes are left."""
    todo = [(0, len(low), 0, len(low))] if len(low) else []
    while todo:
        a, b, c, d = todo.pop()
        if (a, b) != (c, d) and far_apart((low[a:b].min(0), high[a:b].max(0)), (low[c:d].min(0), high[c:d].max(0)), epsilon):
            continue
        if b - a == 1 and d - c == 1:
            yield a, c
        elif (a, b) == (c, d):
            mid = (a + b) // 2
            todo += [(a, mid, a, mid), (a, mid, mid, b), (mid, b, mid, b)]
        else:
            first = [(a, b)] if b - a == 1 else [(a, (a + b) // 2), ((a + b) // 2, b)]
            second = [(c, d)] if d - c == 1 else [(c, (c + d) // 2), ((c + d) // 2, d)]
            todo += [(*x, *y) for x in first for y in second]


def linked_pairs(left: np.ndarray, right: np.ndarray | None, axes: np.ndarray, least: float,
                 epsilon: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indices of the linked pairs between two blocks of unit vectors, or within
    one (``right`` None, i < j), both in sequence order, a small part of the blocks at a time."""
    boxes = []
    for block in (left, left if right is None else right):
        parts = np.array_split(block @ axes, max(1, -(-len(block) // LEAF_SIZE)))
        bounds = np.cumsum([0] + [len(p) for p in parts])
        boxes.append((np.array([p.min(0) for p in parts]), np.array([p.max(0) for p in parts]), bounds))
    (low_a, high_a, at_a), (low_b, high_b, at_b) = boxes
    if right is None:
        pairs = interval_pairs(low_a, high_a, epsilon)
    else:
        gap = np.maximum(0, np.maximum(low_a[:, None] - high_b, low_b - high_a[:, None]))
        pairs = np.argwhere((gap ** 2).sum(2) <= epsilon * epsilon).tolist()
    other = left if right is None else right
    for i, j in pairs:
        a, b = np.nonzero(left[at_a[i]:at_a[i + 1]] @ other[at_b[j]:at_b[j + 1]].T >= least)
        if right is None and i == j:
            a, b = a[a < b], b[a < b]
        if len(a):
            yield a + at_a[i], b + at_b[j]


def _links_of_pair(rows: pd.DataFrame, axes: np.ndarray, least: float, epsilon: float) -> pd.DataFrame:
    """Weighted link counts, and edges that connect what is linked, of one pair of blocks."""
    rows = rows.sort_values(["block", "place", "id"])
    vectors = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(len(rows), -1)
    ids, weights, blocks = rows["id"].to_numpy(), rows["weight"].to_numpy(), rows["block"].to_numpy()
    cut = int(np.searchsorted(blocks, blocks[-1]))
    found = linked_pairs(vectors[:cut], vectors[cut:], axes, least, epsilon) if cut else linked_pairs(vectors, None, axes, least, epsilon)
    links, labels = np.zeros(len(ids)), np.arange(len(ids))
    for a, b in found:
        b = b + cut
        links += np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        # In a dense group most pairs are connected already, so few unions remain.
        ends = np.unique(np.stack([labels[a], labels[b]], 1)[labels[a] != labels[b]], axis=0)
        if len(ends):
            touched, at = np.unique(ends, return_inverse=True)
            forest = Forest(len(touched))
            forest.join(at.reshape(-1, 2))
            new = np.arange(len(ids))
            new[touched] = touched[forest.labels()]
            labels = new[labels]
    linked = np.flatnonzero(links)
    edges = tree_edges(linked, labels[linked])
    return pd.DataFrame({"id": np.r_[ids[linked], ids[edges[:, 0]]],
                         "links": np.r_[links[linked], np.zeros(len(edges))].astype(np.int64),
                         "other": pd.array([None] * len(linked) + ids[edges[:, 1]].tolist(), "Int64")})


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link all vectors (``vec_id`` long, ``embedding``) with a cosine of at
    least ``least``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked to
    it directly), ``component_id`` (the smallest ``vec_id`` reachable by links) and
    ``kept`` (whether it is that one).  Vectors that are null, empty, zero or hold
    null, NaN or infinite components link with nothing, nor do vectors of
    different lengths and rows without a ``vec_id``.  A repeated row links with its
    copies, and different vectors under one ``vec_id`` keep a row each."""
    spark = vectors.sparkSession
    ship_package(spark)
    epsilon = math.sqrt(2 - 2 * least) + 1e-9
    good = f"vec_id is not null and {usable('embedding')} and exists(embedding, x -> x != 0)"
    rows = vectors.select("vec_id", F.expr(f"if({good}, embedding, null)").alias("embedding"))
    # Once stored, each distinct vector has a number of its own, whatever the ids.
    distinct = stored(rows.where("embedding is not null").groupBy("embedding")
                      .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"))
                      .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    joined = [_join_of_size(distinct.where(F.size("embedding") == r[0]), r[0], least, epsilon)
              for r in distinct.select(F.size("embedding")).distinct().collect()]
    found = spark.createDataFrame([], "id long, links long, other long")
    for part in joined:
        found = found.unionByName(part)
    found = stored(found, "vector-links")
    labels = connected_components(distinct.select("id"), found.where("other is not null")
                                  .select(F.col("id").alias("src"), F.col("other").alias("dst")))
    grouped = stored(distinct.join(labels, "id").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
                     .select("embedding", "first_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), "label"),
                     "vector-groups")
    smallest = grouped.groupBy("label").agg(F.min("first_id").alias("smallest"))
    table = lookup(grouped, smallest, "label").select("embedding", "links", "smallest")
    return (lookup(rows, table, "embedding")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("smallest", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _join_of_size(distinct: DataFrame, size: int, least: float, epsilon: float) -> DataFrame:
    """The link counts and edges among distinct vectors of one length."""
    spark = distinct.sparkSession
    sample = np.array([r[0] for r in distinct.select("embedding").orderBy(F.xxhash64("id")).limit(FITTED_ON).collect()],
                      np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    axes = np.linalg.svd(sample - sample.mean(0), full_matrices=False)[2][:DIMENSIONS].T
    half = 1 << (CELL_BITS - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = matrix(batch.column("embedding"), size)
            units = units / np.linalg.norm(units, axis=1, keepdims=True)
            at = units @ axes
            cells = np.clip(np.floor(at[:, :ORDERED] / epsilon) + half, 0, 2 * half - 1).astype(np.int64)
            order = np.zeros(len(units), np.int64)
            for column in cells.T:
                order = order << CELL_BITS | column
            # Within a cell, by the first dimension.
            fine = np.clip((at[:, 0] + 1) / 2 * (1 << 20), 0, (1 << 20) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("weight"), pa.array((order << 20 | fine).astype(np.float64)),
                 pa.array([u.tobytes() for u in units], pa.binary()), pa.array(at.tolist(), pa.list_(pa.float64()))],
                names=["id", "weight", "place", "unit", "at"])

    placed = stored(distinct.mapInArrow(place, "id long, weight long, place double, unit binary, at array<double>"),
                    "placed-vectors")
    count = placed.count()
    pairs_wanted = PAIRS_PER_CORE * spark.sparkContext.defaultParallelism
    blocks = max(-(-count // BLOCK_SIZE), min(math.isqrt(2 * pairs_wanted), -(-count // LEAF_SIZE)), 1)
    placed = in_sections(placed, "place", blocks, "block")
    # One box for each block of vectors goes to the driver, and the pairs that remain come back.
    corners = [f(F.col("at")[i]).alias(f"{f.__name__}{i}") for f in (F.min, F.max) for i in range(axes.shape[1])]
    boxes = placed.groupBy("block").agg(*corners).orderBy("block").toPandas()
    corner = boxes.drop(columns="block").to_numpy()
    names, wide = boxes["block"].tolist(), axes.shape[1]
    pairs = [(k, names[side]) for k, ij in enumerate(interval_pairs(corner[:, :wide], corner[:, wide:], epsilon))
             for side in sorted(set(ij))]
    pairs = spark.createDataFrame(pairs, "pair long, block int")
    return (placed.drop("at").join(pairs, "block").groupBy("pair")
            .applyInPandas(lambda rows: _links_of_pair(rows, axes, least, epsilon), "id long, links long, other long"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group and the number of links of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
