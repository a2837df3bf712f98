"""Connected components of a graph held in DataFrames.

Every vertex points at a smaller or equal vertex of its component.  A round
offers the label of each edge's one end to the other end and to the vertex
that end points at, keeps the smallest offer, and then follows every pointer
once more.  Pointer chains halve each round, so a chain of n vertices settles
in about log2(n) rounds.  Every round is written to the shared folder, and the loop runs until no
label changes: every round but the last lowers some label, so it always ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.operators.skew import lookup
from pinpost.session import write_and_read


def _follow(labels: DataFrame, vertices: int) -> DataFrame:
    """Replace each label by its own label.  Late in the search a large part of
    all vertices share one label, hence the join that splits heavy keys."""
    hop = labels.select(F.col("id").alias("label"), F.col("label").alias("next"))
    return lookup(labels, hop, "label", vertices).select("id", F.col("next").alias("label"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (``id``) with the smallest id of its component,
    given undirected ``edges`` (``src``, ``dst``).

    Edges are joined on their ends, so keep the number of edges per vertex
    moderate: join the members of a large group as a tree, not as a star.
    No edges, repeated edges and loops are all allowed."""
    edges = write_and_read(edges.where(F.col("src") != F.col("dst"))
                        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "edges")
    labels = write_and_read(vertices.select("id", F.col("id").alias("label")), "labels")
    total = F.sum(F.col("label").cast("decimal(38,0)"))
    count, before = labels.agg(F.count(F.lit(1)), total).first()
    if edges.isEmpty():
        return labels
    while True:
        ends = (edges.join(labels.select(F.col("id").alias("src"), F.col("label").alias("src_label")), "src")
                .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("dst_label")), "dst"))
        low = F.least("src_label", "dst_label")
        offers = ends.where(F.col("src_label") != F.col("dst_label")).select(F.explode(F.array(
            *[F.struct(F.col(c).alias("id"), low.alias("label"))
              for c in ("src", "dst", "src_label", "dst_label")])).alias("o")).select("o.*")
        merged = write_and_read(labels.unionByName(offers).groupBy("id").agg(F.min("label").alias("label")), "labels")
        labels = write_and_read(_follow(merged, count), "labels")
        after = labels.agg(total).first()[0]
        if after == before:
            return labels
        before = after
