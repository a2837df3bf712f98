"""Near-duplicate documents by SimHash fingerprints in vantage-point trees.

Two fingerprints are linked when they differ in at most MOST_BITS bits.  The 64
bits are cut into SLICES parts.  Linked fingerprints differ in at most
MOST_BITS // SLICES bits in at least one part, so there is one tree per part,
over the Hamming distance within that part; over all 64 bits, distances from
any vantage point are nearly equal and would prune next to nothing.

A node of a tree holds a vantage point and the median distance from it.  By
the triangle inequality, linked fingerprints have distances that differ by
the search radius at most, so fingerprints up to the radius beyond the median
go to both branches and all others to one: each linked pair meets in a leaf.
The tops of the trees, fitted on a bounded sample, assign every distinct
fingerprint to shards; tasks grow the rest of the tree over their own shard
and compare the fingerprints of each leaf over all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm.batches import read_table, slices, stored
from pinpost.llm.components import Forest, groups_of, tree_edges
from pinpost.operators.components import connected_components
from pinpost.operators.skew import lookup
from pinpost.session import ship_package

SHINGLE_WORDS = 4
MOST_BITS = 4
SLICES = 3
# Fingerprints that the tops of the trees are fitted on.
FITTED_ON = 16_384
# Fingerprints in a shard, about, and levels of the tops at most.
SHARD_SIZE = 16_384
MOST_LEVELS = 12
LEAF_SIZE = 512
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, repeats included.
    A-Z are lower-cased and ASCII white space separates words.  A text with
    fewer words is one shingle; one without words has fingerprint 0."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.r_[0, ends[:-1]]
    joined, shingles = b" ".join(parts), max(1, len(parts) - words + 1)
    hashed = xxhash.xxh64_intdigest
    first, last = starts[:shingles].tolist(), (ends[-shingles:] - 1).tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, shingles, _SHINGLES_AT_ONCE):
        to = at + _SHINGLES_AT_ONCE
        hashes = np.array([hashed(joined[a:b], 42) for a, b in zip(first[at:to], last[at:to])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > shingles).tobytes(), "big")


def slice_masks(parts: int = SLICES) -> list[int]:
    """Masks of ``parts`` neighbouring runs of bits that cover all 64."""
    bounds = [64 * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]


def _distances(values: np.ndarray, point: int, mask: int) -> np.ndarray:
    return np.bitwise_count((values ^ np.uint64(point)) & np.uint64(mask))


def _median_split(values: np.ndarray, mask: int, radius: int) -> tuple[int, int]:
    """A vantage point among the first few values and a distance that splits
    ``values`` with the smallest larger branch."""
    best = None
    for point in values[:: max(1, len(values) // 4)][:4].tolist():
        counts = np.bincount(_distances(values, point, mask), minlength=65).cumsum()
        inner = np.r_[counts[radius:], np.full(radius, counts[-1])]
        larger = np.maximum(inner, counts[-1] - counts)
        cut = int(larger.argmin())
        if best is None or larger[cut] < best[0]:
            best = int(larger[cut]), point, cut
    return best[1:]


def fit_top(sample: np.ndarray, mask: int, radius: int, levels: int) -> list[tuple[int, int]]:
    """The vantage points and distances of a complete tree of ``levels``
    levels; the branches of node i are nodes 2i + 1 (near) and 2i + 2 (far)."""
    parts, nodes = [sample], []
    for _ in range(levels):
        below = []
        for part in parts:
            point, cut = _median_split(part, mask, radius) if len(part) else (0, 32)
            nodes.append((point, cut))
            d = _distances(part, point, mask)
            below += [part[d <= cut], part[d > cut]]
        parts = below
    return nodes


def shards_of(values: np.ndarray, nodes: list[tuple[int, int]], mask: int, radius: int,
              levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (index of a value, leaf of the top) whose leaf the value reaches."""
    leaves, parts = [], [np.arange(len(values))]
    for level in range(levels):
        below = []
        for (point, cut), part in zip(nodes[(1 << level) - 1:], parts):
            d = _distances(values[part], point, mask)
            below += [part[d <= cut + radius], part[d > cut]]
        parts = below
    leaves = [np.full(len(p), i) for i, p in enumerate(parts)]
    return np.concatenate(parts), np.concatenate(leaves)


def link_shard(values: np.ndarray, mask: int, radius: int, most_bits: int, forest: Forest) -> None:
    """Join in ``forest`` all linked ``values`` that differ by at most
    ``radius`` bits under ``mask``."""
    todo = [np.arange(len(values))]
    while todo:
        part = todo.pop()
        if len(part) > LEAF_SIZE:
            point, cut = _median_split(values[part], mask, radius)
            d = _distances(values[part], point, mask)
            near, far = part[d <= cut + radius], part[d > cut]
            if max(len(near), len(far)) < 0.95 * len(part):
                todo += [near, far]
                continue
            # Alike under the mask: compare the part with itself block by block.
            blocks = np.array_split(part, -(-len(part) // LEAF_SIZE))
            todo_pairs = [np.r_[a, b] for i, a in enumerate(blocks) for b in blocks[i + 1:]]
        else:
            todo_pairs = [part]
        for members in todo_pairs:
            own = values[members]
            links = np.bitwise_count(own[:, None] ^ own) <= most_bits
            if np.count_nonzero(links) > len(own):
                forest.join(tree_edges(members, groups_of(links)))


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (the 64 bits as a signed long) and ``content``
    (a hash that tells texts apart) of every whole ``text``; a null text counts
    as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            prints = np.array([fingerprint(t or "", words) for t in part.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64)), part.column("content")],
                                             names=["doc_id", "fingerprint", "content"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("content"))
            .mapInArrow(run, f"doc_id {id_type}, fingerprint long, content long"))


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents (``doc_id`` long, ``text``) whose fingerprints are linked,
    directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest ``doc_id`` of the group.  Empty and null texts
    share fingerprint 0.  A row with a null ``doc_id`` takes part in linking."""
    return _grouped(docs, words, most_bits).select("doc_id", "fingerprint", "component_id")


def _grouped(docs: DataFrame, words: int, most_bits: int) -> DataFrame:
    """``near_duplicate_groups`` with two more columns: the ``content`` of the row, and a
    ``label`` that tells groups apart even where documents share an id or lack one."""
    spark = docs.sparkSession
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    count = distinct.count()
    sample = np.array([r[0] for r in distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint")
                       .limit(FITTED_ON).collect()], np.int64).view(np.uint64)
    levels = min(MOST_LEVELS, max(0, int(np.ceil(np.log2(max(1, count / SHARD_SIZE))))))
    radius, masks = most_bits // SLICES, slice_masks()
    tops = [fit_top(sample, mask, radius, levels) for mask in masks]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column("fingerprint")).view(np.uint64)
            for tree, (mask, nodes) in enumerate(zip(masks, tops)):
                index, leaf = shards_of(values, nodes, mask, radius, levels)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((tree << levels) + leaf, pa.int32()), batch.column("fingerprint").take(pa.array(index))],
                    names=["shard", "fingerprint"])

    def link(table: pa.Table) -> pa.Table:
        values = np.unique(table.column("fingerprint").to_numpy()).view(np.uint64)
        mask = masks[table.column("shard")[0].as_py() >> levels]
        forest = Forest(len(values))
        link_shard(values, mask, radius, most_bits, forest)
        edges = tree_edges(np.arange(len(values)), forest.labels())
        ends = values.view(np.int64)[edges]
        return pa.table({"a": ends[:, 0], "b": ends[:, 1]})

    edges = (distinct.select("fingerprint").mapInArrow(assign, "shard int, fingerprint long")
             .groupBy("shard").applyInArrow(link, "a long, b long").distinct())
    ids = connected_components(distinct.select(F.col("fingerprint").alias("id")),
                               edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    # Labels are fingerprints; name each group by its smallest document instead.
    labels = distinct.join(ids.withColumnRenamed("id", "fingerprint"), "fingerprint")
    labels = stored(labels, "fingerprint-labels")
    names = labels.groupBy("label").agg(F.min("id").alias("component_id"))
    table = lookup(labels.select("fingerprint", "label"), names, "label", count)
    return lookup(prints, table, "fingerprint")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group, with the smallest ``doc_id`` in it;
    columns are unchanged.  Of rows repeated with that id, one stays too.  Groups
    of other texts under the same id, or without ids, keep a row of their own."""
    kept = (_grouped(docs, SHINGLE_WORDS, MOST_BITS).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .groupBy("label", "doc_id", "content").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("label").agg(F.min(F.struct("content", "doc_id", "rows")).alias("kept")).select("kept.*"))
    kept = stored(kept, "kept-documents")
    same = docs["doc_id"].eqNullSafe(kept["doc_id"]) & (F.xxhash64(docs["text"]) == kept["content"])
    repeated = kept.where("rows > 1")
    if repeated.isEmpty():
        return docs.join(kept, same, "left_semi")
    return (docs.join(kept.where("rows = 1"), same, "left_semi")
            .unionByName(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"])))
