"""A quality classifier: gradient-boosted trees over statistics of a text.

The statistics are shares and averages that tell prose from shouting, tables,
symbol runs and repetition.  Trees are grown on histograms: every statistic is cut
into at most BINS ranges, and a split is chosen from the sums of gradients per
range.  The finished trees are complete binary trees held in flat arrays, so a
batch of texts goes down all trees at once, one level at a time.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from pinpost.llm.batches import append_columns, keep_rows, read_table
from pinpost.llm.labelled import held_out, training_texts

# Labelled texts learned from at most.
MOST_LABELLED = 20_000
BINS, TREES, DEPTH, RATE = 64, 80, 4, 0.15
# A split's gain is weakened by this many texts without a tendency, and each side keeps as many at least.
PRIOR, LEAST_SIDE = 1.0, 8
THRESHOLD = 0.5


def statistics(text: str) -> list[float]:
    """The statistics of one whole text; all 0 for an empty one."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return [0.0] * 18
    n, m = len(raw), len(words)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    marks = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    stops = counts[[44, 46]].sum()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    distinct = set(words)
    short = sum(len(w) <= 3 for w in distinct)
    return [float(v) for v in (
        np.log(m), n / m, len(distinct) / m, len(distinct) / m ** 0.8, short / len(distinct),
        upper / n, lower / n, digits / n, counts[128:].sum() / n, (marks - stops) / n, stops / m,
        counts[33] / m, counts[124] / m, counts[35:39].sum() / m + counts[42] / m, counts[[60, 62, 123, 125, 61, 59]].sum() / m,
        len(set(lines)) / len(lines), np.log(m / len(lines)), len(zlib.compress(raw, 1)) / n)]


@dataclass
class Trees:
    """Complete trees of one depth.  Node i of a tree asks whether statistic
    ``feature[tree, i]`` is above ``cut[tree, i]`` and goes on to node 2i + 1 (no) or
    2i + 2 (yes); ``leaf`` has the values below the last level."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for every row of statistics."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        index = np.arange(len(rows))[:, None]
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            node = 2 * node + 1 + (rows[index, self.feature[trees, node]] > self.cut[trees, node])
        total = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit boosted trees to 0/1 ``labels``.  With labels of one kind only, or
    none, every text gets the share of ones (0.5 without labels)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    nodes = (1 << DEPTH) - 1
    feature, cut = np.zeros((TREES, nodes), np.int64), np.full((TREES, nodes), np.inf)
    leaf, base = np.zeros((TREES, nodes + 1)), float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, feature, cut, leaf)
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in rows.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)], 1)
    total = np.full(len(rows), base)
    for tree in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(DEPTH):
            wide, first = 1 << level, (1 << level) - 1
            best = np.zeros(wide)
            for f, own in enumerate(edges):
                at = (node - first) * BINS + binned[:, f]
                g, h, n = (np.bincount(at, w, wide * BINS).reshape(wide, BINS).cumsum(1) for w in (slope, weight, None))
                gain = g ** 2 / (h + PRIOR) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + PRIOR) - g[:, -1:] ** 2 / (h[:, -1:] + PRIOR)
                gain[(n < LEAST_SIDE) | (n[:, -1:] - n < LEAST_SIDE)] = 0
                gain = gain[:, :len(own)]
                if not len(own):
                    continue
                at_best = gain.argmax(1)
                better = gain[np.arange(wide), at_best] > best + 1e-12
                best = np.where(better, gain[np.arange(wide), at_best], best)
                feature[tree, first:first + wide][better] = f
                cut[tree, first:first + wide][better] = own[at_best[better]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[tree, node]] > cut[tree, node])
        g, h = (np.bincount(node - nodes, w, nodes + 1) for w in (slope, weight))
        leaf[tree] = RATE * g / (h + PRIOR)
        total += leaf[tree, node - nodes]
    return Trees(base, feature, cut, leaf)


def train_quality(spark: SparkSession, data_dir: str, most: int = MOST_LABELLED) -> Trees:
    """Learn from the labels of at most ``most`` documents that are not held out."""
    texts = training_texts(spark, data_dir, "quality", most)
    rows = append_columns(texts, "text", [StructField("statistics", ArrayType(DoubleType()))],
                          lambda found: [map(statistics, found)]).select("statistics", "label").toPandas()
    return fit_trees(np.array(rows["statistics"].tolist(), np.float64).reshape(len(rows), -1), rows["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``docs`` with a column ``score``, the probability that the whole ``text`` is of
    good quality.  Empty and null texts have one fixed score.  A column ``score``
    that was there before is replaced."""
    def run(texts: list[str]) -> list[np.ndarray]:
        return [model.score(np.array([statistics(t) for t in texts]))]

    return append_columns(docs, "text", [StructField("score", DoubleType())], run)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good."""
    scored = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), train_quality(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is of good quality, columns unchanged."""
    return keep_rows(docs, "text", lambda texts: model.score(np.array([statistics(t) for t in texts])) >= THRESHOLD)
