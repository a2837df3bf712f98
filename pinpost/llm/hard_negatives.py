"""Hard negatives for contrastive training, by threshold joins over an inverted index.

For each anchor, its best matches with the same label are the positives, and for each
positive the hard negatives are the best matches with another label whose scores lie
in a window below the positive's.  Both are searches for the best scores in a window,
and both run as joins with a threshold:

* Dimensions are indexed in order, largest first.  Of each vector, the dimensions at
  the end are left out of the index as long as they can't bring any anchor to its
  threshold by themselves.
* Scores are added up one group of dimensions after the other.  A pair is given up
  when its partial score and the product of the norms that remain stay below the
  threshold.
* The threshold starts high and is lowered for the anchors whose windows aren't
  full yet, at last to the lower end of the window.

The vectors are dealt into shards, and every block of anchors meets every shard in a
task of its own, which returns a few matches for each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pinpost.llm.batches import stored
from pinpost.llm.vectors import usable
from pinpost.session import ship_package

SHARD_SIZE = 8_192
ANCHORS_AT_ONCE = 8_192
# Anchors joined at once within a task, and dimensions added at once.
ROWS, STEP = 128, 8
# Thresholds tried before the end of the window, as shares of the highest possible score.
THRESHOLDS = (0.6, 0.35)
# Scores below this are exact in double precision.
MOST_SCORE = 1 << 53


class ScoreIndex:
    """Vectors of whole numbers, indexed for one threshold join after another."""

    def __init__(self, points: np.ndarray):
        self.order = np.argsort(-(points ** 2).sum(0), kind="stable")
        self.points = points[:, self.order]
        self.cuts = list(range(0, points.shape[1], STEP)) + [points.shape[1]]
        self.left = self.norms_left(self.points)

    def norms_left(self, points: np.ndarray) -> np.ndarray:
        """For every row the norm of its dimensions from each cut on."""
        parts = np.stack([(points[:, a:b] ** 2).sum(1) for a, b in zip(self.cuts, self.cuts[1:])] + [np.zeros(len(points))], 1)
        return np.sqrt(parts[:, ::-1].cumsum(1)[:, ::-1]) * (1 + 1e-9)

    def join(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs (anchor, row, score) whose score is at least the anchor's ``least``."""
        anchors = anchors[:, self.order]
        ahead = self.norms_left(anchors)
        # Cuts up to which each row is indexed: what lies behind can't reach any threshold alone.
        indexed = (self.left * ahead[:, 0].max() >= least.min()).sum(1)
        rows = np.argsort(-indexed, kind="stable")
        rows = rows[:np.count_nonzero(indexed)]
        scores = np.zeros((len(anchors), len(rows)))
        for cut, (a, b) in enumerate(zip(self.cuts, self.cuts[1:])):
            listed = np.count_nonzero(indexed[rows] > cut)
            if not listed:
                break
            scores[:, :listed] += anchors[:, a:b] @ self.points[rows[:listed], a:b].T
            # What a row has added up, and the most that its dimensions from here on can add.
            passed = np.minimum(indexed[rows], cut + 1)
            open_pairs = scores + _most_left(ahead, self.left[rows], passed) >= least[:, None]
            keep = open_pairs.any(0)
            if not keep.all():
                rows, scores = rows[keep], scores[:, keep]
        passed = np.minimum(indexed[rows], len(self.cuts) - 1)
        who, at = np.nonzero(scores + _most_left(ahead, self.left[rows], passed) >= least[:, None])
        exact = (anchors @ self.points[rows].T)[who, at]
        good = exact >= least[who]
        return who[good], rows[at[good]], exact[good]


def _most_left(ahead: np.ndarray, left: np.ndarray, passed: np.ndarray) -> np.ndarray:
    """The largest score that the dimensions from cut ``passed`` of each row on can add."""
    return ahead[:, passed] * left[np.arange(len(left)), passed]


def best_in_windows(index: ScoreIndex, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, ids: np.ndarray,
                    allowed, k: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """For each anchor and each of its windows (columns of ``low`` and ``high``) the k best rows
    with a score in it, ties to the smaller id, as arrays (anchor, window, row, score).
    ``allowed(anchor, row)`` says which pairs count."""
    low = np.where(low <= high, low, np.inf)  # an empty window needs nothing
    norms = np.sqrt((anchors ** 2).sum(1))
    most = np.minimum(norms * (index.left[:, 0].max() if len(ids) else 0), high.max(1))
    todo = np.flatnonzero(np.isfinite(low).any(1))
    for share in (*THRESHOLDS, None):
        if not len(todo):
            return
        end = low[todo].min(1)
        least = end if share is None else np.maximum(most[todo] * share, end)
        who, rows, scores = index.join(anchors[todo], least)
        counts = allowed(todo[who], rows)
        who, rows, scores = who[counts], rows[counts], scores[counts]
        order = np.lexsort((ids[rows], -scores, who))
        who, rows, scores = who[order], rows[order], scores[order]
        found, full = [], np.ones(len(todo), bool)
        for window in range(low.shape[1]):
            within = np.flatnonzero((scores >= low[todo[who], window]) & (scores <= high[todo[who], window]))
            own = who[within]
            rank = np.arange(len(own)) - np.searchsorted(own, own)
            first = within[rank < k]
            found.append((window, first))
            full &= (np.bincount(own, minlength=len(todo)) >= k) | (least <= low[todo, window])
        for window, first in found:
            done = first[full[who[first]]]
            yield todo[who[done]], window, rows[done], scores[done]
        todo = todo[~full]


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["point"]), np.int32).reshape(len(rows), -1).astype(np.float64)


def _best(points: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of ``points`` for every window of ``asked`` (``low`` and ``high``, arrays):
    ``id``, ``window``, ``other`` and ``score``, with ``rank`` from 1."""
    # Both numbers are fixed by the size of the tables, so a task's work is bounded.
    shards = max(1, -(-points.count() // SHARD_SIZE))
    blocks = max(1, -(-asked.count() // ANCHORS_AT_ONCE))

    def deal(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")).withColumn("width", F.octet_length("point"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = {"id": [], "window": [], "other": [], "score": []}
        if len(left) and len(right):
            right = right.sort_values(["id", "label", "point"]).drop_duplicates("id")
            index, ids = ScoreIndex(_matrix(right)), right["id"].to_numpy()
            labels, _ = pd.factorize(pd.concat([left["label"], right["label"]]))
            anchors, names = _matrix(left), left["id"].to_numpy()
            low, high = (np.array(left[c].tolist(), np.float64).reshape(len(left), -1) for c in ("low", "high"))
            theirs = labels[len(left):]
            for start in range(0, len(left), ROWS):
                part = slice(start, start + ROWS)
                mine, own = labels[:len(left)][part], names[part]
                allowed = lambda a, r: ((mine[a] == theirs[r]) == same_label) & (own[a] != ids[r])
                for who, window, rows, scores in best_in_windows(index, anchors[part], low[part], high[part], ids, allowed, k):
                    out["id"].append(own[who])
                    out["window"].append(np.full(len(who), window))
                    out["other"].append(ids[rows])
                    out["score"].append(scores.astype(np.int64))
        return pd.DataFrame({c: np.concatenate([np.empty(0, np.int64), *v]) for c, v in out.items()})

    keys = ["shard", "block", "width"]
    found = (deal(asked, "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(deal(points, "shard", shards, "block", blocks).groupBy(*keys))
             .applyInPandas(search, "id long, window int, other long, score long"))
    best = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: int = 256) -> DataFrame:
    """Up to ``negatives`` hard negatives for each of the first ``positives`` positives of
    every anchor.

    Both tables have ``vec_id`` (long), ``embedding`` and ``label``.  A component x counts as
    floor(scale * x), and scores are inner products; higher ones come first, ties by
    smaller id.  Positives have the anchor's label.  Negatives have another one and score between
    ``low`` and ``high`` percent of the positive.  Rows without id, label or vector, or with
    null, NaN or infinite components, take no part; only vectors of the same length are compared,
    and of several rows with one id one counts.  A vector whose product with itself exceeds 53 bits
    raises an error.  Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; no rows for positives without negatives."""
    ship_package(vectors.sparkSession)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = [np.floor(scale * np.asarray(v, np.float64)) for v in batch.column("embedding").to_pylist()]
            if any(not p @ p < MOST_SCORE for p in points):
                raise ValueError("scores of a vector with very large components don't fit into 53 bits")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(
                [p.astype(np.int32).tobytes() for p in points], pa.binary())], names=["id", "label", "point"])

    def points_of(df: DataFrame) -> DataFrame:
        return (df.where(f"vec_id is not null and label is not null and {usable('embedding')}")
                .select("vec_id", F.col("label").cast("string").alias("label"), "embedding")
                .mapInArrow(whole, "id long, label string, point binary"))

    points = stored(points_of(vectors), "negatives-points")
    asked = stored(points_of(anchors).groupBy("id").agg(F.min(F.struct("label", "point")).alias("own")).select("id", "own.*"),
                   "negatives-anchors")
    every = F.array(F.lit(float(MOST_SCORE)))
    near = stored(_best(points, asked.withColumns({"low": F.transform(every, lambda x: -x), "high": every}), True, positives)
                  .select("id", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"),
                          (F.col("rank") - 1).alias("window")), "positives")
    score = F.col("positive_score").cast("double")
    windows = near.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(
        "window", F.ceil(score * low / 100).cast("double").alias("low"), F.floor(score * high / 100).cast("double").alias("high")))).alias("w"))
    # Arrays of equal length, so that they form one matrix; an empty window fills a missing place.
    pad = lambda name, value: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                                          lambda i: F.coalesce(F.get(F.col(f"w.{name}"), i), F.lit(value)))
    asked = asked.join(windows, "id").select("id", "label", "point", pad("low", 1.0).alias("low"), pad("high", 0.0).alias("high"))
    return (_best(points, stored(asked, "negatives-windows"), False, negatives).join(near, ["id", "window"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mined_negatives(vectors: DataFrame, every: int = 50) -> DataFrame:
    """The hard negatives of each vector whose id is divisible by ``every``, the standing
    set of anchors."""
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % every == 0))
