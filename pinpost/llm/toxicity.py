"""A toxicity classifier: a small convolutional network over hashed words.

Every word is hashed to a bucket with an embedding.  Filters of several widths
slide over the text, each keeps its largest response, and a last layer turns
these into one number.  The network is trained in numpy.  Embeddings start with
how much more often a word stands in toxic texts, which the training refines.
Words never seen in training have an embedding of zeros.

Texts of different languages reach different numbers, so the threshold is set
for each language on texts kept out of the training.  The language is told from
function words in the text.  Scores are shifted so that each threshold is THRESHOLD.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from pinpost.llm.batches import append_columns, keep_rows, read_table
from pinpost.llm.labelled import held_out, training_texts

# Labelled texts learned from at most.
MOST_LABELLED = 20_000
THRESHOLD = 0.7
BUCKETS = 1 << 21
WIDTHS, FILTERS, SIZE = (1, 2, 3), 8, 8
EPOCHS, BATCH, RATE = 6, 64, 0.01
# A word in fewer training texts counts as never seen.
LEAST_TEXTS = 2
# A text of every so many is used for the thresholds instead of the weights.
CALIBRATION = 4
# A language needs as many toxic texts there for a threshold of its own.
LEAST_TOXIC = 15

# Frequent function words by language.
FUNCTION_WORDS = {
    "en": "the and of to in is that it for was with this are not".split(),
    "de": "der die und das nicht ist von ein eine mit den auf für sich".split(),
    "fr": "le les et des une est que dans pour qui sur pas avec du".split(),
    "es": "el los y las que una por con para del se no su al".split(),
}
_FUNCTION = [frozenset(w.encode() for w in words) for words in FUNCTION_WORDS.values()]
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def buckets(text: str) -> tuple[np.ndarray, int]:
    """The buckets of the words of ``text``, and its language's number."""
    words = text.encode().translate(_LETTERS).split()
    distinct = set(words)
    language = int(np.argmax([len(own & distinct) for own in _FUNCTION]))
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) & np.uint32(BUCKETS - 1), language


@dataclass
class Network:
    """``row_of`` maps buckets to rows of ``embedding`` (0: unseen); a filter of
    width w has weights (w, SIZE, FILTERS); ``threshold`` is by language."""

    row_of: np.ndarray
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    threshold: np.ndarray

    def __post_init__(self) -> None:
        self.responses = None

    def pool(self, texts: list[np.ndarray]) -> np.ndarray:
        """The largest response of each filter in each text (rows of ``embedding``)."""
        if self.responses is None:  # of every embedding at every place of every filter
            self.responses = [[self.embedding @ part for part in own] for own in self.filters]
        gap = np.zeros(max(WIDTHS), np.int32)  # so that windows don't reach the next text
        ids = np.concatenate([np.r_[t, gap] for t in texts])
        lengths = np.array([max(1, len(t)) for t in texts])
        starts = np.cumsum([0] + [len(t) + len(gap) for t in texts[:-1]])
        ends, pooled = np.stack([starts, starts + lengths], 1).ravel(), []
        for own in self.responses:
            out = own[0][ids[:len(ids) - len(own) + 1]]
            for j in range(1, len(own)):
                out += own[j][ids[j:len(ids) - len(own) + 1 + j]]
            pooled.append(np.maximum.reduceat(out, ends)[::2])
        return np.maximum(np.concatenate(pooled, 1) + self.bias, 0)

    def raw(self, texts: list[np.ndarray]) -> np.ndarray:
        return self.pool(texts) @ self.output[:-1] + self.output[-1]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability-like score of whole texts, above THRESHOLD if toxic."""
        if not texts:
            return np.empty(0)
        found = [buckets(t) for t in texts]
        own = self.raw([self.row_of[b] for b, _ in found]) - self.threshold[[n for _, n in found]]
        return 1 / (1 + np.exp(-(own + np.log(THRESHOLD / (1 - THRESHOLD)))))


class _Adam:
    """The Adam rule; of the first weights, only the rows given are updated."""

    def __init__(self, *weights: np.ndarray):
        self.weights, self.step = weights, 0
        self.means = [np.zeros_like(w) for w in weights]
        self.squares = [np.zeros_like(w) for w in weights]

    def update(self, rows: np.ndarray, slopes: list[np.ndarray]) -> None:
        self.step += 1
        for k, (w, m, s, g) in enumerate(zip(self.weights, self.means, self.squares, slopes)):
            at = rows if k == 0 else slice(None)
            m[at] += 0.1 * (g - m[at])
            s[at] += 0.001 * (g * g - s[at])
            w[at] -= RATE * (m[at] / (1 - 0.9 ** self.step)) / (np.sqrt(s[at] / (1 - 0.999 ** self.step)) + 1e-8)


def _threshold(values: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap at which telling by ``values`` has the best F1."""
    order = np.argsort(-values)
    hits = labels[order].cumsum()
    f1 = 2 * hits / (np.arange(1, len(values) + 1) + labels.sum())
    at = int(f1.argmax())
    below = values[order[at + 1]] if at + 1 < len(values) else values[order[at]] - 1
    return float((values[order[at]] + below) / 2)


def fit_network(texts: list[np.ndarray], languages: np.ndarray, labels: np.ndarray) -> Network:
    """Train on texts given as buckets.  Without both labels, all scores are alike
    and below the threshold."""
    rng = np.random.default_rng(5)
    learned = np.arange(len(texts)) % CALIBRATION != 0
    counts = np.zeros((2, BUCKETS), np.int32)
    for text, label, own in zip(texts, labels, learned):
        if own:
            counts[int(label), np.unique(text)] += 1
    seen = np.flatnonzero(counts.sum(0) >= LEAST_TEXTS)
    counts = np.concatenate([np.zeros((2, 1), np.int32), counts[:, seen]], 1)
    row_of = np.zeros(BUCKETS, np.int32)
    row_of[seen] = np.arange(1, len(seen) + 1)
    embedding = (0.05 * rng.standard_normal((len(seen) + 1, SIZE))).astype(np.float32)
    filters = [(0.2 * rng.standard_normal((w, SIZE, FILTERS))).astype(np.float32) for w in WIDTHS]
    columns = FILTERS * len(WIDTHS)
    net = Network(row_of, embedding, filters, np.zeros(columns, np.float32),
                  np.r_[np.full(columns, 0.2), -1].astype(np.float32), np.full(len(_FUNCTION), 1e3))
    if len(np.unique(labels[learned])) < 2:
        return net
    size = [int((learned & (labels == y)).sum()) for y in (0, 1)]
    odds = np.log((counts[1] + 0.5) / (size[1] + 1)) - np.log((counts[0] + 0.5) / (size[0] + 1))
    embedding[:, 0] = np.clip(odds, -3, 3) * np.minimum(1, counts.sum(0) / 10)
    for own in filters:
        own[:, 0] = np.abs(own[:, 0]) + 0.3
    embedding[0] = 0
    adam = _Adam(embedding, *filters, net.bias, net.output)
    balance = np.where(labels == 1, size[0] / size[1], 1.0) ** 0.5
    train = np.flatnonzero(learned)
    for _ in range(EPOCHS):
        for part in np.array_split(rng.permutation(train), max(1, len(train) // BATCH)):
            adam.update(*_slopes(net, [row_of[texts[i]] for i in part], labels[part], balance[part]))
            embedding[0] = 0
    net.responses = None
    rest = np.flatnonzero(~learned)
    values = np.concatenate([net.raw([row_of[texts[i]] for i in p]) for p in np.array_split(rest, -(-len(rest) // 256))])
    net.threshold[:] = _threshold(values, labels[rest]) if labels[rest].any() else 0.0
    for language in range(len(_FUNCTION)):
        own = languages[rest] == language
        if labels[rest][own].sum() >= LEAST_TOXIC:
            net.threshold[language] = _threshold(values[own], labels[rest][own])
    return net


def _slopes(net: Network, texts: list[np.ndarray], labels: np.ndarray,
            weight: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rows of the embedding that matter for one batch, and the slopes of the
    weighted log loss in the order that Adam holds the weights."""
    pad = np.zeros(max(WIDTHS), np.int32)
    padded = [np.r_[text, pad] for text in texts]
    pooled, places = np.empty((len(texts), len(net.bias)), np.float32), []
    column = np.arange(FILTERS)
    for i, text in enumerate(padded):
        own, n, at = net.embedding[text], max(1, len(text) - len(pad)), []
        for k, f in enumerate(net.filters):
            out = own[:n] @ f[0]
            for j in range(1, len(f)):
                out += own[j:n + j] @ f[j]
            best = out.argmax(0)
            pooled[i, k * FILTERS:(k + 1) * FILTERS] = out[best, column]
            at.append(best)
        places.append(at)
    pooled = np.maximum(pooled + net.bias, 0)
    raw = pooled @ net.output[:-1] + net.output[-1]
    error = (weight * (1 / (1 + np.exp(-raw)) - labels) / len(texts)).astype(np.float32)
    back = error[:, None] * net.output[:-1] * (pooled > 0)
    filters, rows, slopes = [], [], []
    for k, f in enumerate(net.filters):
        own, slope = back[:, k * FILTERS:(k + 1) * FILTERS], np.zeros_like(f)
        for j in range(len(f)):
            at = np.array([text[place[k] + j] for text, place in zip(padded, places)])
            slope[j] = np.einsum("tfe,tf->ef", net.embedding[at], own)
            rows.append(at.ravel())
            slopes.append((own[:, :, None] * f[j].T).reshape(-1, SIZE))
        filters.append(slope)
    touched, inverse = np.unique(np.concatenate(rows), return_inverse=True)
    embedding = np.zeros((len(touched), SIZE), np.float32)
    np.add.at(embedding, inverse, np.concatenate(slopes))
    return touched, [embedding, *filters, back.sum(0), np.r_[error @ pooled, error.sum()].astype(np.float32)]


def train_toxicity(spark: SparkSession, data_dir: str, most: int = MOST_LABELLED) -> Network:
    """Learn from the labels of at most ``most`` documents that are not held out."""
    def run(texts: list[str]) -> list[list]:
        found = [buckets(t) for t in texts]
        return [[b.tobytes() for b, _ in found], [float(n) for _, n in found]]

    rows = append_columns(training_texts(spark, data_dir, "toxic", most), "text",
                          [StructField("buckets", BinaryType()), StructField("language", DoubleType())], run)
    # Sorted here, since many documents may share one text and so one place in the order.
    found = rows.select("buckets", "language", "label", F.xxhash64("buckets").alias("place")).toPandas().sort_values(["place", "label"])
    return fit_network([np.frombuffer(b, np.uint32) for b in found["buckets"]],
                       found["language"].to_numpy(np.int64), found["label"].to_numpy(np.float32))


def _scorer(docs: DataFrame, model: Network):
    """A function that scores texts in tasks, with the network sent to each executor once."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return lambda texts: sent.value.score(texts)


def score_toxicity(docs: DataFrame, model: Network) -> DataFrame:
    """``docs`` with a column ``score``, at least THRESHOLD where the whole ``text`` is
    toxic.  Empty and null texts have one fixed score.  A column ``score`` that was
    there before is replaced."""
    score = _scorer(docs, model)
    return append_columns(docs, "text", [StructField("score", DoubleType())], lambda texts: [score(texts)])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it is toxic."""
    scored = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"), train_toxicity(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: Network) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is not toxic, columns unchanged."""
    score = _scorer(docs, model)
    return keep_rows(docs, "text", lambda texts: score(texts) < THRESHOLD)
