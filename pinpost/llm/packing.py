"""Packing documents into training sequences of a fixed number of tokens.

Every document gets a vector, the mean of fixed random vectors of its tokens,
with few dimensions.  Documents are put in the order of a Hilbert curve through
that space, so neighbours on the curve use similar words, and are laid end to
end.  A sequence is the next MOST_TOKENS tokens of that line, whatever documents
they come from.  Only the line's end can be shorter; it is cut into sequences
of sizes that are powers of two, which need no padding.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm.batches import in_sections, read_table, slices, stored
from pinpost.llm.tokenizer import codec, default_file, read_definition
from pinpost.session import ship_package

MOST_TOKENS = 4096
DIMENSIONS = 3
# Bits of the Hilbert key for each dimension.
BITS = 10
# Documents with one key are told apart by this many bits of a hash of their id.
TIE_BITS = 22


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of points with integer coordinates below
    2 ** bits; one row per point.  Skilling's transform over all points at once."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> bit & 1)
    return keys


def sequence_starts(total: int, most: int) -> np.ndarray:
    """Starts of the sequences after the last full one, and the end of the line.
    Each is as long as the largest power of two that fits into the rest."""
    at, starts = total - total % most, []
    while at < total:
        starts.append(at)
        at += 1 << int(math.log2(total - at))
    return np.array([*starts, total], np.int64)


def _tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Per document the place on the curve, the number of tokens, and the
    compressed ids with the end token."""
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, pack = codec(definition.value), zstandard.ZstdCompressor(1).compress
        size = max(coder.size, end_id + 1)
        vectors = np.random.default_rng(11).standard_normal((size, DIMENSIONS), np.float32)
        for part in slices(batches, "text"):
            ids = [np.append(coder.encode(t or ""), np.uint32(end_id)).astype("<u4")
                   for t in part.column("text").to_pylist()]
            # Of words in one language, means differ by about 1 / sqrt(length).
            means = np.array([np.take(vectors, i, 0).mean(0) for i in ids])
            cells = ((0.5 + np.arctan(4 * means) / np.pi) * (1 << BITS)).astype(np.int64).clip(0, (1 << BITS) - 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(hilbert_keys(cells, BITS)), pa.array([len(i) for i in ids], pa.int64()),
                 pa.array([pack(i.tobytes()) for i in ids], pa.binary())], names=["doc_id", "curve", "n_tokens", "packed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, curve long, n_tokens long, packed binary")
    tie = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - TIE_BITS)
    return rows.withColumn("key", (F.shiftleft("curve", TIE_BITS) + tie).cast("double")).drop("curve")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2,
                   most: int = MOST_TOKENS) -> DataFrame:
    """Pack every ``text`` of ``docs`` (``doc_id``, ``text``) into sequences of
    at most ``most`` tokens (a power of two).

    A document is its ids followed by ``end_id``; a null or empty text is that
    token alone.  Returns one row per piece: ``doc_id``, ``start`` and
    ``length`` in the document, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Repeated rows
    are packed as often as they occur, each with pieces of its own."""
    spark = docs.sparkSession
    lines = stored(_tokenized(docs, tokenizer_path or default_file("word_bpe_49k.json"), end_id), "token-ids")
    # Sections of the curve with about the same number of documents, each sorted by one task.
    sections = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = in_sections(lines, "key", sections, "section")
    starts, total = {}, 0
    for row in lines.groupBy("section").agg(F.sum("n_tokens").alias("n")).orderBy("section").collect():
        starts[row["section"]], total = total, total + row["n"]
    last = sequence_starts(total, most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        section = at = None
        for part in slices(batches, "packed"):
            out = []
            for doc, of, n, packed in zip(*[part.column(c).to_pylist() for c in ("doc_id", "section", "n_tokens", "packed")]):
                if of != section:
                    section, at = of, starts[of]
                ids, done = unpack(packed), 0
                while done < n:
                    if at < last[0]:
                        sequence, offset, end = at // most, at % most, at - at % most + most
                    else:
                        k = int(np.searchsorted(last, at, "right")) - 1
                        sequence, offset, end = int(last[0]) // most + k, at - int(last[k]), int(last[k + 1])
                    length = min(n - done, end - at)
                    out.append((doc, done, length, ids[4 * done:4 * (done + length)], n, sequence, offset))
                    done, at = done + length, at + length
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*out), [part.schema.field("doc_id").type, pa.int64(), pa.int64(),
                                                            pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (lines.repartition("section").sortWithinPartitions("section", "key", "doc_id")
            .select("doc_id", "section", "n_tokens", "packed")
            .mapInArrow(run, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                             "sequence_id long, offset long"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a
    checksum of its ids."""
    return describe(pack_documents(read_table(spark, data_dir, "documents")))


def describe(pieces: DataFrame) -> DataFrame:
    """The pieces of ``pack_documents`` with a checksum in place of their ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
