"""Byte-pair encoding of whole texts, reusing the chunks that texts share.

A rolling hash over the last WINDOW characters decides where a text is cut, so
a passage is cut alike wherever it stands.  Documents are sorted by the
smallest hash of their chunks: copies, and mostly near copies too, then reach
the same task next to each other, and the task encodes each chunk once.  Sorting
also by document id lets Spark split a group of copies of any size over tasks.

A cut may fall inside a token.  Tokens never reach from a visible character
over a following space, so a chunk's ids hold between its first and its last
such place.  What lies around a join, from the last place of one chunk to the
first of the next, is encoded again; the ids then equal those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm.batches import read_table, slices
from pinpost.llm.tokenizer import Codec, codec, default_file, read_definition
from pinpost.session import ship_package

WINDOW = 16
# Chunks have 2 ** CHUNK_BITS characters on average.
CHUNK_BITS = 9
# Characters of chunks that a task remembers.
REMEMBERED = 8 << 20

_PLACE = re.compile(r" (?=\S)")


def cuts(text: str) -> list[int]:
    """Where to cut ``text``: its start, its end, and every place whose last
    WINDOW characters hash to a value with CHUNK_BITS zero bits."""
    if len(text) <= WINDOW:
        return [0, len(text)]
    h = np.frombuffer(text.encode("utf-32-le"), np.uint32) * np.uint32(0x9E3779B1)
    h ^= h >> np.uint32(15)
    factor, width = 0x85EBCA6B, 1
    while width < WINDOW:
        h = h[width:] + h[:-width] * np.uint32(factor)
        factor, width = factor * factor & 0xFFFFFFFF, 2 * width
    h *= np.uint32(0xC2B2AE35)
    inner = np.flatnonzero(h >> np.uint32(32 - CHUNK_BITS) == 0) + WINDOW
    return [0, *inner[inner < len(text)].tolist(), len(text)]


def encode_chunk(coder: Codec, chunk: str) -> tuple[str, bytes, str] | None:
    """The chunk's text before the first place where a token must start, the
    ids up to the last such place, and the text after it; None without one."""
    first = _PLACE.search(chunk)
    if first is None:
        return None
    last = chunk.rfind(" ")
    while not _PLACE.match(chunk, last):
        last = chunk.rfind(" ", 0, last)
    return chunk[:first.start()], coder.encode(chunk[first.start():last]).tobytes(), chunk[last:]


def encode_text(coder: Codec, text: str, known: dict) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers.  ``known``
    keeps encoded chunks from call to call."""
    if any(s in text for s in coder.specials):
        return coder.encode(text).tobytes()
    out, open_text, places = [], "", cuts(text)
    for start, end in zip(places, places[1:]):
        chunk = text[start:end]
        if chunk not in known:
            known[chunk] = encode_chunk(coder, chunk)
        if known[chunk] is None:
            open_text += chunk
        else:
            head, ids, tail = known[chunk]
            out += [coder.encode(open_text + head).tobytes(), ids]
            open_text = tail
    return b"".join([*out, coder.encode(open_text).tobytes()])


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every whole ``text`` of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id`` and ``ids``, the token ids as little-endian unsigned
    32-bit integers in one binary value.  A null or empty text has no ids.
    Repeated rows and null ids of documents are kept as they are."""
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        read_definition(tokenizer_path or default_file("byte_bpe_50k.json")))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(1).compress
        for part in slices(batches, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            keys = []
            for text in texts:
                places = cuts(text)
                keys.append(min(xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(places, places[1:])) >> 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(keys, pa.int64()), pa.array([pack(t.encode()) for t in texts])],
                names=["doc_id", "key", "packed"])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, unpack, known = codec(definition.value), zstandard.ZstdDecompressor().decompress, {}
        size = 0
        for part in slices(batches, "packed"):
            ids = []
            for packed in part.column("packed").to_pylist():
                text = unpack(packed).decode()
                size += len(text)
                if size > REMEMBERED:
                    known.clear()
                    size = len(text)
                ids.append(encode_text(coder, text, known))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())],
                                             names=["doc_id", "ids"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    near = (docs.select("doc_id", "text").mapInArrow(keyed, f"doc_id {id_type}, key long, packed binary")
            .repartitionByRange("key", "doc_id").sortWithinPartitions("key"))
    return near.select("doc_id", "packed").mapInArrow(encoded, f"doc_id {id_type}, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Turn the column ``ids`` of ``encode_documents`` back into ``text``; the
    ids stay.  Special tokens are kept; null ids give an empty text."""
    spark = encoded.sparkSession
    definition = spark.sparkContext.broadcast(
        read_definition(tokenizer_path or default_file("byte_bpe_50k.json")))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(definition.value)
        for part in slices(batches, "ids"):
            texts = [coder.decode(np.frombuffer(i or b"", np.uint32)) for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "text"])

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {id_type}, ids binary, text string")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of tokens and the digests of its ids and of the
    text decoded from them, to compare encodings between runs and libraries."""
    both = decode_documents(encode_documents(read_table(spark, data_dir, "documents")))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
