"""Secrets in texts: values of known form, and any others that look random.

Keys and tokens are drawn at random, words and identifiers are not.  Every long run
of letters, digits and code signs gets an encoding (hexadecimal, base 32, 36, 62 or
64) from the characters in it, and three tests measure how far it is from random
symbols of that encoding:

* a chi-squared test of how evenly the alphabet is used,
* a runs test of how often the lower and upper half of the alphabet alternate,
* the correlation of each symbol with the next.

The three add up to one figure.  For ordinary text it grows with the length, so the
p-value is the chance that ordinary text of this length looks as random as the run
does: a short run has to be nearly perfect, and no run is short enough to pass by
its length alone.  The Benjamini-Hochberg rule then picks the limit for each range of
lengths over all documents, so that at most FALSE_SHARE of the runs reported there
are expected to be ordinary text.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from pinpost.llm.batches import append_columns, read_table, slices
from pinpost.session import ship_package

# Secrets of known form, in the order in which spans with one start are listed.
ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

LEAST_LENGTH = 16
FALSE_SHARE = 0.01
# Ordinary text departs from random symbols by at least this much a character.
ORDINARY = 1.0
BINS = 8
# p-values are counted in steps of a quarter power of ten.
STEPS, LAST_STEP = 4, 80

_RUN = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % LEAST_LENGTH)
_PART = re.compile(r"[A-Za-z0-9]{%d,}" % LEAST_LENGTH)
_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"


class Encoding:
    """An alphabet in order, with the expected share of each of its BINS parts."""

    def __init__(self, symbols: str):
        self.symbols, self.size = frozenset(symbols), len(symbols)
        self.rank = np.full(128, -1)
        self.rank[np.frombuffer(symbols.encode(), np.uint8)] = np.arange(self.size)
        self.share = np.bincount(np.arange(self.size) * BINS // self.size, minlength=BINS) / self.size


# Tried in this order: the first that holds all characters of a run is its encoding.
ENCODINGS = [Encoding(s) for s in (_DIGITS + "abcdef", _DIGITS + "ABCDEF", _UPPER + "234567", _DIGITS + _LOWER, _DIGITS + _UPPER,
                                   _UPPER + _LOWER + _DIGITS, _UPPER + _LOWER + _DIGITS + "+/", _UPPER + _LOWER + _DIGITS + "-_")]


def encoding_of(run: str) -> Encoding | None:
    """The smallest encoding with all characters of ``run``; none for plain numbers
    and for words, which hold no digit and only one case."""
    used = set(run)
    if used <= set(_DIGITS) or used <= set(_LOWER) or used <= set(_UPPER) or run.istitle() and run.isalpha():
        return None
    return next((e for e in ENCODINGS if used <= e.symbols), None)


def distance_from_random(run: str, encoding: Encoding) -> float:
    """The three tests added up; BINS + 1 on average for random symbols."""
    rank, n = encoding.rank[np.frombuffer(run.encode(), np.uint8)], len(run)
    expected = n * encoding.share
    even = (((np.bincount(rank * BINS // encoding.size, minlength=BINS) - expected) ** 2) / expected).sum()
    high = rank * 2 >= encoding.size
    changes = ((high[1:] != high[:-1]).sum() - (n - 1) / 2) ** 2 / ((n - 1) / 4)
    off = rank - (encoding.size - 1) / 2
    serial = (off[1:] @ off[:-1]) ** 2 / ((n - 1) * ((encoding.size ** 2 - 1) / 12) ** 2)
    return float(even + changes + serial)


def ordinary_chance(distance: float, length: int) -> float:
    """The chance that ordinary text of ``length`` comes as close to random symbols:
    the lower tail of a noncentral chi-squared distribution, by Sankaran's approximation."""
    k, far = BINS + 1, ORDINARY * length
    h = 1 - 2 * (k + far) * (k + 3 * far) / (3 * (k + 2 * far) ** 2)
    p = (k + 2 * far) / (k + far) ** 2
    m = (h - 1) * (1 - 3 * h)
    middle = 1 + h * p * (h - 1 - 0.5 * (2 - h) * m * p)
    z = ((distance / (k + far)) ** h - middle) / (h * math.sqrt(2 * p) * (1 + 0.5 * m * p))
    return 0.5 * math.erfc(-z / math.sqrt(2))


def tested_runs(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, length range, p-value step) of every run that has an encoding.  A
    run with none is tested in parts between its signs, as in paths and addresses."""
    for run in _RUN.finditer(text):
        found = [run] if encoding_of(run[0]) else _PART.finditer(text, *run.span())
        for part in found:
            encoding = encoding_of(part[0])
            if encoding:
                length = len(part[0])
                chance = ordinary_chance(distance_from_random(part[0], encoding), length)
                step = LAST_STEP if chance <= 10.0 ** (-LAST_STEP / STEPS) else int(-STEPS * math.log10(chance))
                yield *part.span(), int(2 * math.log2(length)), step


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets of known form; kinds count from 0 in KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), kind, m.end()) for kind, form in ((1, ACCESS_KEY), (2, HEXADECIMAL)) for m in form.finditer(text)]
    return found


def least_steps(counts: dict[tuple[int, int], int], false_share: float = FALSE_SHARE) -> dict[int, int]:
    """For each length range the p-value step from which runs are reported, given how
    many runs have each (range, step): the widest at which the expected number of
    ordinary runs is at most ``false_share`` of those reported.  Ranges without one are left out."""
    limits: dict[int, int] = {}
    for band in {b for b, _ in counts}:
        own = {step: n for (b, step), n in counts.items() if b == band}
        total, reported = sum(own.values()), 0
        for step in sorted(own, reverse=True):
            reported += own[step]
            if total * 10.0 ** (-step / STEPS) <= false_share * reported:
                limits[band] = step
    return limits


def count_runs(docs: DataFrame) -> dict[tuple[int, int], int]:
    """How many tested runs of all texts have each (length range, p-value step).  There
    are at most 81 steps and two ranges for each doubling of the length."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices([batch], "text"):
                for text in part.column("text").to_pylist():
                    found.update(run[2:] for run in tested_runs(text or ""))
        bands, steps = zip(*found) if found else ([], [])
        yield pa.RecordBatch.from_arrays([pa.array(bands, pa.int32()), pa.array(steps, pa.int32()),
                                          pa.array(list(found.values()), pa.int64())], names=["band", "step", "n"])

    rows = docs.select("text").mapInArrow(count, "band int, step int, n long").groupBy("band", "step").agg(F.sum("n")).collect()
    return {(r[0], r[1]): r[2] for r in rows}


def scan_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with a new column ``secrets``: the (kind, start, end) of every secret in
    the whole ``text``, in characters from 0, the end left out.

    Secrets of known form are always listed.  Of the kind ``random`` are runs that pass the
    tests and don't lie within one of these.  Spans are sorted by start, then by kind in
    the order of KINDS.  A null or empty text has none, rows are kept whatever their
    other columns hold, and an existing column ``secrets`` is replaced."""
    limits = least_steps(count_runs(docs), false_share)
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])

    def scan(texts: list[str]) -> list[list]:
        out = []
        for text in texts:
            found = known_forms(text)
            starts = sorted(f[0] for f in found)
            reach = list(accumulate((f[2] for f in sorted(found)), max))
            for start, end, band, step in tested_runs(text):
                before = bisect_right(starts, start)
                if step >= limits.get(band, LAST_STEP + 1) and not (before and reach[before - 1] >= end):
                    found.append((start, 3, end))
            out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found)])
        return [out]

    return append_columns(docs, "text", [StructField("secrets", ArrayType(span))], scan)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places,
    and the places of all secrets as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
