"""Spelling variants in a corpus: words that differ by one inserted, deleted or
replaced character, and the frequent form that a rare one stands for.

Two such words share everything before the difference and everything after it.  So
each word is listed under its first half and under its last half, and near words
meet under one of them.  Words under a very common half are listed again under more
of their characters, half of the open middle at a time, until every group is small.

Within a group the open middles are held in a position index: for each position and
letter, the bits of the words with that letter there.  A word is compared with the
whole group at once, letter by letter, in two sets of bits: words without a
difference so far and words with one.  An inserted letter shifts the positions that
follow by one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.llm.batches import slices
from pinpost.operators.skew import lookup
from pinpost.session import ship_package, write_and_read

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2
# A form is this many times as frequent as its variant.
DOMINANCE = 10
# Larger groups are divided.  Groups with a single open position hold no more words than
# there are letters for it and for one inserted letter.
GROUP_SIZE = 2_048
# Words whose results are held at once by a task.
HELD = 100_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all texts: runs of Latin letters with A to Z in
    lower case.  Counts are added up within each task before the shuffle."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for part in slices([batch], "text"):
                for text in part.column("text").to_pylist():
                    # Lower-casing bytes changes A to Z alone.
                    found.update(LETTERS.findall((text or "").encode().lower().decode()))
                if len(found) > HELD:
                    yield from _rows(found)
                    found.clear()
        yield from _rows(found)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _rows(found: Counter) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())],
                                     names=["word", "n"])


def near_in_group(words: list[str], short: int, head: int, tail: int) -> Iterator[tuple[int, int]]:
    """Index pairs of the words that differ by one character, each pair once from
    either side: (i, j) and (j, i).

    All words share their first ``head`` and last ``tail`` characters and have ``short``
    characters or one more.  Pairs of two longer words are left to their own group, and pairs whose
    difference can also stand within the last ``tail`` characters to the group that shares more
    of the start."""
    at: dict[tuple[int, str], int] = defaultdict(int)
    sizes = [0, 0]
    middles = [w[head:len(w) - tail] for w in words]
    for i, (word, middle) in enumerate(zip(words, middles)):
        sizes[len(word) - short] |= 1 << i
        for place in enumerate(middle):
            at[place] |= 1 << i
    everyone = (1 << len(words)) - 1
    for i, (word, middle) in enumerate(zip(words, middles)):
        if len(word) > short:
            continue
        same, replaced, inserted = everyone, 0, 0  # no difference so far, and one difference
        for j, letter in enumerate(middle):
            here = at.get((j, letter), 0)
            replaced = replaced & here | same & ~here
            inserted = (inserted | same) & at.get((j + 1, letter), 0)
            same &= here
        found = replaced & sizes[0] | (inserted | same) & sizes[1]
        while found:
            j = (found & -found).bit_length() - 1
            found &= found - 1
            other = words[j]
            if tail and other.startswith(word[:short - tail]):
                continue
            yield i, j
            if len(other) > short:
                yield j, i


def _divide(words: DataFrame) -> DataFrame:
    """List every word under half of its open middle more: at its start and at its end."""
    cut = F.col("head") + F.floor((F.col("short") - F.col("head") - F.col("tail")) / 2).cast("int")
    part = F.explode(F.array(F.struct(cut.alias("head"), F.col("tail").alias("tail")),
                             F.struct(F.col("head").alias("head"), (F.col("short") - cut).alias("tail"))))
    key = F.concat_ws(" ", "short", "part.head", "part.tail", F.expr("substring(word, 1, part.head)"),
                      F.expr("right(word, part.tail)"))
    return (words.withColumn("part", part)
            .select("word", "n", "short", "part.head", "part.tail", key.alias("key")))


def near_words(vocabulary: DataFrame, group_size: int = GROUP_SIZE) -> DataFrame:
    """Per ``word`` of ``vocabulary`` (distinct ``word``, count ``n``) with any near words: their
    number ``n_near``, and ``near`` and ``near_n``, the most frequent of them and its count; of
    several the first in code-point order."""
    ship_package(vocabulary.sparkSession)
    length = F.char_length("word")
    # Each word meets those of its own length and those one shorter.
    todo = _divide(vocabulary.withColumn("short", F.explode(F.array(length, length - 1)))
                   .select("word", "n", "short", F.lit(0).alias("head"), F.lit(0).alias("tail")))
    ready = []
    while True:
        todo = write_and_read(todo, "listed-words")
        large = (todo.groupBy("key", (F.col("short") - F.col("head") - F.col("tail")).alias("open")).count()
                 .where((F.col("count") > group_size) & (F.col("open") > 1)).select("key", F.lit(True).alias("large")))
        large = write_and_read(large, "large-groups")
        if large.isEmpty():
            break
        split = todo.join(large, "key", "left")
        ready.append(split.where("large is null").drop("large"))
        todo = _divide(split.where("large"))
    for part in ready:
        todo = todo.unionByName(part)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[str, tuple[int, int, str]] = {}
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("key", "word", "n", "short", "head", "tail"))))
        for _, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)
            words = [r[1] for r in group]
            if len(group) == 1 or not any(len(w) == group[0][3] for w in words):
                continue
            for i, j in near_in_group(words, *group[0][3:]):
                known = best.get(words[i])
                offer = (-group[j][2], words[j])
                best[words[i]] = (known[0] + 1, *min(known[1:], offer)) if known else (1, *offer)
            if len(best) > HELD:
                yield _found(best)
                best.clear()
        yield _found(best)

    found = (todo.select("key", "word", "n", "short", "head", "tail").repartition("key").sortWithinPartitions("key")
             .mapInArrow(compare, "word string, n_near long, minus_n long, near string"))
    first = F.min(F.struct("minus_n", "near"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("first"))
            .select("word", "n_near", F.col("first.near").alias("near"), (-F.col("first.minus_n")).alias("near_n")))


def _found(best: dict[str, tuple[int, int, str]]) -> pa.RecordBatch:
    counts, minus, near = zip(*best.values()) if best else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(best), pa.string()), pa.array(counts, pa.int64()), pa.array(minus, pa.int64()),
                                       pa.array(near, pa.string())], names=["word", "n_near", "minus_n", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last form reached from it.  Each form is DOMINANCE times as frequent as
    the one before, so chains are short; every round doubles the steps taken."""
    roots = write_and_read(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        hop = write_and_read(lookup(roots, further, "root"), "roots")
        if hop.where("next is not null").isEmpty():
            return roots
        roots = hop.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """The words of all ``text`` columns with at least ``least_length`` letters and
    ``least_count`` occurrences, one row each.

    ``n`` is the word's count and ``n_near`` its number of near words.  ``form`` is the most
    frequent near word if that has at least ``dominance`` times the word's count, with its
    count ``form_n``; both are null otherwise.  ``root`` is the last form reached from
    the word, or the word itself.  Null and empty texts have no words, repeated rows count, and
    other columns are ignored."""
    counted = word_counts(docs).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    vocabulary = write_and_read(counted, "vocabulary")
    near = near_words(vocabulary)
    formed = F.col("near_n") >= dominance * F.col("n")
    words = write_and_read(vocabulary.join(near, "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("near_n")).alias("form_n")), "variants")
    roots = _roots(words.where("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
