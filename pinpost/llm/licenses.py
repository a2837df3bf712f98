"""Licence notices in texts, found through their rarest words.

The notices below are indexed by word and position.  How rare a word is comes
from counting, over all documents, in how many it stands.  A text is looked up by
the rarest words of each notice that it holds.  Every place of such a word, less
its position in the notice, is a place where the notice may start; places that
further rare words confirm are compared word by word.  A label is given where
the notice's key phrase stands in full.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from pinpost.llm.batches import append_columns, read_table, slices
from pinpost.session import ship_package

# Phrases whose every place is reported, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices as they are usually written: label, key phrase, and the words around it.
NOTICES = [
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("gpl-3", "gnu general public license version 3",
     "this work is licensed under the gnu general public license version 3"),
    ("gpl-2", "gnu general public license version 2",
     "this work is licensed under the gnu general public license version 2"),
    # File headers; "either" stands where later versions may be used too.
    *((f"gpl-{n}", f"gnu general public license as published by the free software foundation {either}version {n}",
       "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
       f"license as published by the free software foundation {either}version {n} of the license"
       + (" or at your option any later version" if either else ""))
      for n in (3, 2) for either in ("either ", "")),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    ("agpl-3", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met"),
    ("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
    # Named in a few words.
    ("apache-2", "apache license 2", "licensed under the apache license 2 0"),
    ("bsd-2", "bsd 2 clause", "bsd 2 clause license"),
    ("bsd-2", "2 clause bsd", "2 clause bsd license"),
    ("bsd-3", "bsd 3 clause", "bsd 3 clause license"),
    ("bsd-3", "3 clause bsd", "3 clause bsd license"),
    ("cc-by", "creative commons attribution 4", "licensed under creative commons attribution 4 0 international"),
    ("cc-by", "creative commons attribution 3", "licensed under creative commons attribution 3 0"),
    ("cc-by-sa", "creative commons attribution sharealike", "licensed under creative commons attribution sharealike 4 0 international"),
    ("cc-by-nc", "creative commons attribution noncommercial", "licensed under creative commons attribution noncommercial 4 0 international"),
    ("cc-by-nd", "creative commons attribution noderivatives", "licensed under creative commons attribution noderivatives 4 0 international"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0 universal public domain dedication"),
    ("unlicense", "the unlicense", "released under the unlicense"),
]
# Standard identifiers as they stand in source files, and their labels.
IDENTIFIERS = {
    "MIT": "mit", "Apache-2.0": "apache-2", "GPL-2.0": "gpl-2", "GPL-3.0": "gpl-3", "LGPL-2.1": "lgpl", "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl-3", "BSD-2-Clause": "bsd-2", "BSD-3-Clause": "bsd-3", "MPL-2.0": "mpl-2", "ISC": "isc", "Unlicense": "unlicense",
    "CC0-1.0": "cc0", "CC-BY-4.0": "cc-by", "CC-BY-SA-4.0": "cc-by-sa", "CC-BY-NC-4.0": "cc-by-nc",
}
# Rare words of a notice that have to stand at their places.
RARE_WORDS = 3

# Letters and digits are kept, A-Z in lower case; other ASCII characters separate words.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of ``text``: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.encode().translate(_TO_WORDS).split()


def _phrase(text: str) -> str:
    return b" ".join(words_of(text)).decode()


NOTICES += [(label, line, line) for name, label in IDENTIFIERS.items() for line in [_phrase(f"SPDX-License-Identifier: {name}")]]


class NoticeIndex:
    """Licence notices by their rarest words."""

    def __init__(self, rarity: dict[bytes, float], notices: list[tuple[str, str, str]] = NOTICES):
        self.entries = []  # words, (position, word) of the rare ones, key phrase, its position, label, reported
        for phrase, label in PHRASES.items():
            self._add(phrase, phrase, label, True, rarity)
        for label, key, notice in notices:
            self._add(_phrase(notice), _phrase(key), label, False, rarity)
        self.anchors: dict[bytes, list[int]] = {}
        for i, entry in enumerate(self.entries):
            self.anchors.setdefault(entry[1][0][1], []).append(i)

    def _add(self, notice: str, key: str, label: str, reported: bool, rarity: dict[bytes, float]) -> None:
        words, phrase = notice.encode().split(), key.encode().split()
        at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
        rare = sorted(((i, words[i]) for i in range(at, at + len(phrase))), key=lambda x: (-rarity.get(x[1], 0), x[0]))
        self.entries.append((words, rare[:RARE_WORDS], phrase, at, label, reported))

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], set[str], float]:
        """All (start, label) of the reported phrases, all labels, and the largest
        share of a labelled notice's words that stand at their places."""
        places, labels, score = [], set(), 0.0
        for anchor in self.anchors.keys() & set(words):
            at = -1
            try:
                while True:
                    at = words.index(anchor, at + 1)
                    for i in self.anchors[anchor]:
                        notice, rare, phrase, key_at, label, reported = self.entries[i]
                        start = at - rare[0][0]
                        first = start + key_at
                        if first < 0 or first + len(phrase) > len(words):
                            continue
                        if any(words[start + p] != w for p, w in rare[1:]) or words[first:first + len(phrase)] != phrase:
                            continue
                        labels.add(label)
                        if reported:
                            places.append((first, label))
                        else:
                            own = words[max(0, start):start + len(notice)]
                            hits = sum(a == b for a, b in zip(own, notice[max(0, -start):]))
                            score = max(score, hits / len(notice))
            except ValueError:
                pass
        if labels and not score:
            score = 0.5
        return sorted(places), labels, score


def notice_word_rarity(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> dict[bytes, float]:
    """The inverse document frequency of every word of the notices, counted
    over all texts."""
    ship_package(docs.sparkSession)
    vocabulary = frozenset(w for text in [*PHRASES, *(n for _, _, n in notices)] for w in words_of(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for part in slices(batches, "text"):
            for text in part.column("text").to_pylist():
                found[b""] += 1
                found.update(vocabulary.intersection(words_of(text or "")))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())],
                                         names=["word", "n"])

    counts = {bytes(r[0]): r[1] for r in docs.select("text").mapInArrow(count, "word binary, n long")
              .groupBy("word").agg(F.sum("n")).collect()}
    total = counts.get(b"", 0)
    return {w: math.log((1 + total) / (1 + counts.get(w, 0))) for w in vocabulary}


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """``docs`` with what its whole ``text`` says about licences.

    ``notices`` are the ones to look for: label, key phrase, and the usual text around it.

    New columns: ``n_words``; ``places``, an array of (start, label) of every place
    of a reported phrase, words counted from 0; ``labels``, sorted; and ``score``, 0
    without a notice and up to 1 for one that stands there word for word.  A null
    text is empty.  Columns of these names are replaced."""
    index = NoticeIndex(notice_word_rarity(docs, notices), notices)
    place = StructType([StructField("start", LongType()), StructField("label", StringType())])
    fields = [StructField("n_words", LongType()), StructField("places", ArrayType(place)),
              StructField("labels", ArrayType(StringType())), StructField("score", DoubleType())]

    def scan(texts: list[str]) -> list[list]:
        out = []
        for text in texts:
            words = words_of(text)
            places, labels, score = index.scan(words)
            out.append((len(words), [{"start": s, "label": n} for s, n in places], sorted(labels), score))
        return list(zip(*out)) if out else [[], [], [], []]

    return append_columns(docs, "text", fields, scan)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the licence labels, how many places name a licence in the
    reported phrases, and where the first and last of them are."""
    found = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    starts = F.col("places.start")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
