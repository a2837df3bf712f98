"""Labelled documents for training the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm.batches import read_table

# Every third document, by a checksum of its id, is kept for measuring accuracy.
FOLDS, HELD_OUT = 3, 1


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == HELD_OUT


def training_texts(spark: SparkSession, data_dir: str, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``most`` labelled documents that
    are not held out, picked by a hash of their ids."""
    labels = (read_table(spark, data_dir, "labels").where(F.col(label).isin(0, 1) & ~held_out())
              .select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.join(F.broadcast(labels), "doc_id").select("text", "label")
