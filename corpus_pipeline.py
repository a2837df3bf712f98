"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last
return documents, with the columns they came with.  The classifiers are trained
on the labelled documents of ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinpost.llm import packing, private_data, quality, simhash, toxicity
from pinpost.llm.batches import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, quality.train_quality(spark, data_dir))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier finds toxic."""
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(spark, data_dir))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def hide_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data, and count the characters again."""
    hidden = private_data.replace_private_data(docs, spark.conf.get("pinpost.surrogate.key", private_data.SAMPLE_KEY), report=False)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near duplicates", keep_distinct),
    ("private data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``.  What a stage returns is
    written to the shared folder and read again by the next one."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
