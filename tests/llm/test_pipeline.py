"""Each stage of the corpus pipeline on documents that it has to change or keep."""

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pinpost.llm.tokenizer import default_file
from tests.conftest import data_root


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Documents with one more column, whose name a stage uses itself."""
    return spark.read.parquet(f"{sf001}/documents.parquet").withColumn("replaced", F.lit(7)).cache()


@pytest.mark.parametrize("stage, label, rejected", [("quality", "quality", 0), ("toxicity", "toxic", 1)])
def test_filters_drop_what_the_labels_reject_and_little_else(spark, stage, label, rejected):
    folder = f"{data_root()}/sf0.1"  # a few hundred labels are too few to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert kept.schema == docs.schema
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    counts = labels.join(docs.select("doc_id"), "doc_id").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    good, bad = (counts.where(condition).agg(F.count("kept") / F.count("*")).first()[0]
                 for condition in (F.col("label") != rejected, F.col("label") == rejected))
    assert good >= 0.98 and bad <= 0.1


def test_one_document_of_each_group_stays(spark, docs, sf001):
    kept = dict(corpus_pipeline.STAGES)["near duplicates"](spark, docs, sf001)
    texts = lambda df: df.select(F.coalesce("text", F.lit("")).alias("t"))
    assert kept.schema == docs.schema and kept.count() == texts(kept).distinct().count() < docs.count()


def test_private_data_goes_and_other_columns_stay(spark, docs, sf001):
    # Made-up documents.
    rows = docs.limit(1).select(*[F.lit("write to joe@example.com").alias(c) if c == "text" else c for c in docs.columns]).union(docs.limit(20))
    new = dict(corpus_pipeline.STAGES)["private data"](spark, rows, sf001)
    assert new.columns == docs.columns and {r.replaced for r in new.collect()} == {7}
    assert new.where("text like '%joe@%'").isEmpty() and new.where("text like 'write to ___@_______.com'").count() == 1


def test_packing_keeps_all_tokens(spark, docs, sf001):
    plain, some = Tokenizer.from_file(default_file("word_bpe_49k.json")), docs.limit(50)
    pieces = dict(corpus_pipeline.STAGES)["packing"](spark, some, sf001)
    want = sum(len(plain.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in some.collect())
    assert pieces.agg(F.sum("length")).first()[0] == want
