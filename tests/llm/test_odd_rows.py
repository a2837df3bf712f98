"""Every operator on odd rows: nulls in every column, empty and very long texts,
repeated rows, an empty table, and extra columns named like those the operators
make.  All texts and vectors are made up for the test."""

from collections import Counter

import numpy as np
import pytest

from pinpost.llm import (embedding_dedup, encoding, licenses, main_text, packing, private_data, quality, simhash,
                         toxicity, vector_search)

LONG = "a very long text, with commas and many words " * 20_000
ROWS = [(1, "some plain words here", 5), (1, "some plain words here", 5), (1, "another text under the same id", None),
        (2, None, None), (3, "", 0), (None, "a text without an id", 1), (None, None, None), (4, LONG, 2), (5, LONG, 3)]
# Names that the operators use for columns of their own.
TAKEN = ["id", "label", "fingerprint", "component_id", "_kept", "key", "packed", "section", "n_tokens", "curve", "ids",
         "score", "replaced", "places", "n_words", "labels", "_heavy", "src", "dst", "shard", "count", "place", "n"]


def _clashing(df):
    return df.selectExpr("*", *[f"extra as `{name}`" for name in TAKEN])


@pytest.fixture(scope="module")
def docs(spark):
    return _clashing(spark.createDataFrame(ROWS, "doc_id long, text string, extra int")).repartition(3)


@pytest.fixture(scope="module")
def trees():
    texts = [f"{'Good words stand here. ' * (i + 1)}" for i in range(20)] + ["$$ ## 11 " * (i + 1) for i in range(20)]
    return quality.fit_trees(np.array([quality.statistics(t) for t in texts]), np.repeat([1.0, 0.0], 20))


@pytest.fixture(scope="module")
def network():
    found = [toxicity.buckets(t) for t in ["nice calm words", "nasty awful words"] * 40]
    return toxicity.fit_network([b for b, _ in found], np.array([n for _, n in found]), np.tile([0.0, 1.0], 40))


def _ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_row_by_row_operators_keep_every_row_and_other_column(docs, trees, network):
    want = Counter(r[0] for r in ROWS)
    for out in (private_data.replace_private_data(docs, "k"), licenses.scan_licenses(docs),
                quality.score_quality(docs, trees), toxicity.score_toxicity(docs, network),
                main_text.extract_main_text(docs.withColumnRenamed("text", "html"))):
        assert _ids(out) == want
        assert sorted(out.columns) == sorted(set(out.columns)) and "extra" in out.columns
        assert out.where("doc_id = 4").select("extra").first()[0] == 2
    assert _ids(encoding.decode_documents(encoding.encode_documents(docs))) == want
    assert _ids(packing.pack_documents(docs).where("start = 0")) == want


def test_filters_keep_columns(docs, trees, network):
    for out in (quality.drop_low_quality(docs, trees), toxicity.drop_toxic(docs, network), simhash.drop_near_duplicates(docs)):
        assert out.schema == docs.schema
        assert out.count() <= len(ROWS)


def test_one_row_of_each_near_duplicate_group_stays(docs):
    texts = Counter(r.text or "" for r in simhash.drop_near_duplicates(docs).select("text").collect())
    assert texts == Counter({r[1] or "" for r in ROWS})


def test_empty_tables(docs, trees, network):
    none = docs.where("extra > 100")
    for out in (private_data.replace_private_data(none, "k"), licenses.scan_licenses(none), quality.score_quality(none, trees),
                toxicity.score_toxicity(none, network), main_text.extract_main_text(none, "text"),
                encoding.decode_documents(encoding.encode_documents(none)), packing.pack_documents(none),
                simhash.near_duplicate_groups(none), simhash.drop_near_duplicates(none)):
        assert out.count() == 0


def test_vectors_with_odd_rows(spark):
    up, side = [1.0, 0.0, 0.5], [0.0, 1.0, 0.0]
    rows = [(1, up, 1), (2, up, 1), (3, side, None), (4, None, 1), (5, [], 1), (6, [1.0, None, 0.0], 1), (None, up, 1),
            (None, [0.3, -1.0, 9.0], 1), (3, side, None), (7, [float("inf"), 0.0, 0.0], 1), (8, [1.0, 2.0], 1), (9, [-0.0, 0.0, 0.0], 1)]
    vectors = _clashing(spark.createDataFrame(rows, "vec_id long, embedding array<double>, extra int"))
    groups = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(vectors).collect()
              if r.vec_id is not None}
    assert groups == {1: (1, 1), 2: (1, 1), 3: (1, 3)} | {i: (0, i) for i in range(4, 10)}
    found = [(r.query_id, r["rank"], r.vec_id, r.score) for r in vector_search.top_products(vectors, vectors.where("vec_id = 1")).collect()]
    assert sorted(found) == [(1, 1, 2, 256 * 256 + 128 * 128), (1, 2, 3, 0), (1, 3, 9, 0)]
    none = vectors.where("extra > 100")
    assert embedding_dedup.near_duplicate_vectors(none).count() == vector_search.top_products(none, none).count() == 0
