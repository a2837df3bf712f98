"""Connected components and the join that splits heavy keys."""

import random

from pinpost.operators.components import connected_components
from pinpost.operators.skew import lookup


def test_components_of_a_chain_a_star_and_loners(spark):
    order = list(range(100, 1100))
    random.Random(3).shuffle(order)
    edges = list(zip(order, order[1:])) + [(5, i) for i in range(6, 40)] + [(50, 50)]
    vertices = spark.createDataFrame([(i,) for i in [*order, *range(5, 40), 50, 51]], "id long")
    found = connected_components(vertices, spark.createDataFrame(edges, "src long, dst long"))
    want = {i: 100 for i in order} | {i: 5 for i in range(5, 40)} | {50: 50, 51: 51}
    assert {r.id: r.label for r in found.collect()} == want


def test_no_vertices(spark):
    empty = spark.createDataFrame([], "id long")
    assert connected_components(empty, spark.createDataFrame([], "src long, dst long")).count() == 0


def test_lookup_keeps_rows_with_heavy_missing_and_null_keys(spark):
    keys = ["busy"] * 900 + [f"k{i}" for i in range(600)] + [None, None, "absent"]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "n int, k string")
    table = spark.createDataFrame([("busy", 1), *((f"k{i}", i) for i in range(600))], "k string, v int")
    got = {r.n: r.v for r in lookup(rows, table, "k").collect()}
    assert got == {i: 1 if k == "busy" else int(k[1:]) if k and k[0] == "k" else None for i, k in enumerate(keys)}


def test_lookup_reads_the_table_once_for_heavy_and_once_for_other_keys(spark, scratch):
    spark.createDataFrame([("busy", 1)], "k string, v int").write.parquet(f"{scratch}/table")
    rows = spark.createDataFrame([(1, "busy")], "n int, k string")
    plan = lookup(rows, spark.read.parquet(f"{scratch}/table"), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 2
