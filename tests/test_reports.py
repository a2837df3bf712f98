"""Reports over a small enriched table with hand-computed figures."""

import pytest

from pinpost.operators import reports
from pinpost.schemas import ENRICHED

# A made-up enriched table with hand-computed figures.
ROWS = [
    (51.1, 0.1, "A", "X", "D1", "H1", 10.0),
    (51.2, 0.2, "A", "X", "D1", "H1", 20.0),
    (51.3, 0.3, "A", "X", "D1", "H1", 30.0),
    (51.4, 0.4, "B", "X", 'Town, "Old"', "H1", 40.0),
    (51.5, 0.5, "C", "Y", "Môn", "H2", 50.0),
    (51.6, 0.6, "D", None, None, None, None),
    (51.7, 0.7, None, None, None, None, None),
    (None, None, None, None, None, None, None),
]


@pytest.fixture()
def table(spark):
    return spark.createDataFrame(ROWS, ENRICHED)


def test_counts_and_top(table):
    assert reports.row_count(table).first()["count"] == 8
    freq = sorted(tuple(r) for r in reports.postcode_frequency(table).collect())
    assert freq == [("A", 3), ("B", 1), ("C", 1), ("D", 1)]
    assert [tuple(r) for r in reports.top_postcodes(table, 2).collect()] == [("A", 3), ("B", 1)]


def test_quality_stats(table):
    row = tuple(reports.quality_stats(table).first())
    assert row == (8, 2, 6, 25.0, 75.0, 4, 30.0, 15.81)


def test_null_reports(table):
    assert tuple(reports.null_counts(table).first()) == (2, 3, 1, 1)
    assert tuple(reports.null_percentages(table).first()) == (25.0, 37.5, 12.5, 12.5)
    assert tuple(reports.coverage_summary(table).first()) == (25.0, 37.5, 4, 30.0)


def test_preview_orders_with_nulls_last(table):
    got = [r.latitude for r in reports.preview_rows(table, ["latitude"], 5).collect()]
    assert got == [51.1, 51.2, 51.3, 51.4, 51.5]


def test_long_and_series(table):
    stats = reports.quality_stats(table)
    long = [tuple(r) for r in reports.quality_stats_long(stats).collect()]
    assert long[0] == ("total_records", 8.0) and long[-1] == ("std_distance", 15.81) and len(long) == 8
    series = [tuple(r) for r in reports.quality_series(stats).collect()]
    assert series == [("coverage", "valid", 75.0), ("coverage", "null", 25.0), ("distance", "mean", 30.0),
                      ("distance", "stddev", 15.81)]


def test_empty_and_single_distance(spark):
    empty = spark.createDataFrame([], ENRICHED)
    assert tuple(reports.quality_stats(empty).first()) == (0, 0, 0, None, None, 0, None, None)
    assert tuple(reports.null_percentages(empty).first()) == (None, None, None, None)
    one = spark.createDataFrame([(1.0, 1.0, "A", None, None, None, 12.345)], ENRICHED)
    assert tuple(reports.quality_stats(one).first())[-2:] == (12.35, None)


def test_shares_round_separately(spark):
    rows = [(0.0, 0.0, None if i < 201 else "P", None, None, None, None) for i in range(20000)]
    stats = reports.quality_stats(spark.createDataFrame(rows, ENRICHED)).first()
    assert (stats.pct_null_postcode, stats.pct_valid_postcode) == (1.01, 99.0)
    half = [(0.0, 0.0, None if i < 1 else "P", None, None, None, None) for i in range(8)]
    assert reports.quality_stats(spark.createDataFrame(half, ENRICHED)).first().pct_null_postcode == 12.5
    third = [(0.0, 0.0, None if i < 1 else "P", None, None, None, None) for i in range(3)]
    assert reports.quality_stats(spark.createDataFrame(third, ENRICHED)).first().pct_null_postcode == 33.33


def test_grouped_quality(table):
    by = {r["nhs_ha"]: r["total_records"] for r in reports.quality_stats(table, by=["nhs_ha"]).collect()}
    assert by == {"H1": 4, "H2": 1, None: 3}


def test_shares_are_exact_for_very_large_counts(spark):
    from pinpost.functions.rounding import pct2

    counts = spark.createDataFrame([(1_012_450_164_667, 1_043_058_527_691), (1, 0)], "part long, whole long")
    assert [r[0] for r in counts.select(pct2("part", "whole")).collect()] == [97.07, None]
