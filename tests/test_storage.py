"""CSV folders and stored tables round-trip their rows."""

import pytest
from pyspark.sql import functions as F

from pinpost.schemas import ENRICHED, QUALITY_STATS, TOP_POSTCODES
from pinpost.sources.files import read_csv, replace_table, scan_points_csv, write_csv

# Made-up rows with awkward text for the round trip.
TRICKY = [
    (51.5, -0.0, "A 1", "Town, \"Old\"", " edge ", "Môn-y-ĉ", 12.5),
    (1e-7, 179.999999, "", "", "tab\tinside", "quote \"\" twice", 0.0),
    (None, None, None, None, None, None, None),
    (-90.0, 180.0, "Z", "x,y,z", "  ", "ÄÖÜ", 99.99999999999999),
]


def test_csv_round_trip_keeps_text_nulls_and_doubles(spark, scratch):
    df = spark.createDataFrame(TRICKY, ENRICHED)
    path = f"{scratch}/out.csv"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)  # an existing folder is never removed unasked
    write_csv(df, path, replace=True)  # replacing, not appending
    back = read_csv(spark, path, ENRICHED).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(TRICKY, key=repr)


def test_single_file_report(spark, scratch):
    import glob

    df = spark.createDataFrame([("A", 3), ("B", 1)], TOP_POSTCODES).repartition(4)
    write_csv(df, f"{scratch}/top.csv", single_file=True)
    assert len(glob.glob(f"{scratch}/top.csv/part-*")) == 1
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/top.csv", TOP_POSTCODES).collect())) == [("A", 3), ("B", 1)]


def test_read_rejects_swapped_header(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "longitude int, latitude int")
    write_csv(df, f"{scratch}/swapped.csv")
    schema = "latitude int, longitude int"
    with pytest.raises(Exception):
        spark.read.schema(schema).option("header", True).option("enforceSchema", False) \
            .csv(f"{scratch}/swapped.csv").collect()


def test_replace_table_never_appends(spark, scratch):
    first = spark.createDataFrame(TRICKY, ENRICHED)
    second = spark.createDataFrame([(1.0, 2.0, "Q", None, None, None, 3.0)], ENRICHED)
    replace_table(first, "case_enriched", f"{scratch}/t")
    back = replace_table(second, "case_enriched", f"{scratch}/t")
    assert [tuple(r) for r in back.collect()] == [(1.0, 2.0, "Q", None, None, None, 3.0)]


def test_failed_write_raises(spark, scratch):
    bad = spark.range(3).select(F.lit("x").alias("latitude"), F.raise_error(F.lit("boom")).alias("oops"))
    with pytest.raises(Exception):
        replace_table(bad, "case_failing", f"{scratch}/f")


def test_quality_report_schema_reads_back(spark, scratch):
    row = [(8, 2, 6, 25.0, 75.0, 4, 30.0, None)]
    write_csv(spark.createDataFrame(row, QUALITY_STATS), f"{scratch}/q.csv", single_file=True)
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/q.csv", QUALITY_STATS).collect()] == row


def test_csv_run_writes_table_csv_and_reports(spark, scratch, sf0001):
    import glob

    from pinpost.plans.jobs import run_csv_enrichment

    # Made-up landed rows with a padded, mixed-case header.
    with open(f"{scratch}/in.csv", "w", encoding="utf-8") as fh:
        fh.write(" Lat ,LON,source\n51.471248,-0.013434,app\n51.471248,-0.013434,app\nabc,1,web\n95,0,web\n")
    stats = run_csv_enrichment(spark, f"{scratch}/in.csv", f"{sf0001}/postcode_centroids.parquet",
                               f"{scratch}/run", table="case_run").first()
    assert (stats.total_records, stats.valid_postcodes, stats.null_postcodes) == (2, 1, 1)
    assert spark.table("case_run").count() == 2
    for report in ("enriched_postcodes.csv", "top_postcodes.csv", "quality_stats.csv"):
        assert glob.glob(f"{scratch}/run/{report}/part-*")


def test_csv_keeps_line_breaks(spark, scratch):
    rows = [(1.0, 2.0, "A", "x", "two\nlines", None, 3.0)]
    write_csv(spark.createDataFrame(rows, ENRICHED), f"{scratch}/lines.csv")
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/lines.csv", ENRICHED).collect()] == rows


def made_up_files(folder, **texts):
    """CSV files that are made up for the tests."""
    import os

    os.makedirs(folder)
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_points_are_bound_by_each_files_own_header(spark, scratch):
    made_up_files(f"{scratch}/in", a='lat,lon,note\n1,2,"a\nb"\n', b=' LON ,Lat,extra\n2,1,""\n2,1,\n')
    got = {(r.lat, r.lon, r.note, r.extra) for r in scan_points_csv(spark, f"{scratch}/in").collect()}
    assert got == {("1", "2", "a\nb", None), ("1", "2", None, ""), ("1", "2", None, None)}


@pytest.mark.parametrize("header", ["lat,x", "lat,lon,latitude", "lat,lon,LAT"])
def test_unusable_headers_are_refused(spark, scratch, header):
    made_up_files(f"{scratch}/in", good="lat,lon\n1,2\n", bad=f"{header}\n1,2,3\n")
    with pytest.raises(ValueError):
        scan_points_csv(spark, f"{scratch}/in")


def test_a_repeated_run_replaces_everything_or_nothing(spark, scratch, sf0001):
    from pinpost.plans.jobs import run_enrichment

    gazetteer = spark.read.parquet(f"{sf0001}/postcode_centroids.parquet")
    points = [spark.createDataFrame([(str(i), "1", "x") for i in range(n)], "lat string, lon string, source string")
              for n in (5, 3)]
    run_enrichment(points[0], gazetteer, f"{scratch}/run", table="case_repeated")
    with pytest.raises(FileExistsError):
        run_enrichment(points[1], gazetteer, f"{scratch}/run", table="case_repeated")
    assert spark.table("case_repeated").count() == 5
    stats = run_enrichment(points[1], gazetteer, f"{scratch}/run", table="case_repeated", replace=True)
    assert stats.first().total_records == spark.table("case_repeated").count() == 3
    assert read_csv(spark, f"{scratch}/run/enriched_postcodes.csv", ENRICHED).count() == 3
