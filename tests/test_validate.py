"""Validation of landed rows on small hand-made inputs."""

import pytest
from pyspark.sql import Observation

from pinpost.functions.coordinates import MISSING_TOKENS
from pinpost.operators import validate
from pinpost.sources.files import scan_points_csv

# A made-up landed file with deliberately broken values.
DIRTY_CSV = """ LAT ,Lon,Source
51.5,-0.12,a
51.5,-0.12,a
51.50,-0.120,a
51.5,-0.12,b
,-0.12,c
51.5,NA,d
NaN,-0.12,e
abc,-0.12,f
1.5d,-0.12,g
inf,-0.12,h
95,0,i
52,1,
"""


def write(folder: str, name: str, text: str) -> str:
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_dirty_csv_keeps_numeric_distinct_rows(spark, scratch):
    raw = scan_points_csv(spark, write(scratch, "points.csv", DIRTY_CSV))
    assert raw.columns == ["lat", "lon", "source"]
    seen = Observation("load")
    rows = sorted(tuple(r) for r in validate.validate_points(raw, seen).collect())
    assert rows == sorted([(51.5, -0.12, "a"), (51.5, -0.12, "b"), (95.0, 0.0, "i"), (52.0, 1.0, None)])
    assert seen.get["raw_rows"] == 12


@pytest.mark.parametrize("header", ["latitude,longitude", "lat", "lat,lon,latitude"])
def test_headers_without_usable_coordinates_raise(spark, header):
    df = spark.createDataFrame([tuple("1" for _ in header.split(","))], header.split(","))
    with pytest.raises(ValueError):
        validate.require_coordinates(validate.normalize_headers(df))


def test_colliding_names_raise(spark):
    df = spark.createDataFrame([("1", "2", "3")], ["Lat", "lon", "LAT "])
    with pytest.raises(ValueError):
        validate.normalize_headers(df)


def test_header_only_file_gives_empty_typed_table(spark, scratch):
    raw = scan_points_csv(spark, write(scratch, "empty.csv", "lat,lon\n"))
    out = validate.validate_points(raw)
    assert out.count() == 0
    assert dict(out.dtypes) == {"latitude": "double", "longitude": "double"}


def test_numeric_rule(spark):
    texts = ["51.5", " 51.5\t", "+51.50", "-0", ".5", "5.", "1e3", "1E-3", "1e999", "inf", "NaN", "1.5d",
             "0x1p3", "1_0", "51,5072", "5O.12", "abc", "", None, "- 1", "1e", "."]
    df = spark.createDataFrame([(t,) for t in texts], "lat string")
    parsed = {r["lat"]: r["v"] for r in df.select("lat", validate.parse_coordinate("lat").alias("v")).collect()}
    numeric = {t for t, v in parsed.items() if v is not None}
    assert numeric == {"51.5", " 51.5\t", "+51.50", "-0", ".5", "5.", "1e3", "1E-3"}
    assert parsed["1E-3"] == 0.001 and parsed["+51.50"] == 51.5


def test_missing_tokens_and_other_columns(spark):
    rows = [(t, "0.1", None) for t in MISSING_TOKENS] + [(f" {t}\t", "0.1", "x") for t in MISSING_TOKENS]
    rows += [("abc", "0.1", None), ("na", "0.1", None), ("51.5", "0.1", None), (None, "0.1", None)]
    df = spark.createDataFrame(rows, "lat string, lon string, note string")
    kept = [r["lat"] for r in validate.drop_missing_coordinates(df).collect()]
    assert sorted(kept) == ["51.5", "abc", "na"]


def test_reject_reasons(spark):
    df = spark.createDataFrame([("NA", "abc"), ("abc", "1"), ("1", "2"), (None, None), ("1", "inf")],
                               "lat string, lon string")
    got = sorted(((r["lat"], r["lon"], r["reason"]) for r in validate.coordinate_rejects(df).collect()), key=repr)
    assert got == sorted([("NA", "abc", "missing"), ("abc", "1", "not_numeric"), (None, None, "missing"),
                          ("1", "inf", "not_numeric")], key=repr)


def test_summary_law(spark):
    df = spark.createDataFrame([("1", "2", "a"), ("1.0", "2", "a"), ("1", "2", "b"), ("NA", "1", "a"),
                                ("x", "1", "a"), ("95", "1", "a"), ("95", "1", "a")], "lat string, lon string, s string")
    row = validate.validation_summary(df).first().asDict()
    assert row == {"raw_rows": 7, "missing_rows": 1, "non_numeric_rows": 1, "duplicate_rows": 2,
                   "valid_rows": 3, "out_of_range_rows": 1}
