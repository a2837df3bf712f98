"""Uploaded-file parsing agrees with a plain Python reading of the same
rules, on the upload tables and on hand-made lines."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pinpost.plans import uploads as plans
from pinpost.sources.uploads import UPLOAD_COLUMNS, load_uploads, upload_headers
from tests.conftest import data_root

_SPACE = " \t\n\r\x0b\x0c"
_MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
            "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def split_line(line: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            k = line.find(",", j)
            k = n if k == -1 else k
            buf.append(line[j:k])
            fields.append("".join(buf))
        else:
            k = line.find(",", i)
            k = n if k == -1 else k
            fields.append(line[i:k])
        i = k
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append("")
            return fields


def python_load(lines: pd.DataFrame):
    heads, rows = {}, []
    for r in lines.itertuples():
        if r.line_no == 0:
            names = [f.strip(_SPACE).lower() for f in split_line(r.text[:-1] if r.text.endswith("\r") else r.text)]
            usable = "lat" in names and "lon" in names and len(set(names)) == len(names)
            heads[r.upload_id] = (names, usable)
    for r in lines.itertuples():
        if r.line_no < 1 or r.upload_id not in heads or not heads[r.upload_id][1]:
            continue
        text = r.text[:-1] if r.text.endswith("\r") else r.text
        if text == "":
            continue
        names = heads[r.upload_id][0]
        values = [v if v != "" else None for v in split_line(text)]
        bound = {name: (values[i] if i < len(values) else None) for i, name in enumerate(names)}
        rows.append((r.upload_id, r.line_no, *[bound.get(c) for c in UPLOAD_COLUMNS]))
    return heads, rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    return path


def test_parse_matches_python(spark, folder):
    lines = pd.read_parquet(f"{folder}/upload_lines.parquet")
    heads, want = python_load(lines)
    got = [tuple(r) for r in plans.load_upload_files(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    checked = {r.upload_id: (list(r.columns), r.usable) for r in plans.check_upload_headers(spark, folder).collect()}
    assert checked == {k: (v[0], v[1]) for k, v in heads.items()}


def test_load_log_law(spark, folder):
    log = plans.upload_load_log(spark, folder).collect()
    for r in log:
        if r.usable:
            assert r.data_lines == r.valid_rows + r.dropped_missing + r.dropped_non_numeric + r.dropped_duplicate
        else:
            assert (r.valid_rows, r.dropped_missing, r.dropped_non_numeric, r.dropped_duplicate) == (0, 0, 0, 0)
    valid = plans.validate_upload_points(spark, folder)
    assert sum(r.valid_rows for r in log) == valid.count()
    assert plans.enrich_upload_points(spark, folder).count() == valid.count()


def test_hand_made_lines(spark):
    # Made-up uploads: quoting, missing and surplus fields, CRLF, bad headers.
    data = [
        (1, "a.csv", 0, ' Lon ,"LAT",Note\r'), (1, "a.csv", 1, '0.1,51.5,"Town, ""Old"""\r'),
        (1, "a.csv", 2, '"0.2",51.6\r'), (1, "a.csv", 3, '0.3,51.7,x,extra\r'), (1, "a.csv", 4, '\r'),
        (1, "a.csv", 5, ',,""'),
        (2, "b.csv", 0, "latitude,longitude"), (2, "b.csv", 1, "1,2"),
        (3, "c.csv", 0, "Lat,Lon,LAT"), (3, "c.csv", 1, "1,2,3"),
        (4, "d.csv", 0, "lat;lon"), (5, "e.csv", 0, ""),
    ]
    lines = spark.createDataFrame(data, "upload_id long, file_name string, line_no int, text string")
    loaded = load_uploads(lines)
    got = sorted(tuple(r) for r in loaded.rows.collect())
    assert got == [(1, 1, "51.5", "0.1", None, None, None, 'Town, "Old"'),
                   (1, 2, "51.6", "0.2", None, None, None, None),
                   (1, 3, "51.7", "0.3", None, None, None, "x"),
                   (1, 5, None, None, None, None, None, None)]
    reasons = {r.upload_id: r.reason for r in loaded.rejected_files.collect()}
    assert reasons == {2: "missing_lat_lon", 3: "duplicate_name", 4: "missing_lat_lon", 5: "missing_lat_lon"}
    heads = {r.upload_id: list(r.columns) for r in upload_headers(lines).collect()}
    assert heads[1] == ["lon", "lat", "note"] and heads[5] == [""]
    assert {r.upload_id: r.data_lines for r in loaded.line_counts.collect()} == {1: 4, 2: 1, 3: 1}


def test_split_agrees_on_odd_lines(spark):
    from pyspark.sql import functions as F
    from pinpost.sources.uploads import parse_fields

    samples = ['a,b', ',a', 'a,', '', ',,', '"a,b",c', '"",x', '"a""b",c', 'he said "hi,there', '"""",1',
               '"unterminated,still', '"ab"cd,e', ' "sp",x', 'x' * 5000 + ',"' + 'y' * 5000 + '"']
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    got = [list(r.f) for r in df.select(parse_fields(F.col("t")).alias("f")).collect()]
    want = [[v if v != "" else None for v in split_line(s)] for s in samples]
    assert got == want


def test_a_field_with_very_many_doubled_quotes(spark):
    from pinpost.sources import uploads

    text = '1,"' + '""' * 100_000 + '",2'
    fields = spark.createDataFrame([(text,)], "text string").selectExpr("text").select(uploads.split_fields(F.col("text"))).first()[0]
    assert len(fields) == 3
