"""Property checks against plain Python statements of the same rules."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pinpost.functions.coordinates import MISSING_TOKENS, is_missing, parse_coordinate
from pinpost.operators import reports
from pinpost.schemas import ENRICHED

_NUMERIC = re.compile(r"^[ \t\n\x0b\x0c\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\x0c\r]*$")
_ALPHABET = "0123456789+-.eE \tNaInfx_,d"


def python_parse(text):
    if text is None or not _NUMERIC.match(text):
        return None
    value = float(text.strip(" \t\n\x0b\x0c\r"))
    return value if math.isfinite(value) else None


def python_missing(text):
    return text is None or text.strip(" \t\n\x0b\x0c\r") in MISSING_TOKENS


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=_ALPHABET, max_size=12),
                          st.sampled_from(MISSING_TOKENS), st.floats(allow_nan=True).map(repr)),
                min_size=50, max_size=200))
def test_coordinate_rules_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.v, r.m) for r in df.select("i", parse_coordinate("t").alias("v"), is_missing("t").alias("m")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (python_parse(t), python_missing(t)), t


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([None, "A", "B", "C", "a "]),
                          st.one_of(st.none(), st.floats(min_value=0, max_value=100))), max_size=60))
def test_quality_laws(spark, rows):
    df = spark.createDataFrame([(0.0, 0.0, p, None, None, None, d) for p, d in rows], ENRICHED)
    q = reports.quality_stats(df).first()
    assert q.null_postcodes + q.valid_postcodes == q.total_records == len(rows)
    assert q.distinct_postcodes == len({p for p, _ in rows if p is not None})
    freq = reports.postcode_frequency(df).agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert freq == q.valid_postcodes
    if rows:
        assert abs(q.pct_null_postcode + q.pct_valid_postcode - 100.0) <= 0.0100001
