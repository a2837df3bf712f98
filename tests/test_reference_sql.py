"""Every query with reference SQL returns the same rows as DuckDB running
that SQL over the same tables."""

import os

import pytest

from pinpost.plans import enrichment, gazetteer, jobs, lookup_log, points, stored, uploads
from pinpost.plans.reference_sql import by_query
from pinpost.streaming import enrich, hourly, quality
from pinpost.streaming import lookup_log as lookup_stream
from tests.conftest import data_root
from tests.frames import assert_same_rows, duck, rows_of_duck, rows_of_spark

MODULES = [points, enrichment, stored, lookup_log, uploads, gazetteer, jobs, enrich, hourly, quality, lookup_stream]
ORDERED = {"quality_stats_long"}


def query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None and fn.__module__ == module.__name__:
            return fn
    raise KeyError(name)


def folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=folders())
def folder(request):
    path = os.path.join(data_root(), request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(by_query()))
def test_query_matches_reference_sql(spark, folder, name):
    path, con = folder
    got = rows_of_spark(query(name)(spark, path))
    want = rows_of_duck(con, by_query()[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
