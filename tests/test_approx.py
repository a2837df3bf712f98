"""Approximate queries stay within their stated error bounds of the exact
answers."""

from pyspark.sql import functions as F

from pinpost.functions.calendar import utc_date
from pinpost.plans import enrichment, stored

def test_distinct_postcodes_within_3_percent(spark, sf001):
    table = spark.read.parquet(f"{sf001}/geocoded_points.parquet")
    exact = table.agg(F.count_distinct("postcode")).first()[0]
    approx = stored.approx_distinct_postcodes(spark, sf001).first()[0]
    assert abs(approx - exact) <= 0.03 * exact

def test_quantile_ranks(spark, sf001):
    d = sorted(r[0] for r in spark.read.parquet(f"{sf001}/geocoded_points.parquet")
               .where("distance IS NOT NULL").select("distance").collect())
    n = len(d)
    row = stored.approx_distance_quantiles(spark, sf001).first()
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert v in d
        lo = next(i for i, x in enumerate(d) if x == v) + 1
        hi = max(i for i, x in enumerate(d) if x == v) + 1
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

def test_heavy_hitters(spark, sf001):
    table = spark.read.parquet(f"{sf001}/geocoded_points.parquet").where("postcode IS NOT NULL")
    m = table.count()
    exact = {r.postcode: r["count"] for r in table.groupBy("postcode").count().collect()}
    got = {r.postcode: r.est_count for r in stored.approx_top_postcodes(spark, sf001).collect()}
    for p, c in exact.items():
        if c >= 0.002 * m:
            assert p in got
        if c < 0.001 * m:
            assert p not in got
    for p, c in got.items():
        assert abs(c - exact[p]) <= 0.0005 * m

def test_daily_devices_within_3_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/point_rows.parquet")
    exact = {r.day: r.n for r in raw.groupBy(utc_date("received_at").alias("day"))
             .agg(F.count_distinct("device_id").alias("n")).collect()}
    got = {r.day: r.approx_devices for r in enrichment.approx_daily_devices(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.03 * n + 1e-9

def test_unmatched_share_of_busy_devices(spark, sf001):
    rows = enrichment.enriched_points(spark, sf001)
    total = rows.count()
    exact = {r.device_id: (r.n, r.unmatched) for r in rows.where("device_id IS NOT NULL").groupBy("device_id")
             .agg(F.count("*").alias("n"), F.count_if(F.col("postcode").isNull()).alias("unmatched")).collect()}
    busy = {d: 100.0 * u / n for d, (n, u) in exact.items() if n >= 0.01 * total}
    got = {r.device_id: r.est_pct_unmatched for r in enrichment.approx_unmatched_share_by_device(spark, sf001).collect()}
    assert got.keys() == busy.keys()
    for d, share in busy.items():
        assert abs(got[d] - share) <= 1.0
