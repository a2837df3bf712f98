"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

POINT_ROWS = T.StructType([
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

ENRICHED = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("admin_district", T.StringType()),
    T.StructField("nhs_ha", T.StringType()),
    T.StructField("distance", T.DoubleType()),
])

ENRICHED_COLUMNS = [f.name for f in ENRICHED.fields]

TOP_POSTCODES = T.StructType([
    T.StructField("postcode", T.StringType()),
    T.StructField("count", T.LongType()),
])

QUALITY_STATS = T.StructType([
    T.StructField("total_records", T.LongType()),
    T.StructField("null_postcodes", T.LongType()),
    T.StructField("valid_postcodes", T.LongType()),
    T.StructField("pct_null_postcode", T.DoubleType()),
    T.StructField("pct_valid_postcode", T.DoubleType()),
    T.StructField("distinct_postcodes", T.LongType()),
    T.StructField("avg_distance", T.DoubleType()),
    T.StructField("std_distance", T.DoubleType()),
])

QUALITY_METRICS = [f.name for f in QUALITY_STATS.fields]

LOOKUP_ATTEMPTS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("elapsed_ms", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
