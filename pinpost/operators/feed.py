"""Monitoring of the landed point feed: volumes, late and repeated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.functions.calendar import hours_between, utc_date
from pinpost.functions.coordinates import in_range, parse_coordinate
from pinpost.session import write_and_read

_STORED = ["lat", "lon", "source", "device_id", "recorded_at", "received_at", "note"]


def daily_point_volume(raw: DataFrame) -> DataFrame:
    """Landed and valid rows per UTC arrival day and channel (``source`` as
    text; null is its own channel).

    One scan: rows are grouped by day, channel and their parsed values
    (rejected rows by day and channel only), so valid rows are the numeric
    groups and landed rows the sum of all group sizes."""
    lat, lon = parse_coordinate("lat"), parse_coordinate("lon")
    numeric = lat.isNotNull() & lon.isNotNull()
    others = ["device_id", "recorded_at", "received_at", "note"]
    keyed = raw.select(
        utc_date("received_at").alias("day"), "source", numeric.alias("_ok"),
        F.when(numeric, lat).alias("latitude"), F.when(numeric, lon).alias("longitude"),
        *[F.when(numeric, F.col(c)).alias(c) for c in others])
    groups = keyed.groupBy("day", "source", "_ok", "latitude", "longitude", *others).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("day", "source").agg(
        F.sum("n").alias("raw_rows"), F.count_if(F.col("_ok")).alias("valid_rows"))


def late_arriving_rows(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Rows that landed more than ``max_delay_hours`` after they were recorded,
    with the delay in hours.  Rows without a recording time are skipped."""
    delay = hours_between("recorded_at", "received_at")
    return (raw.where(F.col("recorded_at").isNotNull())
            .withColumn("delay_hours", delay)
            .where(F.unix_micros("received_at") - F.unix_micros("recorded_at") > int(max_delay_hours * 3_600_000_000)))


def redelivered_point_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered again later: equal to another row in everything but
    ``received_at`` and received after the earliest of them.

    The earliest arrival per group is a partial aggregation; only groups with
    two or more arrival times are joined back, on null-safe keys, so a hot
    group is split by adaptive skew handling rather than held by one task."""
    keys = ["lat", "lon", "source", "device_id", "recorded_at", "note"]
    firsts = (raw.groupBy(*keys)
              .agg(F.min("received_at").alias("first_received_at"), F.max("received_at").alias("_last"))
              .where(F.col("first_received_at") < F.col("_last"))
              .drop("_last"))
    r, f = raw.alias("r"), firsts.alias("f")
    cond = [F.col(f"r.{k}").eqNullSafe(F.col(f"f.{k}")) for k in keys]
    return (r.join(f, cond, "inner")
            .where(F.col("r.received_at") > F.col("f.first_received_at"))
            .select(*[F.col(f"r.{c}").alias(c) for c in _STORED], F.col("f.first_received_at")))


def duplicate_point_report(raw: DataFrame) -> DataFrame:
    """One row measuring repetition: exact repeats among landed rows, repeats
    that differ only in channel among valid rows, and the number of distinct
    coordinates that need a lookup.

    One scan: every figure counts groups, and each grouping takes the groups of the
    one before it, with the counts so far carried along.  Rejected rows have no
    values after parsing, so they end in one group that counts only as landed."""
    lat, lon = parse_coordinate("lat"), parse_coordinate("lon")
    valid, ok = lat.isNotNull() & lon.isNotNull(), F.col("_ok")
    rest = ["device_id", "recorded_at", "received_at", "note"]
    groups = F.count(F.lit(1))
    carried = ["raw_rows", "distinct_rows", "valid_rows", "valid_without_source"]

    def sums(n: int) -> list:
        return [F.sum(c).alias(c) for c in carried[:n]]

    exact = raw.groupBy(*_STORED).agg(groups.alias("raw_rows"))
    parsed = exact.select("raw_rows", valid.alias("_ok"), F.when(valid, lat).alias("latitude"), F.when(valid, lon).alias("longitude"),
                          *[F.when(valid, F.col(c)).alias(c) for c in ["source", *rest]])
    rows = parsed.groupBy("_ok", "latitude", "longitude", "source", *rest).agg(*sums(1), groups.alias("distinct_rows"))
    without_source = rows.groupBy("_ok", "latitude", "longitude", *rest).agg(*sums(2), groups.alias("valid_rows"))
    places = without_source.groupBy("_ok", "latitude", "longitude").agg(*sums(3), groups.alias("valid_without_source"))

    def total(value) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    return places.agg(
        total("raw_rows").alias("raw_rows"),
        (total("raw_rows") - total("distinct_rows")).alias("exact_repeat_rows"),
        total(F.when(ok, F.col("valid_rows"))).alias("valid_rows"),
        total(F.when(ok, F.col("valid_rows") - F.col("valid_without_source"))).alias("source_only_repeat_rows"),
        F.count_if(ok).alias("distinct_coordinates"))


def key_skew(points: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Rows of each device, channel and grid cell of validated ``points``, against the
    median of all keys of that dimension.  Columns ``dimension, key, points,
    median_points, ratio``; points out of range lie in no cell.

    One pass counts all three; the median is taken over the counts."""
    cell = F.concat_ws(",", *[F.floor(F.col(c) * float(cells_per_degree)).cast("string") for c in ("latitude", "longitude")])
    keys = F.array(*[F.struct(F.lit(d).alias("dimension"), k.cast("string").alias("key")) for d, k in
                     (("device", F.col("device_id")), ("channel", F.col("source")), ("cell", F.when(in_range("latitude", "longitude"), cell)))])
    counts = (points.select(F.inline(keys)).where((F.col("dimension") != "cell") | F.col("key").isNotNull())
              .groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("points")))
    counts = write_and_read(counts, "key-counts")
    medians = counts.groupBy("dimension").agg(F.median("points").alias("median_points"))
    return (counts.join(F.broadcast(medians), "dimension")
            .select("dimension", "key", "points", "median_points", (F.col("points") / F.col("median_points")).alias("ratio")))
