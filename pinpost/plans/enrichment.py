"""Queries that attach the nearest postcode to the validated points and
report on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pinpost.functions.calendar import utc_date
from pinpost.functions.coordinates import in_range
from pinpost.functions.rounding import pct, pct2
from pinpost.operators import spatial, trends
from pinpost.operators.gazetteer import district_outlines, plane_km
from pinpost.operators.outlines import holding_outlines
from pinpost.operators.reports import quality_stats
from pinpost.operators.summaries import daily_summaries, period_figures
from pinpost.operators.validate import keep_numeric_coordinates, validate_points
from pinpost.session import scratch_path, write_and_read
from pinpost.sources.tables import POINT_ROWS, POSTCODE_CENTROIDS, read_table

RADIUS_M = 100.0


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_points(read_table(spark, data_dir, POINT_ROWS))


def _coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coordinates of the validated points.  Dropping repeated rows
    never changes which coordinates occur, so this skips the whole-row
    deduplication and shuffles only two columns."""
    return spatial.distinct_coordinates(keep_numeric_coordinates(read_table(spark, data_dir, POINT_ROWS)))


def _gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSTCODE_CENTROIDS)


def enriched_points(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Validated points with every column kept, plus the nearest postcode,
    its attributes and the distance."""
    return spatial.attach_nearest_postcode(_points(spark, data_dir), _gazetteer(spark, data_dir), radius_m)


def reverse_geocode_points(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The enriched table: each validated point with its nearest postcode
    within ``radius_m`` (five nulls when none)."""
    return spatial.reverse_geocode(_points(spark, data_dir), _gazetteer(spark, data_dir), radius_m)


def coordinate_postcode_cache(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The nearest-postcode answer once per distinct validated coordinate."""
    return spatial.coordinate_postcode_cache(_coordinates(spark, data_dir), _gazetteer(spark, data_dir), radius_m)


def candidate_postcodes_within_radius(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M,
                                      k: int = 10) -> DataFrame:
    """Up to ``k`` ranked candidate postcodes per distinct coordinate."""
    return spatial.candidate_postcodes(_coordinates(spark, data_dir), _gazetteer(spark, data_dir), radius_m, k)


def points_in_district_outlines(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The coordinates without a postcode within ``radius_m``, each with the number of district outlines
    that hold it and the district of the smallest one."""
    lost = (coordinate_postcode_cache(spark, data_dir, radius_m).where(F.col("postcode").isNull() & in_range("latitude", "longitude"))
            .select("latitude", "longitude"))
    districts = (district_outlines(_gazetteer(spark, data_dir)).where(F.col("country").isNotNull() & (F.col("area_km2") > 0))
                 .select(F.struct("area_km2", "admin_district", "country").alias("outline"), "corners"))
    smallest = F.array_min("held_by")
    return holding_outlines(lost, districts, *plane_km("latitude", "longitude")).select(
        "latitude", "longitude", F.size("held_by").cast("long").alias("outlines"), smallest["country"].alias("country"),
        smallest["admin_district"].alias("admin_district"))


def widening_radius_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest postcode per distinct coordinate, widening 100 m to 1600 m."""
    return spatial.widening_nearest(_coordinates(spark, data_dir), _gazetteer(spark, data_dir))


def _used_postcodes(spark: SparkSession, data_dir: str, radius_m: float) -> DataFrame:
    """Postcodes given to at least one validated point.  Every row with the
    same coordinates gets the same postcode, so distinct coordinates suffice."""
    cache = spatial.coordinate_postcode_cache(_coordinates(spark, data_dir), _gazetteer(spark, data_dir), radius_m)
    return cache.where(F.col("postcode").isNotNull()).select("postcode").dropDuplicates()


def unused_postcodes(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Matchable gazetteer postcodes that no validated point was given."""
    gazetteer = _gazetteer(spark, data_dir)
    used = _used_postcodes(spark, data_dir, radius_m)
    return (spatial.usable_postcodes(gazetteer).select("postcode", "latitude", "longitude")
            .join(used, "postcode", "left_anti"))


def unmatched_hotspots(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Unmatched in-range points per 0.01-degree cell."""
    rows = reverse_geocode_points(spark, data_dir, radius_m)
    return (rows.where(F.col("postcode").isNull() & in_range("latitude", "longitude"))
            .groupBy(F.floor(F.col("latitude") * 100.0).alias("cell_lat"),
                     F.floor(F.col("longitude") * 100.0).alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("points")))


def district_frequency(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Matched points and distinct postcodes per (country, district)."""
    rows = reverse_geocode_points(spark, data_dir, radius_m).where(F.col("postcode").isNotNull())
    return rows.groupBy("country", "admin_district").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("postcode").alias("distinct_postcodes"))


def top_postcodes_per_district(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M,
                               k: int = 3) -> DataFrame:
    """The ``k`` busiest postcodes of each district.  Counting comes first,
    so the ranking window sees one row per postcode, never the points."""
    rows = reverse_geocode_points(spark, data_dir, radius_m)
    counts = (rows.where(F.col("postcode").isNotNull() & F.col("admin_district").isNotNull())
              .groupBy("admin_district", "postcode").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("admin_district").orderBy(F.desc("count"), F.asc("postcode"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("admin_district", "rank", "postcode", "count"))


def device_match_rates(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Valid and matched rows per device, and the matched share."""
    rows = enriched_points(spark, data_dir, radius_m)
    return (rows.groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("valid_rows"), F.count("postcode").alias("matched_rows"))
            .withColumn("pct_matched", pct2("matched_rows", "valid_rows")))


def quality_stats_by_source(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The eight quality figures per sending channel."""
    return quality_stats(enriched_points(spark, data_dir, radius_m), by=["source"])


def distance_histogram(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Matched rows per 10-metre distance bin."""
    rows = reverse_geocode_points(spark, data_dir, radius_m).where(F.col("postcode").isNotNull())
    return (rows.groupBy((F.floor(F.col("distance") / 10.0) * 10).cast("int").alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("points")))


def postcode_daily_counts(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Matched points per postcode per UTC day of recording."""
    rows = enriched_points(spark, data_dir, radius_m)
    return (rows.where(F.col("recorded_at").isNotNull() & F.col("postcode").isNotNull())
            .groupBy(utc_date("recorded_at").alias("day"), "postcode")
            .agg(F.count(F.lit(1)).alias("points")))


def approx_daily_devices(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per UTC arrival day."""
    raw = read_table(spark, data_dir, POINT_ROWS)
    return raw.groupBy(utc_date("received_at").alias("day")).agg(
        F.approx_count_distinct("device_id", rsd).alias("approx_devices"))


def approx_unmatched_share_by_device(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M,
                                     busy_share: float = 0.01, sample_rows: int = 60_000,
                                     seed: int = 17) -> DataFrame:
    """Estimated share of unmatched valid rows for each busy device (one with
    at least ``busy_share`` of all valid rows).

    Busy devices are found exactly with one counting aggregation.  Only a
    stratified sample of their rows, about ``sample_rows`` per device, is
    geocoded, which bounds the standard error of each share by
    ``0.5 / sqrt(sample_rows)``; devices with fewer rows are taken whole."""
    points = _points(spark, data_dir)
    per_device = write_and_read(points.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows")), "device-rows")
    total = per_device.agg(F.sum("rows")).first()[0] or 0
    busy = (per_device.where(F.col("device_id").isNotNull() & (F.col("rows") >= F.lit(total * busy_share)))
            .withColumn("fraction", F.least(F.lit(1.0), F.lit(float(sample_rows)) / F.col("rows"))))
    sampled = (points.join(F.broadcast(busy.select("device_id", "fraction")), "device_id", "inner")
               .where(F.rand(seed) < F.col("fraction")))
    matched = spatial.attach_nearest_postcode(sampled, _gazetteer(spark, data_dir), radius_m, attributes=[])
    return (matched.groupBy("device_id")
            .agg((F.count_if(F.col("postcode").isNull()) * 100.0 / F.count(F.lit(1))).alias("est_pct_unmatched")))


def unmatched_point_clusters(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Clusters of distinct in-range validated coordinates that find no
    postcode, linked within ``radius_m``: where the gazetteer has gaps."""
    from pinpost.operators.clusters import point_clusters

    cache = spatial.coordinate_postcode_cache(_coordinates(spark, data_dir), _gazetteer(spark, data_dir), radius_m)
    unmatched = cache.where(F.col("postcode").isNull() & in_range("latitude", "longitude"))
    return point_clusters(unmatched.select("latitude", "longitude"), radius_m)


def district_postcode_usage(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """Per (country, district) of the gazetteer: matchable postcodes, those
    given to at least one validated point, and the used share in percent."""
    gazetteer = spatial.usable_postcodes(_gazetteer(spark, data_dir))
    used = _used_postcodes(spark, data_dir, radius_m).withColumn("_used", F.lit(1))
    return (gazetteer.join(used, "postcode", "left")
            .groupBy("country", "admin_district")
            .agg(F.count(F.lit(1)).alias("postcodes"), F.count("_used").alias("used_postcodes"))
            .withColumn("pct_used", pct2("used_postcodes", "postcodes")))


def enrichment_drift(spark: SparkSession, data_dir: str, radius_m: float = RADIUS_M) -> DataFrame:
    """The matched share per arrival day and channel, and its change in percentage
    points since the channel's last day with rows.  The window sees one row per
    day and channel, never the points."""
    rows = enriched_points(spark, data_dir, radius_m)
    days = (rows.groupBy(utc_date("received_at").alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("valid_rows"), F.count("postcode").alias("matched_rows"))
            .withColumn("pct_matched", pct("matched_rows", "valid_rows")))
    before = Window.partitionBy("source").orderBy("day")
    return (days.withColumn("previous_day", F.lag("day").over(before))
            .withColumn("change", F.col("pct_matched") - F.lag("pct_matched").over(before)))


def period_quality_sketches(spark: SparkSession, data_dir: str, summary_path: str | None = None) -> DataFrame:
    """The quality figures of the 30 days up to each arrival day.  One small summary per day is stored at
    ``summary_path``, where it replaces that day's alone, and every period is answered from these."""
    summaries = daily_summaries(enriched_points(spark, data_dir).withColumn("day", utc_date("received_at")))
    path = summary_path or scratch_path(spark, "daily-summaries")
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    return period_figures(spark.read.schema(summaries.schema).parquet(path))


def rising_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes whose points grew in the last week beyond chance and beyond the overall trend."""
    return trends.rising_postcodes(enriched_points(spark, data_dir).select("postcode", "recorded_at"))
