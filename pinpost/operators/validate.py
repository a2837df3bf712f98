"""Validation of landed coordinate rows.

The steps, in the order the enrichment job applies them:

1. ``normalize_headers`` / ``require_coordinates`` -- column names are trimmed
   and lower-cased, and ``lat``/``lon`` must exist.
2. ``keep_numeric_coordinates`` -- both coordinates must be plain decimal
   numbers with a finite value; they are parsed to doubles.  There is no range
   check: out-of-range points stay and simply find no postcode later.
3. ``drop_duplicate_rows`` -- rows equal in every column after parsing (so
   ``51.50`` equals ``51.5``) collapse to one.

Deduplication is a hash aggregation: repeated rows are merged map-side before
the shuffle, so a row repeated millions of times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pinpost.functions.coordinates import in_range, is_missing, parse_coordinate

POINT_COLUMNS = ["latitude", "longitude", "source", "device_id", "recorded_at", "received_at", "note"]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; values are untouched.

    Raises ``ValueError`` when two names become equal."""
    names = [c.strip().lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after normalizing: {df.columns}")
    return df.toDF(*names)


def require_coordinates(df: DataFrame) -> DataFrame:
    """Demand ``lat`` and ``lon`` columns and rename them ``latitude`` and
    ``longitude``.  Raises ``ValueError`` if either is absent or the new names
    are already taken."""
    cols = set(df.columns)
    if not {"lat", "lon"} <= cols:
        raise ValueError(f"the input needs 'lat' and 'lon' columns, found {df.columns}")
    if {"latitude", "longitude"} & cols:
        raise ValueError(f"'latitude'/'longitude' would collide with existing columns: {df.columns}")
    return df.withColumnsRenamed({"lat": "latitude", "lon": "longitude"})


def drop_missing_coordinates(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep rows whose two coordinate texts are present (not null and not a
    missing-value token).  Other columns and their nulls are untouched."""
    return df.where(~is_missing(lat) & ~is_missing(lon))


def keep_numeric_coordinates(df: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Keep rows whose two coordinates are numeric and replace the texts by
    the parsed ``latitude`` and ``longitude`` doubles (first in the output).
    Repeats are kept; there is no range check."""
    rest = [c for c in df.columns if c not in (lat, lon)]
    parsed = df.select(parse_coordinate(lat).alias("latitude"), parse_coordinate(lon).alias("longitude"), *rest)
    return parsed.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (nulls equal, -0 equal to 0)."""
    return df.dropDuplicates()


def count_rows_at_load(df: DataFrame, observation: Observation | None) -> DataFrame:
    """Attach a row count to the scan; it is filled in by the first action."""
    if observation is None:
        return df
    return df.observe(observation, F.count(F.lit(1)).alias("raw_rows"))


def validate_points(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Landed rows (``lat``, ``lon`` text plus other columns) to validated
    points: numeric coordinates parsed, then repeated rows dropped.

    ``observation``, when given, receives ``raw_rows``, the number of rows read,
    without a second scan."""
    return drop_duplicate_rows(keep_numeric_coordinates(count_rows_at_load(raw, observation)))


def reject_reason(lat: str = "lat", lon: str = "lon") -> Column:
    """Why validation drops a row for its coordinates: ``missing``,
    ``not_numeric``, or null when both coordinates are numeric."""
    numeric = parse_coordinate(lat).isNotNull() & parse_coordinate(lon).isNotNull()
    return (F.when(numeric, F.lit(None).cast("string"))
            .when(is_missing(lat) | is_missing(lon), F.lit("missing"))
            .otherwise(F.lit("not_numeric")))


def coordinate_rejects(raw: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """The rows validation drops for their coordinates, unchanged, with a
    ``reason`` column.  Repeats are kept."""
    return (raw.withColumn("reason", reject_reason(lat, lon))
            .where(F.col("reason").isNotNull()))


def validation_summary(raw: DataFrame) -> DataFrame:
    """One row of validation counts: raw, missing, non-numeric, duplicate,
    valid and out-of-range rows.

    Single scan: rows are first grouped by their parsed values (rejects by
    reason only), so valid rows are the numeric groups and duplicates the
    surplus rows inside them."""
    reason = reject_reason()
    lat, lon = parse_coordinate("lat"), parse_coordinate("lon")
    others = [c for c in raw.columns if c not in ("lat", "lon")]
    keyed = raw.select(
        reason.alias("reason"),
        lat.alias("latitude"), lon.alias("longitude"),
        *[F.when(reason.isNull(), F.col(c)).alias(c) for c in others])
    groups = keyed.groupBy("reason", "latitude", "longitude", *others).agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("reason").isNull()
    summary = groups.agg(
        F.sum("n").alias("raw_rows"),
        F.sum(F.when(F.col("reason") == "missing", F.col("n")).otherwise(0)).alias("missing_rows"),
        F.sum(F.when(F.col("reason") == "not_numeric", F.col("n")).otherwise(0)).alias("non_numeric_rows"),
        F.sum(F.when(valid, F.col("n") - 1).otherwise(0)).alias("duplicate_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(valid & ~in_range("latitude", "longitude")).alias("out_of_range_rows"),
    )
    return summary.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in summary.columns])
