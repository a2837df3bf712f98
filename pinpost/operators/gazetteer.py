"""Checks of the postcode gazetteer."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.functions.coordinates import in_range, zero_signless
from pinpost.functions.geo import EARTH_RADIUS_M
from pinpost.session import ship_package


def gazetteer_problems(gazetteer: DataFrame) -> DataFrame:
    """Rows that can never match or that break postcode uniqueness, with the
    first failing reason: ``duplicate_postcode``, ``no_coordinates`` (null or
    NaN) or ``out_of_range``.  Repeated postcodes are found with a counting
    aggregation joined back, so no postcode group is gathered in one task."""
    repeated = (gazetteer.groupBy("postcode").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(F.col("postcode").alias("_dup_postcode")))
    lat, lon = F.col("latitude"), F.col("longitude")
    no_coords = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = (lat < -90.0) | (lat > 90.0) | (lon < -180.0) | (lon > 180.0)
    checked = gazetteer.select("postcode", "latitude", "longitude").join(
        repeated, F.col("postcode") == F.col("_dup_postcode"), "left")
    reason = (F.when(F.col("_dup_postcode").isNotNull(), F.lit("duplicate_postcode"))
              .when(no_coords, F.lit("no_coordinates"))
              .when(out_of_range, F.lit("out_of_range")))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("postcode", "latitude", "longitude", "reason"))


def colocated_postcodes(gazetteer: DataFrame) -> DataFrame:
    """Coordinates held by two or more distinct postcodes, with the sorted
    postcodes (the ties nearest-postcode matching must break)."""
    located = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    pairs = located.select(zero_signless("latitude").alias("latitude"), zero_signless("longitude").alias("longitude"),
                           "postcode").where(F.col("postcode").isNotNull()).dropDuplicates()
    return (pairs.groupBy("latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("postcode")).alias("postcodes"))
            .where(F.col("n") >= 2))


# Areas below this, in square kilometres, are rounding errors of points in one line.
_LEAST_AREA = 1e-6


def convex_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The corners of the smallest convex polygon around the points, in order."""
    points = np.unique(np.stack([x, y], 1), axis=0).tolist()
    if len(points) < 3:
        return np.array(points).reshape(-1, 2)

    def half(ordered: list) -> list:
        out: list = []
        for px, py in ordered:
            while len(out) > 1 and ((out[-1][0] - out[-2][0]) * (py - out[-2][1])
                                    <= (out[-1][1] - out[-2][1]) * (px - out[-2][0])):
                out.pop()
            out.append((px, py))
        return out[:-1]

    return np.array(half(points) + half(points[::-1]))


def polygon_area(corners: np.ndarray) -> float:
    """The area of a polygon with ``corners`` in order."""
    if len(corners) < 3:
        return 0.0
    x, y = (corners - corners[0]).T
    return float(abs(x @ np.roll(y, -1) - y @ np.roll(x, -1)) / 2)


def plane_km(latitude, longitude) -> tuple[Column, Column]:
    """A point in degrees on an equal-area plane, in kilometres."""
    radius = EARTH_RADIUS_M / 1000.0
    return F.radians(longitude) * radius, F.sin(F.radians(latitude)) * radius


_DISTRICT = ["country", "admin_district"]


def _district_corners(gazetteer: DataFrame) -> DataFrame:
    """Places of each district that can be corners of its outline, with the number of postcodes ``n`` spread over them.

    A district's polygon is the polygon around the corners of its parts, so parts
    are reduced first and no task holds all postcodes of a large district."""
    ship_package(gazetteer.sparkSession)
    x, y = plane_km("latitude", "longitude")
    placed = (gazetteer.where(in_range("latitude", "longitude") & F.col("admin_district").isNotNull())
              .select(*_DISTRICT, x.alias("x"), y.alias("y"), F.lit(1).cast("long").alias("n")))

    def corners(rows: pd.DataFrame) -> pd.DataFrame:
        found = convex_hull(rows["x"].to_numpy(), rows["y"].to_numpy())
        return pd.DataFrame({"country": rows["country"].iloc[0], "admin_district": rows["admin_district"].iloc[0],
                             "x": found[:, 0], "y": found[:, 1], "n": [int(rows["n"].sum())] + [0] * (len(found) - 1)})

    return placed.groupBy(*_DISTRICT, F.pmod(F.xxhash64("x", "y"), F.lit(16))).applyInPandas(corners, placed.schema)


def district_outlines(gazetteer: DataFrame) -> DataFrame:
    """The smallest convex polygon around the postcodes of each (country, district), on the plane of
    ``plane_km``: ``country, admin_district, postcodes, area_km2, corners``.  One place, or places in one
    line, have area 0."""
    def outline(rows: pd.DataFrame) -> pd.DataFrame:
        found = convex_hull(rows["x"].to_numpy(), rows["y"].to_numpy())
        area = polygon_area(found)
        return pd.DataFrame({"country": [rows["country"].iloc[0]], "admin_district": [rows["admin_district"].iloc[0]],
                             "postcodes": [int(rows["n"].sum())], "area_km2": [area if area >= _LEAST_AREA else 0.0],
                             "corners": [[{"x": x, "y": y} for x, y in found.tolist()]]})

    return _district_corners(gazetteer).groupBy(*_DISTRICT).applyInPandas(
        outline, "country string, admin_district string, postcodes long, area_km2 double, corners array<struct<x: double, y: double>>")


def district_density(gazetteer: DataFrame) -> DataFrame:
    """Postcodes per square kilometre of the convex extent of each (country,
    district), on an equal-area plane.  Columns ``country, admin_district, postcodes,
    area_km2, postcodes_per_km2``; one place, or places in one line, have area 0 and
    no density."""
    return district_outlines(gazetteer).drop("corners").withColumn(
        "postcodes_per_km2", F.when(F.col("area_km2") > 0, F.col("postcodes") / F.col("area_km2")))
