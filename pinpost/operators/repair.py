"""Repairing coordinates that were damaged when they were typed or exported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.functions.coordinates import parse_coordinate
from pinpost.operators.spatial import DEFAULT_RADIUS_M, attach_nearest_postcode, choose_broadcast

# Each repair gives the latitude and longitude it makes of the texts ``lat`` and ``lon``.
REPAIRS = {
    "swap": lambda lat, lon: (parse_coordinate(lon), parse_coordinate(lat)),
    "comma": lambda lat, lon: tuple(parse_coordinate(F.translate(c, ",", ".")) for c in (lat, lon)),
    "letter": lambda lat, lon: tuple(parse_coordinate(F.translate(c, "Oo", "00")) for c in (lat, lon)),
    "lat_sign": lambda lat, lon: (-parse_coordinate(lat), parse_coordinate(lon)),
    "lon_sign": lambda lat, lon: (parse_coordinate(lat), -parse_coordinate(lon)),
}


def repair_coordinates(raw: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The rows of ``raw`` (texts ``lat`` and ``lon``, any other columns) that find no postcode
    within ``radius_m`` as they stand, but do after one repair and no other.

    Repairs are: swapping the two, a decimal comma, the letter O for a zero, and a lost
    minus sign of either.  A point that two repairs place near a postcode stays unrepaired, since
    nothing tells which is right.  Adds ``repair``, the repaired ``latitude`` and ``longitude``, and ``postcode``; new
    columns replace those of the same names.  Repeated rows are kept.

    Every repair is one more search of the same row, so rows are neither multiplied nor joined
    back together, and with a gazetteer of usual size they aren't moved at all."""
    strategy = "broadcast" if choose_broadcast(gazetteer) else "shuffle"

    def search(df: DataFrame, name: str, lat, lon) -> DataFrame:
        asked = df.withColumns({"_lat": lat, "_lon": lon})
        found = attach_nearest_postcode(asked, gazetteer, radius_m, "_lat", "_lon", strategy, attributes=[])
        match = F.struct(F.lit(name).alias("repair"), F.col("_lat").alias("latitude"), F.col("_lon").alias("longitude"), "postcode")
        return found.withColumn(f"_{name}", F.when(F.col("postcode").isNotNull(), match)).drop("_lat", "_lon", "postcode", "distance")

    rows = raw.select(F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("_row"))
    lat, lon = F.col("_row.lat"), F.col("_row.lon")
    rows = search(rows, "none", parse_coordinate(lat), parse_coordinate(lon)).where("_none is null").drop("_none")
    for name, repaired in REPAIRS.items():
        rows = search(rows, name, *repaired(lat, lon))
    matches = F.array_compact(F.array(*[F.col(f"_{name}") for name in REPAIRS]))
    new = ["repair", "latitude", "longitude", "postcode"]
    kept = [F.col(f"_row.`{c}`") for c in raw.columns if c.lower() not in new]
    return (rows.select("_row", matches.alias("_found")).where(F.size("_found") == 1)
            .select(*kept, *[F.col("_found")[0][c].alias(c) for c in new]))
