"""Nearest-postcode search as a distributed grid join.

Reverse geocoding gives each point the nearest gazetteer postcode within a
radius.  Spark has no spatial index, and a bare distance predicate would plan
a nested-loop join, so the search is turned into an equi-join:

* Both sides are mapped to 3-D coordinates on a sphere and bucketed in cubic
  cells of edge ``2 * r`` (``r`` = radius + 1 mm).  A point lives in one cell;
  a postcode is listed in the eight cells its radius can reach.  Any pair
  within ``r`` along the sphere shares a cell (a chord is never longer than
  its arc); poles and the antimeridian need no special case.
* The gazetteer is grouped into one row per cell holding an array of
  candidate postcodes.  Each point row joins its single cell and picks, with
  array functions, the candidate at the smallest haversine distance that is
  within the radius (ties to the smaller postcode).

One point row in gives one row out, so repeats and unmatched points are kept
without a join back.  The gazetteer is bounded (a country's postcodes), so the
cell table is broadcast when its measured size fits a budget and the point
side is never shuffled for the join; otherwise both sides are shuffled on the
cell key plus a salt hashed from each point row, with the cell table repeated
per salt, so a cell holding a large share of the points spreads over many
tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.functions.coordinates import in_range
from pinpost.functions.geo import EARTH_RADIUS_M, GRID_SLACK_M, home_cell, reach_cells

DEFAULT_RADIUS_M = 100.0
# Largest cell table broadcast to every executor; above it the join shuffles.
DEFAULT_BROADCAST_BUDGET_BYTES = 512 * 1024 * 1024
# Bytes of one candidate entry besides its text, with the row, key and hash slot of a
# cell of its own: most cells hold one or two entries.
_ENTRY_OVERHEAD_BYTES = 160
_CELL_KEYS = ["_cx", "_cy", "_cz"]
ATTRIBUTES = ["country", "admin_district", "nhs_ha"]


def usable_postcodes(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows that can ever match: both coordinates present, not NaN,
    and inside [-90, 90] x [-180, 180]."""
    return gazetteer.where(in_range("latitude", "longitude"))


def postcode_cells(gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """One row per grid cell with the array ``candidates`` of postcodes whose
    radius reaches the cell.  Entries are kept small, since the table is
    broadcast: the postcode, its latitude and longitude in radians and the
    cosine of its latitude."""
    g = usable_postcodes(gazetteer)
    phi, lam = F.radians("latitude"), F.radians("longitude")
    entry = F.struct(F.col("postcode").alias("postcode"), phi.alias("phi"), lam.alias("lam"),
                     F.cos(phi).alias("cos_phi"))
    exploded = g.select(entry.alias("c"), F.explode(reach_cells("latitude", "longitude", radius_m)).alias("cell"))
    # Grouped by the cell as one struct key, so the table is not already
    # partitioned the way the join needs: a shuffled join then reads both
    # sides from their own exchanges, which lets adaptive execution split a
    # cell that holds a large share of the points.
    grouped = exploded.groupBy("cell").agg(F.collect_list("c").alias("candidates"))
    return grouped.select(F.col("cell.cx").alias("_cx"), F.col("cell.cy").alias("_cy"),
                          F.col("cell.cz").alias("_cz"), "candidates")


def postcode_attributes(gazetteer: DataFrame, attributes: list[str]) -> DataFrame:
    """``postcode`` and its attributes, exactly one row per usable postcode
    (a repeated postcode keeps its smallest attributes), so the lookup can
    never multiply point rows."""
    firsts = (usable_postcodes(gazetteer).groupBy(F.col("postcode").alias("_pc"))
              .agg(F.min(F.struct(*attributes)).alias("_a")))
    return firsts.select("_pc", *[F.col(f"_a.{a}").alias(a) for a in attributes])


def _measure(gazetteer: DataFrame, attributes: list[str]) -> tuple[int, int]:
    """Upper estimates, from one aggregation over the gazetteer, of the
    broadcast sizes of ``postcode_cells`` (eight entries per usable postcode,
    each its postcode text plus a fixed overhead) and of
    ``postcode_attributes``."""
    def text(cols):
        return sum((F.coalesce(F.length(c), F.lit(0)) for c in cols), F.lit(0))

    row = usable_postcodes(gazetteer).agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(text(["postcode"])), F.lit(0)).alias("codes"),
        F.coalesce(F.sum(text(attributes)), F.lit(0)).alias("attrs")).first()
    cells = 8 * (row["n"] * _ENTRY_OVERHEAD_BYTES + row["codes"] * 2)
    table = row["n"] * (16 + 8 * (1 + len(attributes))) + (row["codes"] + row["attrs"]) * 2
    return int(cells), int(table)


def estimate_cell_table_bytes(gazetteer: DataFrame) -> int:
    """Measured upper estimate of the broadcast size of ``postcode_cells``."""
    return _measure(gazetteer, [])[0]


def choose_broadcast(gazetteer: DataFrame, strategy: str = "auto",
                     budget_bytes: int = DEFAULT_BROADCAST_BUDGET_BYTES) -> bool:
    """Whether to broadcast the cell table: ``broadcast``/``shuffle`` force a
    plan; ``auto`` broadcasts only when the measured size fits ``budget_bytes``."""
    if strategy == "broadcast":
        return True
    if strategy == "shuffle":
        return False
    if strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}")
    return estimate_cell_table_bytes(gazetteer) <= budget_bytes


def _distances(radius_m: float) -> Column:
    """Candidates of the joined cell within the radius, each as
    ``struct(distance, postcode)`` so that ordering compares the distance
    first and the postcode second.

    A bounding box drops most far candidates before the haversine: the
    latitude band of the radius, and the longitude band ``asin(sin d / cos
    lat)`` around the point (wrapping at the antimeridian, unbounded near the
    poles), with a millimetre of slack.  Uses the point's ``_phi``, ``_lam``,
    ``_cos_phi`` and ``_dlam``, computed once per row."""
    phi, lam, cos_phi, dlam = F.col("_phi"), F.col("_lam"), F.col("_cos_phi"), F.col("_dlam")
    band = (radius_m + GRID_SLACK_M) / EARTH_RADIUS_M

    def inside(c: Column) -> Column:
        off = F.abs(c["lam"] - lam)
        return (F.abs(c["phi"] - phi) <= band) & ((off <= dlam) | (off >= 2 * math.pi - dlam))

    def measure(c: Column) -> Column:
        a = (F.pow(F.sin((c["phi"] - phi) / 2.0), 2)
             + cos_phi * c["cos_phi"] * F.pow(F.sin((c["lam"] - lam) / 2.0), 2))
        d = 2.0 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
        return F.struct(d.alias("distance"), c["postcode"].alias("postcode"))

    return F.filter(F.transform(F.filter("candidates", inside), measure), lambda x: x["distance"] <= radius_m)


def _with_trig(df: DataFrame, lat: str, lon: str, radius_m: float) -> DataFrame:
    phi = F.radians(F.col(lat))
    sin_band = math.sin(min(math.pi / 2, (radius_m + GRID_SLACK_M) / EARTH_RADIUS_M))
    # Longitude half-width of the radius around the point; all longitudes
    # when the radius reaches over a pole.
    dlam = F.when(F.cos(phi) > sin_band, F.asin(F.lit(sin_band) / F.cos(phi))).otherwise(F.lit(math.pi))
    return df.withColumns({"_phi": phi, "_lam": F.radians(F.col(lon)), "_cos_phi": F.cos(phi),
                           "_dlam": dlam + 1e-12})


_TRIG = ["_phi", "_lam", "_cos_phi", "_dlam"]


def _join_cells(points: DataFrame, cells: DataFrame, lat: str, lon: str, radius_m: float,
                broadcast: bool, salt_buckets: int = 1) -> DataFrame:
    keyed = points.withColumns({
        k: F.when(in_range(lat, lon), v) for k, v in zip(_CELL_KEYS, home_cell(lat, lon, radius_m))})
    if broadcast:
        return keyed.join(F.broadcast(cells), _CELL_KEYS, "left").drop(*_CELL_KEYS)
    # Beyond the broadcast budget: shuffle both sides on the cell key and build
    # the per-partition hash table from the (bounded) cell side, so the large
    # point side is never sorted.  A cell may hold a large share of the points,
    # so each point row gets a salt hashed from all its columns (deterministic,
    # so a retried task sends every row to the same partition again) and the
    # cell table is repeated once per salt: a hot cell spreads over
    # ``salt_buckets`` partitions.
    salted = keyed.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(salt_buckets)))
    copies = cells.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
    keys = [*_CELL_KEYS, "_salt"]
    return salted.join(copies.hint("shuffle_hash"), keys, "left").drop(*keys)


def attach_nearest_postcode(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                            lat: str = "latitude", lon: str = "longitude", strategy: str = "auto",
                            budget_bytes: int = DEFAULT_BROADCAST_BUDGET_BYTES,
                            attributes: list[str] | None = None, salt_buckets: int = 16) -> DataFrame:
    """Add ``postcode``, the attributes and ``distance`` (metres) of the
    nearest postcode within ``radius_m`` to every row of ``points``.

    Rows without a match, out of range or with null coordinates get nulls.
    Every other column is kept and the row count never changes.  When the
    join is shuffled, ``salt_buckets`` spreads each cell over that many
    partitions (rows equal in every column share one).  The
    attributes are looked up by postcode after the nearest one is chosen,
    from a table broadcast when its measured size fits ``budget_bytes``."""
    attributes = ATTRIBUTES if attributes is None else attributes
    if strategy not in ("auto", "broadcast", "shuffle"):
        raise ValueError(f"unknown join strategy {strategy!r}")
    cell_bytes, table_bytes = _measure(gazetteer, attributes) if strategy == "auto" else (0, 0)
    broadcast = strategy == "broadcast" or (strategy == "auto" and cell_bytes <= budget_bytes)
    cells = postcode_cells(gazetteer, radius_m)
    joined = _with_trig(_join_cells(points, cells, lat, lon, radius_m, broadcast, salt_buckets), lat, lon, radius_m)
    best = F.array_min(_distances(radius_m))
    # As a generator's output, the best match is computed once: a later filter on
    # the postcode is not pushed below it as a second search.
    out = (joined.withColumn("_best", F.explode(F.array(best))).drop("candidates", *_TRIG)
           .withColumns({"postcode": F.col("_best.postcode"), "distance": F.col("_best.distance")})
           .drop("_best"))
    if not attributes:
        return out
    table = postcode_attributes(gazetteer, attributes)
    small = strategy == "broadcast" or (strategy == "auto" and table_bytes <= budget_bytes)
    if small:
        enriched = out.join(F.broadcast(table), F.col("postcode") == F.col("_pc"), "left").drop("_pc")
    else:  # a busy postcode, and all points without one, spread over many tasks
        salt = F.pmod(F.xxhash64(*points.columns), F.lit(salt_buckets))
        copies = table.withColumn("_own", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<bigint>")))
        enriched = (out.withColumn("_salt", salt)
                    .join(copies, (F.coalesce("postcode", F.lit("")) == F.col("_pc")) & (F.col("_salt") == F.col("_own")), "left")
                    .drop("_pc", "_salt", "_own"))
    return enriched.select(*[c for c in out.columns if c != "distance"], *attributes, "distance")


def reverse_geocode(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                    strategy: str = "auto", budget_bytes: int = DEFAULT_BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Enriched rows: ``latitude, longitude, postcode, country,
    admin_district, nhs_ha, distance``; one per input row, other columns
    dropped (after the join, so a shuffled join can salt by whole rows; column
    pruning keeps them out of the shuffle)."""
    out = attach_nearest_postcode(points, gazetteer, radius_m, strategy=strategy, budget_bytes=budget_bytes)
    return out.select("latitude", "longitude", "postcode", *ATTRIBUTES, "distance")


def repair_enriched(stored: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Enriched rows with the gaps of an outage mended, one per row of ``stored``.

    Rows without a postcode are matched again; if one is found, all attributes come
    from it.  Rows with a postcode keep it and their distance, and take missing area
    attributes from the gazetteer.  Repairing twice changes nothing more."""
    lost = F.col("_old.postcode").isNull()
    # Only rows without a postcode have coordinates here, so only they are searched for.
    masked = (stored.select(F.struct("latitude", "longitude", "postcode", *ATTRIBUTES, "distance").alias("_old"))
              .select("_old", *[F.when(lost, F.col(f"_old.{c}")).alias(c) for c in ("latitude", "longitude")]))
    found = (attach_nearest_postcode(masked, gazetteer, radius_m, attributes=[])
             .select("_old", F.col("distance").alias("_new_distance"), F.coalesce("_old.postcode", "postcode").alias("postcode")))
    # Of a repeated postcode, the row that matching uses, so that both agree.
    unusable = ~F.coalesce(in_range("latitude", "longitude"), F.lit(False))
    table = (gazetteer.where(F.col("postcode").isNotNull()).groupBy("postcode")
             .agg(F.min(F.struct(unusable.alias("_last"), *ATTRIBUTES)).alias("_own")))
    if _measure(gazetteer, ATTRIBUTES)[1] <= DEFAULT_BROADCAST_BUDGET_BYTES:
        table = F.broadcast(table)
    rematched = lost & F.col("postcode").isNotNull()
    return found.join(table, "postcode", "left").select(
        "_old.latitude", "_old.longitude", "postcode",
        *[F.when(rematched, F.col(f"_own.{a}")).when(lost, F.col(f"_old.{a}"))
          .otherwise(F.coalesce(f"_old.{a}", f"_own.{a}")).alias(a) for a in ATTRIBUTES],
        F.when(rematched, F.col("_new_distance")).otherwise(F.col("_old.distance")).alias("distance"))


def changed_matches(points: DataFrame, old: DataFrame, new: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """The distinct coordinates of ``points`` whose nearest postcode or distance differs between two
    gazetteer editions: ``latitude, longitude, old_postcode, old_distance, new_postcode``, the new
    area attributes and ``new_distance``.

    A match can only change where a postcode was added, moved or withdrawn within ``radius_m``.  So only
    coordinates near such a place are matched against both editions."""
    place = F.struct("latitude", "longitude")
    before, after = (usable_postcodes(g).groupBy("postcode").agg(F.min(place).alias(name)) for g, name in ((old, "_was"), (new, "_is")))
    moved = before.join(after, "postcode", "full").where(~F.col("_was").eqNullSafe(F.col("_is")))
    touched = moved.select("postcode", F.explode(F.array_compact(F.array("_was", "_is"))).alias("at")).select("postcode", "at.*")
    near = (attach_nearest_postcode(distinct_coordinates(points), touched, radius_m, attributes=[])
            .where(F.col("postcode").isNotNull()).select("latitude", "longitude"))
    matched = attach_nearest_postcode(near, old, radius_m, attributes=[]).withColumnsRenamed({"postcode": "old_postcode", "distance": "old_distance"})
    matched = attach_nearest_postcode(matched, new, radius_m).withColumnsRenamed({"postcode": "new_postcode", "distance": "new_distance"})
    return matched.where(~(F.col("old_postcode").eqNullSafe(F.col("new_postcode")) & F.col("old_distance").eqNullSafe(F.col("new_distance"))))


def distinct_coordinates(points: DataFrame) -> DataFrame:
    """Distinct ``(latitude, longitude)`` pairs.  Grouping normalizes floating
    keys, so -0 and 0 are one coordinate and come out as 0."""
    return points.select("latitude", "longitude").dropDuplicates()


def coordinate_postcode_cache(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                              strategy: str = "auto") -> DataFrame:
    """The nearest-postcode answer once per distinct coordinate; joining it
    back to the points on the coordinates reproduces ``reverse_geocode``."""
    return reverse_geocode(distinct_coordinates(points), gazetteer, radius_m, strategy)


def candidate_postcodes(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                        k: int = 10, strategy: str = "auto") -> DataFrame:
    """Ranked candidates per distinct in-range coordinate: the ``k`` nearest
    postcodes within the radius, by distance then postcode.  Columns
    ``latitude, longitude, rank, postcode, distance``."""
    coords = distinct_coordinates(points).where(in_range("latitude", "longitude"))
    broadcast = choose_broadcast(gazetteer, strategy)
    cells = postcode_cells(gazetteer, radius_m)
    joined = _with_trig(_join_cells(coords, cells, "latitude", "longitude", radius_m, broadcast, 16), "latitude",
                        "longitude", radius_m)
    ranked = F.slice(F.array_sort(_distances(radius_m)), 1, k)
    rows = F.transform(ranked, lambda c, i: F.struct((i + 1).alias("rank"), c["postcode"].alias("postcode"),
                                                     c["distance"].alias("distance")))
    return joined.select("latitude", "longitude", F.inline(rows))


def attach_candidates(points: DataFrame, gazetteer: DataFrame, radius_m: float = DEFAULT_RADIUS_M,
                      strategy: str = "auto") -> DataFrame:
    """Add ``candidates`` to every row of ``points``: all postcodes within ``radius_m`` as an array of
    ``distance`` and ``postcode``, nearest first.  Of postcodes with equal coordinates only the smallest counts.
    Without one in reach the array is empty or null."""
    places = (usable_postcodes(gazetteer).where("postcode is not null").groupBy("latitude", "longitude").agg(F.min("postcode").alias("postcode")))
    joined = _with_trig(_join_cells(points, postcode_cells(places, radius_m), "latitude", "longitude", radius_m,
                                    choose_broadcast(gazetteer, strategy), 16), "latitude", "longitude", radius_m)
    # As a generator's output the array is computed once, also if a later filter reads it.
    return joined.select(*points.columns, F.explode(F.array(F.array_sort(_distances(radius_m)))).alias("candidates"))


def widening_nearest(points: DataFrame, gazetteer: DataFrame,
                     radii: tuple[float, ...] = (100.0, 200.0, 400.0, 800.0, 1600.0),
                     strategy: str = "auto") -> DataFrame:
    """Nearest postcode per distinct coordinate within a radius that widens
    through ``radii`` until some postcode is found.

    Only every second radius is searched, the widest included, and each search takes the
    coordinates that the one before left unmatched: a coordinate settled early never pays for
    the long candidate lists of the wide radii.  All searches but the last are
    checkpointed, since the next one reads their remainder.  The answer equals the nearest postcode
    within the widest radius; ``radius_m`` is the smallest of ``radii`` that reaches it.
    Columns ``latitude, longitude, postcode, distance, radius_m``."""
    from pinpost.session import materialize

    # The cell table holds eight entries per postcode whatever the radius, so
    # one size check decides the join for every pass.
    strategy = "broadcast" if choose_broadcast(gazetteer, strategy) else "shuffle"
    radii = sorted(radii)
    searched = radii[::-1][::2][::-1]
    remaining, settled = distinct_coordinates(points), []
    for r in searched[:-1]:
        found = materialize(attach_nearest_postcode(remaining, gazetteer, r, strategy=strategy, attributes=[]))
        settled.append(found.where(F.col("postcode").isNotNull()))
        remaining = found.where(F.col("postcode").isNull()).select("latitude", "longitude")
    out = attach_nearest_postcode(remaining, gazetteer, searched[-1], strategy=strategy, attributes=[])
    for part in settled:
        out = out.unionByName(part)
    reaching = F.coalesce(*[F.when(F.col("distance") <= r, F.lit(int(r))) for r in radii])
    return out.select("latitude", "longitude", "postcode", "distance", reaching.alias("radius_m"))
