"""Clusters of nearby points: connected components of the graph linking two
points whose haversine distance is at most a radius.

Listing every linked pair would be quadratic in a dense spot, so links are
decided between grid cells instead of points:

* Points are mapped to 3-D and bucketed in cubes whose diagonal equals the
  chord of the radius, so all points of one cube are linked: a cube is a
  clique and becomes one vertex.
* Two cubes are linked when some point pair between them is.  The offset
  between two cubes bounds every distance between their points from below
  and above, so most neighbouring cube pairs are decided without looking at
  points.  Undecided pairs are refined into child cubes of half the edge,
  level by level, and a pair is dropped as soon as one link between its
  cubes is proven.  Once comparing the points of the undecided pairs costs little
  (or the cubes are centimetre-sized leaves), their points are compared.
* Components of the cube graph come from ``connected_components``, whose rounds
  grow with the logarithm of a chain's length.

Work grows with the number of occupied cubes and with the points lying
within a few centimetres of the radius from each other, never with the
square of a dense spot.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.functions.geo import EARTH_RADIUS_M, haversine_m, xyz
from pinpost.operators.components import connected_components
from pinpost.operators.skew import lookup
from pinpost.session import materialize

LEVELS = 12
_AXES = ("x", "y", "z")
_OFFSET = 1 << 20
# Points within the radius lie at most this many cubes apart on each axis.
_REACH = 2


def chord_of(radius_m: float) -> float:
    """Straight-line length of an arc of ``radius_m`` on the sphere."""
    return 2.0 * EARTH_RADIUS_M * math.sin(radius_m / (2.0 * EARTH_RADIUS_M))


def _cell_id(prefix: str) -> Column:
    """Pack a level-0 cube index into one BIGINT (21 bits per axis)."""
    cx, cy, cz = (F.col(f"{prefix}{a}") + _OFFSET for a in _AXES)
    return F.shiftleft(cx, 42).bitwiseOR(F.shiftleft(cy, 21)).bitwiseOR(cz)


def _bounds(delta: list[Column], edge: float) -> tuple[Column, Column]:
    near = F.sqrt(sum(F.pow(F.greatest(F.abs(d) - 1, F.lit(0)), 2) for d in delta)) * edge
    far = F.sqrt(sum(F.pow(F.abs(d) + 1, 2) for d in delta)) * edge
    return near, far


def point_clusters(points: DataFrame, radius_m: float = 100.0, levels: int = LEVELS,
                   max_point_pairs: int = 20_000_000) -> DataFrame:
    """Cluster distinct ``(latitude, longitude)`` points (in range, not null)
    linked within ``radius_m``.  One row per point: ``latitude, longitude,
    cluster_lat, cluster_lon`` (the smallest member by latitude, then
    longitude) and ``cluster_size``.

    Undecided cube pairs are refined until comparing their points costs at
    most ``max_point_pairs`` distance evaluations (or the leaves are reached)."""
    chord = chord_of(radius_m)
    edge0 = chord / math.sqrt(3.0)
    if EARTH_RADIUS_M / edge0 >= _OFFSET:
        raise ValueError(f"a radius of {radius_m} m is too small: cube numbers would not be unique")
    leaf = edge0 / (1 << levels)
    x, y, z = xyz("latitude", "longitude")
    nodes = points.select("latitude", "longitude").withColumns({
        "i_x": F.floor(x / leaf), "i_y": F.floor(y / leaf), "i_z": F.floor(z / leaf)})

    def at(level: int, prefix: str) -> list[Column]:
        return [F.shiftright(F.col(f"i_{a}"), levels - level).alias(f"{prefix}{a}") for a in _AXES]

    nodes = materialize(nodes.select("*", *at(0, "c"), _cell_id("c").alias("cell")))

    # Level 0: every occupied cube and its neighbours within reach.  Columns of cubes meet, not
    # cubes, so each is sent to 13 places instead of the 62 cubes around it.
    cubes = nodes.select(*[f"c{a}" for a in _AXES], "cell").dropDuplicates()
    columns = cubes.groupBy("cx", "cy").agg(F.collect_list("cz").alias("zs"))
    sides = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in range(_REACH + 1) for dy in range(-_REACH, _REACH + 1) if (dx, dy) >= (0, 0)])
    reach = (columns.select(F.col("cx").alias("sx"), F.col("cy").alias("sy"), F.col("zs").alias("own"), F.explode(sides).alias("o"))
             .select("sx", "sy", "own", (F.col("sx") + F.col("o.dx")).alias("cx"), (F.col("sy") + F.col("o.dy")).alias("cy")))
    met = (reach.join(columns, ["cx", "cy"]).select("sx", "sy", "cx", "cy", "zs", F.explode("own").alias("sz"))
           .select("sx", "sy", "sz", "cx", "cy", F.explode(F.filter("zs", lambda z: F.abs(z - F.col("sz")) <= _REACH)).alias("cz")))
    near, _ = _bounds([F.col(f"c{a}") - F.col(f"s{a}") for a in _AXES], edge0)
    once = (F.col("sx") != F.col("cx")) | (F.col("sy") != F.col("cy")) | (F.col("sz") < F.col("cz"))
    open_pairs = materialize(met.where(once & (near <= chord)).select(
        _cell_id("s").alias("a"), _cell_id("c").alias("b"), *[F.col(f"s{a}") for a in _AXES], *[F.col(f"c{a}").alias(f"t{a}") for a in _AXES]))
    # Even two cubes that touch have corners farther apart than the radius, so no link is certain yet.
    linked = points.sparkSession.createDataFrame([], "a long, b long")

    level = 0
    while True:
        counts = nodes.groupBy(*at(level, "k")).agg(F.count(F.lit(1)).alias("n"))
        s_n = counts.select(*[F.col(f"k{a}").alias(f"s{a}") for a in _AXES], F.col("n").alias("ns"))
        t_n = counts.select(*[F.col(f"k{a}").alias(f"t{a}") for a in _AXES], F.col("n").alias("nt"))
        cost = (open_pairs.join(s_n, [f"s{a}" for a in _AXES]).join(t_n, [f"t{a}" for a in _AXES])
                .agg(F.coalesce(F.sum(F.col("ns") * F.col("nt")), F.lit(0))).first()[0])
        if cost <= max_point_pairs or level == levels:
            break
        level += 1
        edge = edge0 / (1 << level)
        kids = nodes.select(*at(level - 1, "p"), *at(level, "k")).dropDuplicates()
        s_kids = kids.select(*[F.col(f"p{a}").alias(f"s{a}") for a in _AXES], *[F.col(f"k{a}").alias(f"sk{a}") for a in _AXES])
        t_kids = kids.select(*[F.col(f"p{a}").alias(f"t{a}") for a in _AXES], *[F.col(f"k{a}").alias(f"tk{a}") for a in _AXES])
        grown = open_pairs.join(s_kids, [f"s{a}" for a in _AXES]).join(t_kids, [f"t{a}" for a in _AXES])
        near, far = _bounds([F.col(f"tk{a}") - F.col(f"sk{a}") for a in _AXES], edge)
        grown = grown.where(near <= chord).withColumn("sure", far <= chord)
        linked = materialize(linked.unionByName(grown.where("sure").select("a", "b")).dropDuplicates())
        open_pairs = (grown.where(~F.col("sure")).join(linked, ["a", "b"], "left_anti")
                      .select("a", "b", *[F.col(f"sk{a}").alias(f"s{a}") for a in _AXES],
                              *[F.col(f"tk{a}").alias(f"t{a}") for a in _AXES]).dropDuplicates())
        open_pairs = materialize(open_pairs)

    # Cube pairs still undecided: compare their points.
    cube_points = nodes.select(*at(level, "k"), "latitude", "longitude")
    s_pts = cube_points.select(*[F.col(f"k{a}").alias(f"s{a}") for a in _AXES],
                               F.col("latitude").alias("slat"), F.col("longitude").alias("slon"))
    t_pts = cube_points.select(*[F.col(f"k{a}").alias(f"t{a}") for a in _AXES],
                               F.col("latitude").alias("tlat"), F.col("longitude").alias("tlon"))
    close = (open_pairs.join(s_pts, [f"s{a}" for a in _AXES]).join(t_pts, [f"t{a}" for a in _AXES])
             .where(haversine_m("slat", "slon", "tlat", "tlon") <= radius_m).select("a", "b"))
    edges = linked.unionByName(close).dropDuplicates().select(F.col("a").alias("src"), F.col("b").alias("dst"))

    labels = connected_components(cubes.select(F.col("cell").alias("id")), edges)
    members = materialize(nodes.select("latitude", "longitude", "cell").join(labels.withColumnRenamed("id", "cell"), "cell"))
    summary = members.groupBy("label").agg(
        F.min(F.struct("latitude", "longitude")).alias("first"), F.count(F.lit(1)).alias("cluster_size"))
    return lookup(members, summary, "label").select(
        "latitude", "longitude", F.col("first.latitude").alias("cluster_lat"),
        F.col("first.longitude").alias("cluster_lon"), "cluster_size")
