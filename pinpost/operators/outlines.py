"""Finding the outlines that hold a point.

An outline is a convex polygon, so a point lies in it if it lies on the inner side of all
edges.  A grid is laid over the plane, and each cell lists the outlines that reach into it,
each with only those edges that cross the cell: a cell deep inside an outline has none to test.
A point meets the one row of its cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.session import ship_package, write_and_read

# Cells that all outlines together cover, roughly, whatever their size and number.
CELLS = 50_000
# Largest number of (outline, cell) rows that is sent to every executor; each is some 200 bytes.
MOST_BROADCAST = 2_000_000
# A point this close to an edge, in units of the plane, counts as on it.
ON_EDGE = 1e-9


def edges_of(corners: np.ndarray) -> np.ndarray:
    """For each edge of a convex polygon (corners in order) a, b and c, so that a*x + b*y + c is a
    point's distance from the edge, positive on the inner side."""
    ahead = np.roll(corners, -1, axis=0) - corners
    normal = np.stack([-ahead[:, 1], ahead[:, 0]], 1) / np.hypot(*ahead.T)[:, None]
    edges = np.c_[normal, -(normal * corners).sum(1)]
    middle = corners.mean(0)
    return edges if edges[0] @ [*middle, 1] > 0 else -edges


def cells_of(edges: np.ndarray, corners: np.ndarray, size: float) -> list[tuple[int, int, list]]:
    """The grid cells that the polygon reaches into, each with the edges that cross it."""
    low, high = (np.floor(f(corners, axis=0) / size).astype(int) for f in (np.min, np.max))
    out = []
    for row in range(low[1], high[1] + 1):
        columns = np.arange(low[0], high[0] + 1)
        middle = np.c_[(columns + 0.5) * size, np.full(len(columns), (row + 0.5) * size), np.ones(len(columns))]
        distance, reach = middle @ edges.T, np.abs(edges[:, :2]).sum(1) * size / 2 + 2 * ON_EDGE
        for i in np.flatnonzero((distance >= -reach).all(1)):
            out.append((int(columns[i]), row, edges[distance[i] < reach].tolist()))
    return out


def holding_outlines(points: DataFrame, outlines: DataFrame, x: Column, y: Column) -> DataFrame:
    """``points`` with ``held_by``: an array of the ``outline`` values of all outlines that hold the point
    (``x``, ``y``), edges included.

    ``outlines`` has ``outline`` (any value) and ``corners``, an array of (x, y) in order with at least three
    that don't lie in one line.  Null points are held by none.  The points are not moved while the index
    is of usual size."""
    ship_package(points.sparkSession)
    outlines = write_and_read(outlines.select("outline", "corners"), "outlines")
    span = lambda c: F.array_max(f"corners.{c}") - F.array_min(f"corners.{c}")
    covered = outlines.agg(F.sum(span("x") * span("y"))).first()[0] or 1.0
    size = float(np.sqrt(covered / CELLS))

    def index(parts):
        for rows in parts:
            out = []
            for own, corners in zip(rows["outline"], rows["corners"]):
                corners = np.array([[c["x"], c["y"]] for c in corners])
                out += [(own, *cell) for cell in cells_of(edges_of(corners), corners, size)]
            yield pd.DataFrame(out, columns=["outline", "_cx", "_cy", "edges"])

    keyed = outlines.select(F.to_json(F.struct("outline")).alias("outline"), "corners")
    cells = write_and_read(keyed.mapInPandas(index, "outline string, _cx long, _cy long, edges array<array<double>>"), "outline-cells")
    value = F.from_json("outline", outlines.select("outline").schema)["outline"]
    table = cells.groupBy("_cx", "_cy").agg(F.collect_list(F.struct(value.alias("outline"), "edges")).alias("_near"))
    if cells.count() <= MOST_BROADCAST:
        table = F.broadcast(table)
    placed = points.withColumns({"_x": x, "_y": y}).withColumns({"_cx": F.floor(F.col("_x") / size), "_cy": F.floor(F.col("_y") / size)})
    inside = F.filter("_near", lambda o: F.forall(o["edges"], lambda e: e[0] * F.col("_x") + e[1] * F.col("_y") + e[2] >= -ON_EDGE))
    held = F.coalesce(F.transform(inside, lambda o: o["outline"]), F.array())
    return placed.join(table, ["_cx", "_cy"], "left").select(*points.columns, held.alias("held_by"))
