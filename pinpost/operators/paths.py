"""Work along each device's path, its points in order of time.

What happens at a point depends on the points before it, so a path can't be cut at
will; but one device may send a large share of all points.  All points are therefore
ordered by device and time and cut into slices of about equal size, wherever that
falls.  Each slice is worked on by itself and reports what the next one has to know.
These reports, a few numbers for each slice, are put together on Spark's driver, and a
second pass over what depends on them gives the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pinpost.functions.coordinates import in_range
from pinpost.functions.geo import EARTH_RADIUS_M, haversine_m
from pinpost.operators.spatial import attach_candidates
from pinpost.session import ship_package, write_and_read

ROWS_PER_SLICE = 250_000
STAY_RADIUS_M = 200.0
SWITCH_COST_M = 50.0
# Faster than any airliner, in metres a second, and how far positions of one place may lie apart.
MOST_SPEED, POSITION_ERROR_M = 350.0, 1_000.0
PATH = ["device_id", "at", "latitude", "longitude"]
# What a row of a slice belongs to while postcodes are chosen; rows with their choice have none of these.
FIRST_RUN, LAST_RUN, REPORT = range(3)


def path_points(points: DataFrame) -> DataFrame:
    """The distinct ``device_id, recorded_at, latitude, longitude`` of ``points``, without
    nulls and coordinates out of range; -0 counts as 0."""
    return (points.where(F.col("device_id").isNotNull() & F.col("recorded_at").isNotNull() & in_range("latitude", "longitude"))
            .select("device_id", "recorded_at", "latitude", "longitude").dropDuplicates())


def in_slices(df: DataFrame, order: list[str], rows_per_slice: int = ROWS_PER_SLICE,
              work: Callable[[pa.Table], pa.Table] | None = None, schema: str | None = None) -> DataFrame:
    """``df`` as a stored table with an integer ``slice``: consecutive ranges of about
    ``rows_per_slice`` rows in the given order.  Rows within a slice come in any order.

    With ``work``, what it makes of each slice is stored instead, with the given ``schema``.  It gets
    the slice where that is cut, so the rows aren't shuffled again to bring a slice together."""
    rows = Observation("rows")
    df = write_and_read(df.observe(rows, F.count(F.lit(1)).alias("rows")), "unsliced")
    slices = max(1, -(-rows.get["rows"] // rows_per_slice))
    sliced = df.repartitionByRange(slices, *order).withColumn("slice", F.spark_partition_id())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            yield from work(pa.Table.from_batches(found)).to_batches()

    return write_and_read(sliced.mapInArrow(whole, schema) if work else sliced, "slices")


# ---------------------------------------------------------------- stays

class Opening(NamedTuple):
    """The point that opened a stretch."""
    device: str
    at: int
    latitude: float
    longitude: float


def _metres(lat1, lon1, lat2, lon2):
    """Haversine distances between points in degrees, as ``geo.haversine_m``."""
    p1, l1, p2, l2 = (np.radians(x) for x in (lat1, lon1, lat2, lon2))
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, a)))


def stretch_starts(device: np.ndarray, lat: np.ndarray, lon: np.ndarray, radius_m: float,
                   opening: Opening | None = None) -> list[int]:
    """Where each stretch begins, in rows sorted along the paths; ``device`` numbers them.
    With the ``opening`` of a stretch from before, the first one begins at -1 if it goes on."""
    n = len(device)
    ends = np.searchsorted(device, device, "right")
    far = np.ones(n + 1, bool)  # surely a new stretch if the one before began a row earlier
    far[1:n] = (device[1:] != device[:-1]) | (_metres(lat[1:], lon[1:], lat[:-1], lon[:-1]) > radius_m)

    def leaves(at: tuple[float, float], begin: int, end: int) -> int:
        """The first row from ``begin`` on that is too far from ``at``, else ``end``."""
        step = 8
        while begin < end:
            part = slice(begin, min(end, begin + step))
            out = np.flatnonzero(_metres(at[0], at[1], lat[part], lon[part]) > radius_m)
            if len(out):
                return begin + int(out[0])
            begin, step = part.stop, step * 4
        return end

    starts, i = [], 0
    if opening and n:
        i = leaves(opening[2:], 0, int(ends[0]))
        starts += [-1] if i else []
    while i < n:
        starts.append(i)
        i = i + 1 if far[i + 1] else leaves((lat[i], lon[i]), i + 1, int(ends[i]))
    return starts


def _reach(opening: Opening, box: list[float]) -> float:
    """A distance that no point of a box (lowest and highest latitude and longitude) exceeds."""
    up = math.radians(max(abs(opening.latitude - x) for x in box[:2]))
    across = math.radians(max(abs(opening.longitude - x) for x in box[2:]))
    half = math.sqrt(min(1.0, (up / 2) ** 2 + (across / 2) ** 2))
    return 2 * EARTH_RADIUS_M * math.asin(half) * (1 + 1e-9)


def stay_points(points: DataFrame, radius_m: float = STAY_RADIUS_M, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Where each device stayed: stretches of two or more consecutive points that lie within
    ``radius_m`` of the first of them.

    A path is ordered by ``recorded_at``, ``latitude`` and ``longitude``; repeated points count once, and
    points without a device, time or usable coordinates are left out.  Returns ``device_id, started_at,
    ended_at, latitude, longitude, points``, with the coordinates of the first point."""
    spark = points.sparkSession
    ship_package(spark)
    rows = path_points(points).select("device_id", F.unix_micros("recorded_at").alias("at"), "latitude", "longitude")
    ordered = in_slices(rows, PATH, rows_per_slice)
    openings: dict[int, Opening | None] = {}

    def cut(table: pa.Table):
        table = table.sort_by([(c, "ascending") for c in PATH])
        names = table.column("device_id").to_pylist()
        device = np.cumsum([0] + [a != b for a, b in zip(names, names[1:])])
        at, lat, lon = (table.column(c).to_numpy() for c in PATH[1:])
        opening = openings.get(table.column("slice")[0].as_py())
        starts = stretch_starts(device, lat, lon, radius_m, opening)
        point = lambda i: opening if i < 0 else Opening(names[i], int(at[i]), float(lat[i]), float(lon[i]))
        return table, names, at, lat, lon, starts, point

    def report(table: pa.Table) -> pa.Table:
        table, names, at, lat, lon, starts, point = cut(table)
        box = [float(f(x)) for x in (lat, lon) for f in (np.min, np.max)] if names[0] == names[-1] else None
        first, last = point(0), point(starts[-1])
        return pa.table({"slice": table.column("slice")[:1], "first": [list(map(str, first))], "last": [list(map(str, last))],
                         "box": pa.array([box], pa.list_(pa.float64()))})

    def reports(slices: DataFrame) -> dict[int, list]:
        found = slices.groupBy("slice").applyInArrow(report, "slice int, first array<string>, last array<string>, box array<double>")
        read = lambda p: Opening(p[0], int(p[1]), float(p[2]), float(p[3]))
        return {r.slice: [read(r.first), read(r.last), r.box] for r in found.collect()}

    known = reports(ordered)
    while True:
        # At first every slice is taken to begin a stretch.  Where it goes on with one instead, it is cut again;
        # what it hands on is then mostly the same as before, so few slices need a third time.
        again, carried = [], None
        for number in sorted(known):
            first, last, box = known[number]
            opening = carried if carried and carried.device == first.device else None
            if opening and _metres(*opening[2:], *first[2:]) > radius_m:
                opening = None
            if opening != openings.get(number):
                openings[number] = opening
                again.append(number)
                if opening and box and _reach(opening, box) <= radius_m:
                    last = known[number][1] = opening  # the device stayed all the time
            carried = last
        if not again:
            break
        known |= reports(ordered.where(F.col("slice").isin(again)))

    def stretches(table: pa.Table) -> pa.Table:
        table, names, at, lat, lon, starts, point = cut(table)
        found = [point(i) for i in starts]
        bounds = np.r_[np.maximum(starts, 0), len(names)]
        return pa.table({"device_id": pa.array([p.device for p in found], pa.string()), "started": [p.at for p in found],
                         "latitude": [p.latitude for p in found], "longitude": [p.longitude for p in found],
                         "ended": at[bounds[1:] - 1], "points": np.diff(bounds)})

    parts = ordered.groupBy("slice").applyInArrow(
        stretches, "device_id string, started long, latitude double, longitude double, ended long, points long")
    return (parts.groupBy("device_id", "started", "latitude", "longitude").agg(F.max("ended").alias("ended"), F.sum("points").alias("points"))
            .where(F.col("points") > 1)
            .select("device_id", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"),
                    "latitude", "longitude", "points"))


# ---------------------------------------------------------------- smoothed postcodes

def cheapest_path(steps: list[dict[str, float]], switch: float, begin: dict[str, float] | None = None) -> tuple[dict[str, float], list]:
    """The least cost of ending with each option of the last step, and for every step the options
    that each one is best reached from.  A change of option costs ``switch``.  ``begin`` limits the first
    step's options and gives their costs."""
    costs = steps[0] if begin is None else begin
    came = []
    for options in steps[1:]:
        best = min(costs, key=costs.get)
        change = costs[best] + switch
        came.append({o: o if costs.get(o, math.inf) <= change else best for o in options})
        costs = {o: d + min(costs.get(o, math.inf), change) for o, d in options.items()}
    return costs, came


def chosen_path(steps: list[dict[str, float]], switch: float, first: str | None, last: str | None) -> list[str]:
    """The option for each step with the least total cost, given that of the ``first`` or ``last`` one."""
    costs, came = cheapest_path(steps, switch, {first: steps[0][first]} if first else None)
    path = [last or min(costs, key=costs.get)]
    for source in reversed(came):
        path.append(source[path[-1]])
    return path[::-1]


def _join_slices(known: dict[int, dict], switch: float) -> dict[int, list[str | None]]:
    """For each slice the options of its first and last step where they depend on its neighbours.

    ``known`` has per slice its first and last ``device``, the costs ``from_first`` by first option up to
    the first step where all paths meet, the costs ``to_last`` by last option from the last such step on,
    and instead of both ``across`` (first option to last option to cost) if there is no such step."""
    ends: dict[int, list[str | None]] = {n: [None, None] for n in known}
    order = sorted(known)
    position = 0
    while position < len(order):
        # A chain: a slice, all that follow without a meeting step, and the one that ends it.
        chain = [order[position]]
        while position + 1 < len(order) and known[order[position]]["device"][1] == known[order[position + 1]]["device"][0]:
            position += 1
            chain.append(order[position])
            if known[order[position]]["across"] is None:
                break
        else:
            position += 1
        if len(chain) == 1:
            continue
        costs, trail = known[chain[0]]["to_last"], []
        for number in chain[1:]:
            own = known[number]
            best = min(costs, key=costs.get)
            enter = {a: (a, costs[a]) if costs.get(a, math.inf) <= costs[best] + switch else (best, costs[best] + switch)
                     for a in own["across"] or own["from_first"]}
            if own["across"] is None:
                first = min(enter, key=lambda a: enter[a][1] + own["from_first"][a])
                trail.append((number, {None: first}, enter))
                costs = {None: 0.0}
            else:
                through = {b: min(own["across"], key=lambda a: enter[a][1] + own["across"][a][b])
                           for b in next(iter(own["across"].values()))}
                trail.append((number, through, enter))
                costs = {b: enter[a][1] + own["across"][a][b] for b, a in through.items()}
        last = min(costs, key=costs.get)
        for number, through, enter in reversed(trail):
            first = through[last]
            ends[number][0] = first
            if last is not None:
                ends[number][1] = last
            last = enter[first][0]
        ends[chain[0]][1] = last
    return ends


def smooth_postcodes(points: DataFrame, gazetteer: DataFrame, radius_m: float = 100.0, switch_m: float = SWITCH_COST_M,
                     rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """A postcode for each point in view of its device's whole path.

    Every point can have any postcode within ``radius_m``; of postcodes in one place only the smallest counts.
    Per device, the sum of all distances in metres plus ``switch_m`` for each two consecutive points with different
    postcodes is as small as possible.  Points are those of ``path_points``; those without a postcode in reach are left
    out.  Returns ``device_id, recorded_at, latitude, longitude, postcode, distance``."""
    ship_package(points.sparkSession)
    found = attach_candidates(path_points(points), gazetteer, radius_m).where(F.size("candidates") > 0)
    options = found.select("device_id", F.unix_micros("recorded_at").alias("at"), "latitude", "longitude",
                           F.col("candidates.postcode").alias("postcodes"), F.col("candidates.distance").alias("distances"))

    def in_steps(table: pa.Table) -> tuple[pa.Table, list[dict[str, float]]]:
        """The table in order, with each point's options."""
        table = table.sort_by([(c, "ascending") for c in PATH])
        return table, [dict(zip(p, d)) for p, d in zip(table.column("postcodes").to_pylist(), table.column("distances").to_pylist())]

    def with_choice(table: pa.Table, steps: list[dict[str, float]], chosen: list[str]) -> pa.Table:
        return pa.table({**{c: table.column(c) for c in PATH}, "postcode": pa.array(chosen, pa.string()),
                         "distance": pa.array([s[c] for s, c in zip(steps, chosen)], pa.float64())})

    def settle(table: pa.Table) -> pa.Table:
        """Chooses for all points but those of the slice's first and last run, which can depend on its neighbours.
        These keep their options, and a row of its own says what the neighbours have to know."""
        table, steps = in_steps(table)
        names = table.column("device_id").to_pylist()
        # Runs begin at a new device, and where no option is shared with the point before, so that the change
        # costs the same whatever is chosen.
        starts = [i for i in range(len(names)) if not i or names[i] != names[i - 1] or steps[i].keys().isdisjoint(steps[i - 1])]
        inner, end = (starts[1], starts[-1]) if len(starts) > 1 else (len(names), len(names))
        chosen = []
        for i, j in zip(starts[1:], starts[2:]):
            chosen += chosen_path(steps[i:j], switch_m, None, None)
        head, tail, across = steps[:inner], steps[starts[-1]:], None
        if len(starts) == 1:
            ended = [cheapest_path(steps, switch_m, {a: d})[0] for a, d in steps[0].items()]
            across = [[costs.get(b, math.inf) for b in steps[-1]] for costs in ended]
        # From the last step back, the same costs hold.
        back, on = cheapest_path(head[::-1], switch_m)[0], cheapest_path(tail, switch_m)[0]
        report = pa.table({
            "device": [[names[0], names[-1]]], "first": [list(steps[0])], "last": [list(steps[-1])],
            "from_first": [[back[a] for a in steps[0]]], "to_last": [[on[b] for b in steps[-1]]],
            "across": pa.array([across], pa.list_(pa.list_(pa.float64())))})
        parts = [(None, with_choice(table.slice(inner, end - inner), steps[inner:end], chosen)), (FIRST_RUN, table.slice(0, inner).drop("slice")),
                 (LAST_RUN, table.slice(end).drop("slice")), (REPORT, report)]
        number = table.column("slice")[0].as_py()
        rows = pa.concat_tables([t.append_column("part", pa.array([part] * len(t), pa.int32())) for part, t in parts], promote_options="default")
        return rows.append_column("slice", pa.array([number] * len(rows), pa.int32())).select(columns)

    chosen_schema = "device_id string, at long, latitude double, longitude double, postcode string, distance double"
    schema = (f"slice int, part int, {chosen_schema}, postcodes array<string>, distances array<double>, device array<string>, first array<string>, "
              "last array<string>, from_first array<double>, to_last array<double>, across array<array<double>>")
    columns = T.StructType.fromDDL(schema).names
    settled = in_slices(options, PATH, rows_per_slice, settle, schema)

    known = {}
    for r in settled.where(F.col("part") == REPORT).collect():
        known[r.slice] = {"device": r.device, "from_first": dict(zip(r.first, r.from_first)), "to_last": dict(zip(r.last, r.to_last)),
                          "across": r.across and {a: dict(zip(r.last, row)) for a, row in zip(r.first, r.across)}}
    ends = _join_slices(known, switch_m)
    single = {number for number, own in known.items() if own["across"]}

    def choose(table: pa.Table) -> pa.Table:
        number, part = (table.column(c)[0].as_py() for c in ("slice", "part"))
        table, steps = in_steps(table)
        first, last = ends[number]
        return with_choice(table, steps, chosen_path(steps, switch_m, first if part == FIRST_RUN else None,
                                                     last if part == LAST_RUN or number in single else None))

    runs = settled.where(F.col("part").isin(FIRST_RUN, LAST_RUN)).select("slice", "part", *PATH, "postcodes", "distances")
    chosen = runs.groupBy("slice", "part").applyInArrow(choose, chosen_schema)
    return (settled.where(F.col("part").isNull()).select(*chosen.columns).unionByName(chosen)
            .select("device_id", F.timestamp_micros("at").alias("recorded_at"), "latitude", "longitude", "postcode", "distance"))


# ---------------------------------------------------------------- impossible moves

def impossible_moves(points: DataFrame, most_speed: float = MOST_SPEED, position_error_m: float = POSITION_ERROR_M,
                     rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Consecutive points of a device that no vehicle could connect, a sign that several senders share its id.

    A move is impossible if it is longer than ``position_error_m`` and what ``most_speed`` (metres a second) covers in the
    time between; two places at one time count too.  Points and their order are those of ``stay_points``.  Returns
    ``device_id, left_at, arrived_at, latitude, longitude, to_latitude, to_longitude, distance``."""
    ordered = in_slices(path_points(points).withColumnRenamed("recorded_at", "at"), PATH, rows_per_slice)
    point = F.struct(*PATH)
    # The last point of each slice precedes the first of the next; this is one row for each slice.
    last = ordered.groupBy("slice").agg(F.max(point).alias("_last"))
    carried = last.select("slice", F.lag("_last").over(Window.orderBy("slice")).alias("_carried"))
    within = F.lag(point).over(Window.partitionBy("slice").orderBy(*PATH))
    moves = (ordered.withColumn("_own", within).join(F.broadcast(carried), "slice")
             .withColumn("_from", F.coalesce("_own", "_carried")).where(F.col("_from.device_id") == F.col("device_id"))
             .withColumn("distance", haversine_m(F.col("_from.latitude"), F.col("_from.longitude"), F.col("latitude"), F.col("longitude"))))
    seconds = (F.unix_micros("at") - F.unix_micros("_from.at")) / 1e6
    return moves.where(F.col("distance") > position_error_m + most_speed * seconds).select(
        "device_id", F.col("_from.at").alias("left_at"), F.col("at").alias("arrived_at"), "_from.latitude", "_from.longitude",
        F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "distance")
