"""Finding when a service was down from its attempt log.

A score goes up by one with every failed attempt and down by one with every other, never
below zero.  Single failures are soon worn off; in an outage the score climbs.  It depends on the
whole log before, but a slice of the log acts on it in a simple way: only its sum and its lowest
partial sum matter.  So every slice is summed up by itself, the scores at the borders follow from
these sums, and all slices are then searched at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.operators.lookup import classify_attempts
from pinpost.operators.paths import ROWS_PER_SLICE, in_slices
from pinpost.session import ship_package, write_and_read

LEAST_SCORE = 5
_ORDER = ["at", "batch_id", "attempt"]
_EPISODE = "begins boolean, ends boolean, started long, peak long, peak_at long, attempts long, failed long, all_attempts long, all_failed long"


def scores(failed: np.ndarray, before: int) -> np.ndarray:
    """The score after each attempt, given the one before the first."""
    sums = np.cumsum(np.where(failed, 1, -1))
    return sums + np.maximum(before, -np.minimum.accumulate(sums))


def episodes(at: np.ndarray, failed: np.ndarray, before: int) -> list[tuple]:
    """The stretches with a score above zero, as rows of ``_EPISODE``: whether it begins and ends here, when it began,
    its highest score and when that was first reached, the attempts and failures up to then, and all of them."""
    score = scores(failed, before)
    up = np.r_[before > 0, score > 0]
    starts = np.flatnonzero(up[1:] & ~up[:-1])
    ends = np.flatnonzero(~up[1:] & up[:-1])
    if up[0]:
        starts = np.r_[0, starts]
    out = []
    for i, start in enumerate(starts.tolist()):
        end = int(ends[i]) if i < len(ends) else len(at)
        begins = not (i == 0 and up[0])
        if end == start:  # carried over, and over at once
            out.append((begins, True, None, 0, None, 0, 0, 0, 0))
            continue
        top = start + int(score[start:end].argmax())
        out.append((begins, i < len(ends), int(at[start]), int(score[top]), int(at[top]), top - start + 1,
                    int(failed[start:top + 1].sum()), end - start, int(failed[start:end].sum())))
    return out


def _joined(parts: list[tuple]) -> list[tuple]:
    """Whole episodes (started, peak, peak_at, attempts, failed) from parts in order that were cut at borders."""
    out, current = [], None
    for begins, ends, started, peak, peak_at, attempts, failed, all_attempts, all_failed in parts:
        if begins:
            current = [started, peak, peak_at, attempts, failed, all_attempts, all_failed]
        else:
            if peak > current[1]:
                current[1:5] = [peak, peak_at, current[5] + attempts, current[6] + failed]
            current[5:] = [current[5] + all_attempts, current[6] + all_failed]
        if ends:
            out.append(tuple(current[:5]))
            current = None
    return out + ([tuple(current[:5])] if current else [])


def service_outages(batches: DataFrame, attempts: DataFrame, least_score: int = LEAST_SCORE,
                    rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """The outages in an attempt log: ``started_at, ended_at, attempts, failed``.

    An attempt fails unless it is acceptable.  Attempts are taken in order of time, batch and attempt number; log
    rows repeated exactly count once.  An outage begins with the failure that lifts the score from zero and ends where the score is
    highest, if that is at least ``least_score``; both attempts and all between are counted."""
    ship_package(attempts.sparkSession)
    log = classify_attempts(attempts, batches).select(F.unix_micros("attempted_at").alias("at"), "batch_id", "attempt",
                                                      (~F.col("acceptable")).alias("failed"))
    ordered = in_slices(log, _ORDER, rows_per_slice)

    def in_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.ChunkedArray]:
        table = table.sort_by([(c, "ascending") for c in _ORDER])
        return table.column("at").to_numpy(), table.column("failed").to_numpy(), table.column("slice")[:1]

    def total(table: pa.Table) -> pa.Table:
        _, failed, number = in_order(table)
        sums = np.cumsum(np.where(failed, 1, -1))
        return pa.table({"slice": number, "sum": sums[-1:], "lowest": [int(sums.min())]})

    before, score = {}, 0
    for r in sorted(ordered.groupBy("slice").applyInArrow(total, "slice int, sum long, lowest long").collect()):
        before[r.slice] = score
        score = r["sum"] + max(score, -r.lowest)

    def find(table: pa.Table) -> pa.Table:
        at, failed, number = in_order(table)
        rows = episodes(at, failed, before[number[0].as_py()])
        columns = zip(*rows) if rows else [[]] * 9
        kinds = [pa.bool_()] * 2 + [pa.int64()] * 7
        names = [f.split()[0] for f in _EPISODE.split(", ")]
        return pa.table({"slice": pa.array([number[0].as_py()] * len(rows), pa.int32()), "place": pa.array(range(len(rows)), pa.int64()),
                         **{n: pa.array(c, k) for n, c, k in zip(names, columns, kinds)}})

    found = write_and_read(ordered.groupBy("slice").applyInArrow(find, f"slice int, place long, {_EPISODE}"), "episodes")
    # At most two parts of each slice touch a border.
    whole = F.col("begins") & F.col("ends")
    cut = [tuple(r)[2:] for r in found.where(~whole).orderBy("slice", "place").collect()]
    fields = "started long, peak long, peak_at long, attempts long, failed long"
    joined = attempts.sparkSession.createDataFrame(_joined(cut), fields)
    return (found.where(whole).select(*joined.columns).unionByName(joined).where(F.col("peak") >= least_score)
            .select(F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("peak_at").alias("ended_at"), "attempts", "failed"))
