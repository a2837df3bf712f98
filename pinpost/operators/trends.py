"""Postcodes whose share of all points grew beyond chance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pinpost.functions.calendar import utc_date
from pinpost.session import ship_package, write_and_read

RECENT_DAYS, EARLIER_DAYS = 7, 28
FALSE_ALARMS = 0.01
_TINY = 1e-300


def binomial_tail(reached: np.ndarray, trials: np.ndarray, chance: float) -> np.ndarray:
    """The probability of ``reached`` or more successes in ``trials``, each with the same ``chance``.

    It equals a regularized incomplete beta function, whose continued fraction takes a number of
    steps that grows with the square root of the counts, not with the counts."""
    reached, trials = np.asarray(reached, np.float64), np.asarray(trials, np.float64)
    if chance <= 0 or chance >= 1:
        return np.where((reached <= 0) | (chance >= 1), 1.0, 0.0)
    out = np.ones(len(reached))
    some = reached > 0
    a, b = reached[some], trials[some] - reached[some] + 1
    swap = chance > (a + 1) / (a + b + 2)  # the fraction settles fast on this side only
    a, b = np.where(swap, b, a), np.where(swap, a, b)
    x = np.where(swap, 1 - chance, chance)
    log_gamma = np.vectorize(math.lgamma, otypes=[np.float64])
    front = np.exp(log_gamma(a + b) - log_gamma(a) - log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    guard = lambda v: np.where(np.abs(v) < _TINY, _TINY, v)
    up, down = np.ones_like(x), 1 / guard(1 - (a + b) * x / (a + 1))
    value = down.copy()
    m = 1
    while len(a):
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            down, up = 1 / guard(1 + step * down), guard(1 + step / up)
            value = value * down * up
        if (np.abs(down * up - 1) < 1e-14).all():
            break
        m += 1
    out[some] = np.where(swap, 1 - front * value, front * value)
    return np.clip(out, 0, 1)


def rising_postcodes(rows: DataFrame, recent_days: int = RECENT_DAYS, earlier_days: int = EARLIER_DAYS,
                     false_alarms: float = FALSE_ALARMS) -> DataFrame:
    """Per postcode of ``rows`` (``postcode``, ``recorded_at``) its points in the last ``recent_days`` days and in the
    ``earlier_days`` before, and whether it is ``rising``.

    ``p_value`` is the chance of as many recent points if the postcode had grown like all others together.  It is
    judged in view of the number of postcodes, so that random data gives a rising one in ``false_alarms`` of all reports at most.
    Days are UTC dates of ``recorded_at``; the last is the latest that occurs.  Rows without a postcode or time are left out."""
    ship_package(rows.sparkSession)
    # One row per postcode and day is all that is needed from here on.
    daily = write_and_read(rows.where(F.col("postcode").isNotNull() & F.col("recorded_at").isNotNull())
                           .groupBy("postcode", utc_date("recorded_at").alias("day")).count(), "postcode-days")
    last = F.lit(daily.agg(F.max("day")).first()[0]).cast("date")
    age = F.date_diff(last, "day")
    counts = (daily.where(age < recent_days + earlier_days).groupBy("postcode")
              .agg(F.sum(F.when(age < recent_days, F.col("count")).otherwise(0)).alias("recent_points"),
                   F.sum(F.when(age >= recent_days, F.col("count")).otherwise(0)).alias("earlier_points")))
    counts = write_and_read(counts, "postcode-periods")
    recent, earlier, postcodes = counts.agg(F.sum("recent_points"), F.sum("earlier_points"), F.count(F.lit(1))).first()
    share = recent / (recent + earlier) if postcodes else 0.0

    @F.pandas_udf("double")
    def chance(reached: pd.Series, before: pd.Series) -> pd.Series:
        return pd.Series(binomial_tail(reached.to_numpy(), (reached + before).to_numpy(), share))

    return (counts.withColumn("p_value", chance("recent_points", "earlier_points"))
            .withColumn("rising", F.col("p_value") * postcodes <= false_alarms))
