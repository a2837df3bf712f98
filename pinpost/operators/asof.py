"""As-of joins: for each row the latest value known before its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SECTION = 1_000_000


def _sections(times: DataFrame, count: int) -> list[int]:
    """Times that cut all rows of ``times`` (one column ``_t``) into ``count`` parts of about equal size."""
    if count < 2:
        return []
    return sorted({int(t) for t in times.withColumn("_t", F.col("_t").cast("double"))
                  .approxQuantile("_t", [i / count for i in range(1, count)], 0.1 / count)})


def latest_before(rows: DataFrame, values: DataFrame, keys: list[str], at: str, known_at: str, value: str,
                  rows_per_section: int = ROWS_PER_SECTION) -> DataFrame:
    """``rows`` with the column ``value``: the greatest ``value`` (a struct that begins with its time) among the rows of
    ``values`` with equal ``keys`` whose ``known_at`` is earlier than ``at``, else null.

    Both sides are put in one order per key and read through once, so no pairs are listed.  Time
    is cut into sections, and a key's rows are ordered within each section by themselves: a key
    with a large share of all rows spreads over many tasks.  What was known at the start of a section comes from one
    value for each key and earlier section.  Rows with a null key or time match nothing."""
    usable = F.lit(True)
    for column in [*keys, at]:
        usable &= F.col(column).isNotNull()
    event = rows.where(usable).select(*keys, F.unix_micros(at).alias("_t"), F.lit(0).alias("_kind"), F.struct(*rows.columns).alias("_row"),
                                      F.lit(None).cast(values.schema[value].dataType).alias("_value"))
    # At equal times rows come before values, which aren't known yet.
    known = values.where(F.col(known_at).isNotNull()).select(
        *keys, F.unix_micros(known_at).alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast(event.schema["_row"].dataType).alias("_row"),
        F.col(value).alias("_value"))
    times = rows.select(F.unix_micros(at).alias("_t"))
    cuts = _sections(times, max(1, -(-times.count() // rows_per_section)))
    section = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: F.col("_t") >= c)) if cuts else F.lit(0)
    events = event.unionByName(known).withColumn("_section", section.cast("int"))
    if cuts:
        # One row for each key and section, with the greatest value of the sections before.
        earlier = Window.partitionBy(*keys).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
        carried = (events.groupBy(*keys, "_section").agg(F.max("_value").alias("_value"))
                   .withColumn("_value", F.max("_value").over(earlier)).where("_value is not null")
                   .select(*keys, F.lit(None).cast("long").alias("_t"), F.lit(0).alias("_kind"),
                           F.lit(None).cast(event.schema["_row"].dataType).alias("_row"), "_value", "_section"))
        events = events.unionByName(carried)
    order = Window.partitionBy(*keys, "_section").orderBy(F.col("_t").asc_nulls_first(), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found = (events.withColumn("_latest", F.max("_value").over(order)).where("_row is not null")
             .select("_row.*", F.col("_latest").alias(value)))
    return found.unionByName(rows.where(~usable).withColumn(value, F.lit(None).cast(values.schema[value].dataType)))
