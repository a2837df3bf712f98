"""Daily summaries of enriched rows from which the figures of any range of days follow.

Counts add up, but distinct postcodes and medians don't, so a day keeps a sketch of
each: small, and mergeable in any order.  A postcode seen on several days leaves the same traces
in each day's sketch and counts once in their union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Registers of the distinct count, as a power of two: a standard error of 0.65%.
DISTINCT_BITS = 14
# Size of the quantile sketch: ranks are off by less than half a percent of the rows.
QUANTILE_SIZE = 1_000


def daily_summaries(enriched: DataFrame, day: str = "day") -> DataFrame:
    """One row for each ``day``: the rows, those with a postcode, and sketches of postcodes and distances."""
    return enriched.groupBy(day).agg(
        F.count(F.lit(1)).alias("total_records"), F.count("postcode").alias("valid_postcodes"), F.count("distance").alias("distances"),
        F.hll_sketch_agg("postcode", DISTINCT_BITS).alias("postcode_sketch"),
        F.kll_sketch_agg_double("distance", QUANTILE_SIZE).alias("distance_sketch"))


def period_figures(summaries: DataFrame, days: int = 30, day: str = "day") -> DataFrame:
    """For each day with a summary, the figures of the ``days`` days that end on it: ``period_end,
    total_records, valid_postcodes, distinct_postcodes, median_distance``.  Only summaries are read."""
    ends = summaries.select(F.col(day).alias("period_end"))
    later = summaries.withColumn("period_end", F.explode(F.sequence(F.col(day), F.date_add(day, days - 1))))
    merged = later.join(ends, "period_end").groupBy("period_end").agg(
        *[F.sum(c).alias(c) for c in ("total_records", "valid_postcodes", "distances")],
        F.hll_sketch_estimate(F.hll_union_agg("postcode_sketch")).alias("distinct_postcodes"),
        F.kll_merge_agg_double("distance_sketch", QUANTILE_SIZE).alias("distance_sketch"))
    median = F.when(F.col("distances") > 0, F.kll_sketch_get_quantile_double("distance_sketch", F.lit(0.5)))
    return merged.select("period_end", "total_records", "valid_postcodes", "distinct_postcodes", median.alias("median_distance"))
