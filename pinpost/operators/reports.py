"""Reports over an enriched table (``latitude, longitude, postcode, country,
admin_district, nhs_ha, distance``).

Every report is one aggregation: a partial aggregate per task, one exchange,
and a final aggregate, so its cost is a single scan of the pruned columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinpost.functions.rounding import pct, pct2, round2
from pinpost.schemas import QUALITY_METRICS


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``count``, all rows included."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def postcode_frequency(df: DataFrame) -> DataFrame:
    """Rows per non-null postcode (exact text): ``postcode, count``."""
    return df.where(F.col("postcode").isNotNull()).groupBy("postcode").agg(F.count(F.lit(1)).alias("count"))


def top_postcodes(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent postcodes, ties broken by the smaller postcode
    (a ``TakeOrderedAndProject``: each task keeps only its top ``k``)."""
    return postcode_frequency(df).orderBy(F.desc("count"), F.asc("postcode")).limit(k)


def quality_aggregates() -> list[Column]:
    """The eight quality figures as aggregate expressions, in report order."""
    total = F.count(F.lit(1))
    nulls = F.count_if(F.col("postcode").isNull())
    valid = F.count("postcode")
    return [
        total.alias("total_records"),
        nulls.alias("null_postcodes"),
        valid.alias("valid_postcodes"),
        pct2(nulls, total).alias("pct_null_postcode"),
        pct2(valid, total).alias("pct_valid_postcode"),
        F.count_distinct("postcode").alias("distinct_postcodes"),
        round2(F.avg("distance")).alias("avg_distance"),
        round2(F.stddev_samp("distance")).alias("std_distance"),
    ]


def quality_stats(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The quality report: total, null and valid postcode counts, their
    shares (2 decimals, halves up, from the exact ratio), distinct postcodes,
    and mean and sample standard deviation of distance (2 decimals).

    With ``by``, one row per group; otherwise exactly one row, also for an
    empty table (counts 0, the rest null)."""
    if by:
        return df.groupBy(*by).agg(*quality_aggregates())
    return df.agg(*quality_aggregates())


def null_counts(df: DataFrame, columns: tuple[str, ...] = ("postcode", "country", "latitude", "longitude")) -> DataFrame:
    """One row: ``null_<column>`` counts."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in columns])


def null_percentages(df: DataFrame,
                     columns: tuple[str, ...] = ("postcode", "country", "latitude", "longitude")) -> DataFrame:
    """One row: ``pct_null_<column>``, rounded to 2 decimals; null when empty."""
    total = F.count(F.lit(1))
    return df.agg(*[pct2(F.count_if(F.col(c).isNull()), total).alias(f"pct_null_{c}") for c in columns])


def coverage_summary(df: DataFrame) -> DataFrame:
    """One unrounded row: null shares of postcode and country, distinct
    postcodes, mean distance."""
    total = F.count(F.lit(1))
    return df.agg(
        pct(F.count_if(F.col("postcode").isNull()), total).alias("pct_null_postcode"),
        pct(F.count_if(F.col("country").isNull()), total).alias("pct_null_country"),
        F.count_distinct("postcode").alias("distinct_postcodes"),
        F.avg("distance").alias("avg_distance_to_postcode"),
    )


def preview_rows(df: DataFrame, order_by: list[str] | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, nulls last)."""
    order_by = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def quality_stats_long(stats: DataFrame) -> DataFrame:
    """The one-row quality report as eight ``(metric, Valor)`` rows."""
    wide = stats.select(*[F.col(c).cast("double").alias(c) for c in QUALITY_METRICS])
    return wide.unpivot([], QUALITY_METRICS, "metric", "Valor")


def quality_series(stats: DataFrame) -> DataFrame:
    """The two labelled pairs charted from the quality report:
    coverage (valid, null) and distance (mean, stddev)."""
    pairs = [("coverage", "valid", "pct_valid_postcode"), ("coverage", "null", "pct_null_postcode"),
             ("distance", "mean", "avg_distance"), ("distance", "stddev", "std_distance")]
    items = F.array(*[F.struct(F.lit(s).alias("series"), F.lit(label).alias("label"),
                               F.col(m).cast("double").alias("value")) for s, label, m in pairs])
    return stats.select(F.inline(items))


def approx_distinct_postcodes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null postcodes (relative
    standard deviation ``rsd``); 0 on an empty table."""
    return df.agg(F.approx_count_distinct("postcode", rsd).alias("approx_distinct_postcodes"))


def approx_distance_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of distance, each an actual value with
    rank error at most ``1 / accuracy`` of the count; null when no distances."""
    q = F.percentile_approx("distance", [0.5, 0.9, 0.99], accuracy)
    return df.agg(q.alias("q")).select(
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_postcodes(df: DataFrame, support: float = 0.0015) -> DataFrame:
    """Postcodes holding at least ``support`` of the non-null postcode rows,
    with their counts.

    Counting is a partial-then-final hash aggregation, so memory per task is
    bounded by the postcodes it sees and spills beyond that.  The threshold
    comes from one scalar aggregate computed first."""
    m = df.agg(F.count("postcode").alias("m")).first()["m"]
    return (postcode_frequency(df).where(F.col("count") >= F.lit(m * support))
            .select("postcode", F.col("count").alias("est_count")))
