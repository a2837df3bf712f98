"""Running quality figures over a stream of enriched rows.

Counts and distance moments are additive, so each micro-batch contributes
one aggregate row that is merged into the running totals (the standard
deviation uses the pairwise update of count, mean and sum of squared
deviations, which stays exact in floating point).  Distinct postcodes are
not additive: the set of postcodes seen so far is kept as a table, and each
micro-batch adds only the postcodes absent from it (an anti-join).

State is versioned by micro-batch: batch ``N`` reads the totals and the
postcode set written by batches before ``N`` and writes its own ``epoch=N``
folders, replacing them on replay.  A restart therefore resumes from the
last committed batch without recounting any row.  Every WHOLE_SET_EVERY
batches the whole postcode set is written once more, so that a batch reads few
folders however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pinpost.functions.rounding import pct2, round2
from pinpost.session import path_exists, scratch_path
from pinpost.sources.tables import GEOCODED_POINTS
from pinpost.streaming.sources import read_table_stream, run_until_caught_up

TOTALS = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("total_records", T.LongType()),
    T.StructField("null_postcodes", T.LongType()),
    T.StructField("valid_postcodes", T.LongType()),
    T.StructField("distinct_postcodes", T.LongType()),
    T.StructField("n_distance", T.LongType()),
    T.StructField("mean_distance", T.DoubleType()),
    T.StructField("m2_distance", T.DoubleType()),
])


WHOLE_SET_EVERY = 20


def _known_postcodes(spark: SparkSession, state_dir: str, epoch: int) -> DataFrame | None:
    """The postcodes of all batches before ``epoch``: the last whole set, and what was added since."""
    schema, whole_epoch = "postcode string, epoch long", (epoch - 1) // WHOLE_SET_EVERY * WHOLE_SET_EVERY
    whole, seen = f"{state_dir}/whole-postcodes/epoch={whole_epoch}", f"{state_dir}/postcodes"
    if epoch and path_exists(spark, f"{whole}/_SUCCESS"):
        added = [p for p in (f"{seen}/epoch={e}" for e in range(whole_epoch + 1, epoch)) if path_exists(spark, p)]
        return spark.read.schema("postcode string").parquet(whole, *added)
    if path_exists(spark, seen):
        return spark.read.schema(schema).parquet(seen).where(F.col("epoch") < epoch).select("postcode")
    return None


def _previous_totals(spark: SparkSession, state: str, epoch: int) -> Row | None:
    last = f"{state}/epoch={epoch - 1}"
    if path_exists(spark, f"{last}/_SUCCESS"):
        return spark.read.schema(TOTALS).parquet(last).first()
    if not path_exists(spark, state):
        return None
    rows = spark.read.schema(TOTALS).parquet(state).where(F.col("epoch") < epoch) \
        .orderBy(F.desc("epoch")).limit(1).collect()
    return rows[0] if rows else None


def _merge(prev: Row | None, batch: Row, new_postcodes: int, epoch: int) -> dict:
    p = prev.asDict() if prev is not None else {f.name: 0 for f in TOTALS.fields}
    p["mean_distance"] = p["mean_distance"] or 0.0
    p["m2_distance"] = p["m2_distance"] or 0.0
    n_a, n_b = p["n_distance"], batch["n_distance"]
    mean_b = batch["mean_distance"] or 0.0
    m2_b = batch["m2_distance"] or 0.0
    n = n_a + n_b
    delta = mean_b - p["mean_distance"]
    mean = p["mean_distance"] + delta * n_b / n if n else 0.0
    m2 = p["m2_distance"] + m2_b + (delta * delta * n_a * n_b / n if n else 0.0)
    return {
        "epoch": epoch,
        "total_records": p["total_records"] + batch["total_records"],
        "null_postcodes": p["null_postcodes"] + batch["null_postcodes"],
        "valid_postcodes": p["valid_postcodes"] + batch["valid_postcodes"],
        "distinct_postcodes": p["distinct_postcodes"] + new_postcodes,
        "n_distance": n,
        "mean_distance": mean,
        "m2_distance": m2,
    }


def update_running_totals(batch: DataFrame, epoch: int, state_dir: str) -> None:
    """Merge one micro-batch of enriched rows into the running totals."""
    spark = batch.sparkSession
    state, added_path = f"{state_dir}/totals", f"{state_dir}/postcodes/epoch={epoch}"
    d = F.col("distance")
    part = batch.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("postcode").isNull()).alias("null_postcodes"),
        F.count("postcode").alias("valid_postcodes"),
        F.count(d).alias("n_distance"),
        F.avg(d).alias("mean_distance"),
        (F.var_pop(d) * F.count(d)).alias("m2_distance")).first()
    fresh = batch.where(F.col("postcode").isNotNull()).select("postcode").dropDuplicates()
    known = _known_postcodes(spark, state_dir, epoch)
    if known is not None:
        fresh = fresh.join(known, "postcode", "left_anti")
    fresh.write.mode("overwrite").parquet(added_path)
    added = spark.read.schema("postcode string").parquet(added_path)
    if epoch and epoch % WHOLE_SET_EVERY == 0:
        added_to = added if known is None else known.unionByName(added)
        added_to.write.mode("overwrite").parquet(f"{state_dir}/whole-postcodes/epoch={epoch}")
    merged = _merge(_previous_totals(spark, state, epoch), part, added.count(), epoch)
    spark.createDataFrame([merged], TOTALS).drop("epoch").coalesce(1) \
        .write.mode("overwrite").parquet(f"{state}/epoch={epoch}")


def start_quality_stats(enriched: DataFrame, state_dir: str, checkpoint_path: str,
                        available_now: bool = False) -> StreamingQuery:
    """Keep the running totals of a stream of enriched rows current."""
    writer = (enriched.writeStream.foreachBatch(lambda df, epoch: update_running_totals(df, epoch, state_dir))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_quality_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """The eight quality figures of everything merged so far, as one row."""
    totals = spark.read.schema(TOTALS).parquet(f"{state_dir}/totals")
    latest = totals.orderBy(F.desc("epoch")).limit(1)
    n_d = F.col("n_distance")
    return latest.select(
        "total_records", "null_postcodes", "valid_postcodes",
        pct2("null_postcodes", "total_records").alias("pct_null_postcode"),
        pct2("valid_postcodes", "total_records").alias("pct_valid_postcode"),
        "distinct_postcodes",
        round2(F.when(n_d > 0, F.col("mean_distance"))).alias("avg_distance"),
        round2(F.when(n_d > 1, F.sqrt(F.col("m2_distance") / (n_d - 1)))).alias("std_distance"))


def stream_quality_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the stored enriched table of ``data_dir`` into running quality
    figures until caught up, and return the current figures."""
    out_dir = (out_dir or scratch_path(spark, "stream_quality")).rstrip("/")
    stream = read_table_stream(spark, data_dir, GEOCODED_POINTS)
    run_until_caught_up(start_quality_stats(stream, f"{out_dir}/state", f"{out_dir}/checkpoint", True))
    return current_quality_stats(spark, f"{out_dir}/state")
