"""Joins that keep a few very frequent keys from landing in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys held by more than one in HEAVY_SHARE rows are heavy, so there are fewer
# than HEAVY_SHARE of them, and their part of the lookup table is small enough
# to broadcast whatever the size of the data.
HEAVY_SHARE = 256


def lookup(rows: DataFrame, table: DataFrame, key: str, total: int | None = None) -> DataFrame:
    """Left-join ``rows`` with ``table``, which holds each ``key`` at most once.

    Rows with a heavy key meet their table row through a broadcast; the others
    are shuffled on the key.  Rows with a null key keep nulls and are not
    shuffled.  ``rows`` is read several times, so pass stored rows; ``total``
    is their number if known.  The columns of ``table`` must not be in ``rows``,
    except ``key``."""
    total = rows.count() if total is None else total
    values = [c for c in table.columns if c != key]
    heavy_keys = (rows.where(F.col(key).isNotNull()).groupBy(key).count()
                  .where(F.col("count") * HEAVY_SHARE > total).select(key))
    heavy = heavy_keys.join(table, key, "left").withColumn("_heavy", F.lit(True))
    columns = rows.columns + values
    done = rows.join(F.broadcast(heavy), key, "left").where(F.col("_heavy") | F.col(key).isNull()).select(*columns)
    # The keys alone tell which rows are left, so ``table`` isn't read for that.
    light = rows.where(F.col(key).isNotNull()).join(F.broadcast(heavy_keys), key, "left_anti").select(*rows.columns)
    return done.unionByName(light.join(table, key, "left").select(*columns))
