"""Looking up and adding up along time, without gathering a busy key in one task.

Rows are dealt out by stretches of time (hours or days).  A window settles each stretch on
its own, and one row per stretch carries what came before into it.  However many rows a key
has, a task sorts one stretch of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.times import clock_hour, next_full_minute
from meterline.operators.lookup import drop_unwanted


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, values: list[str]
) -> DataFrame:
    """``rows`` with the ``values`` of the version that was current for their ``key`` at the time ``at``.

    That is the row of ``versions`` with this key and the greatest ``since`` no later than
    ``at``; of several, the greatest compared column by column.  ``values`` are null if there is
    none, or if the key or time is null.  Every row stays, once.  ``rows`` are read twice.
    """
    versions = drop_unwanted(versions, rows, key)
    others = [c for c in versions.columns if c not in (key, since)]
    newest = versions.where(F.col(key).isNotNull()).groupBy(key, since).agg(F.max(F.struct(*others)).alias("_row"))
    version = F.struct(F.col(since).alias("_since"), *[F.col(since if v == since else f"_row.{v}").alias(v) for v in values])
    known = newest.select(key, F.col(since).alias("_time"), version.alias("_version"))
    asked = rows.select(key, F.col(at).alias("_time"), F.struct("*").alias("_asked"))
    both = known.unionByName(asked, allowMissingColumns=True).withColumn("_hour", clock_hour("_time"))

    in_hour = Window.partitionBy(key, "_hour").orderBy("_time", F.col("_asked").isNotNull())
    before = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    settled = both.withColumn("_found", F.last("_version", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
    hours = both.groupBy(key, "_hour").agg(F.max("_version").alias("_last"))
    carried = hours.select(key, "_hour", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    found = settled.where(F.col("_asked").isNotNull()).join(carried.where("_carried IS NOT NULL"), [key, "_hour"], "left")
    current = F.coalesce("_found", "_carried")
    return found.select(*[F.col("_asked").getField(c).alias(c) for c in rows.columns], current.alias("_current")).select(
        *rows.columns, *[F.col("_current").getField(v).alias(v if v not in rows.columns else f"version_{v}") for v in values]
    )


def running_total(changes: DataFrame, time: str, change: str) -> DataFrame:
    """``changes`` (one row per ``time``) with ``total``, the sum of ``change`` up to and including each time."""
    dated = changes.withColumn("_day", F.to_date(time))
    days = dated.groupBy("_day").agg(F.sum(change).alias("_sum"))
    # one row per calendar day, so a single task can add them up
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("_day", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carried"))
    in_day = Window.partitionBy("_day").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    summed = dated.withColumn("_total", F.sum(change).over(in_day)).join(carried, "_day")
    return summed.select(*changes.columns, (F.col("_total") + F.col("_carried")).alias("total"))


def under_way(trips: DataFrame, start: str = "pickup_ts", end: str = "dropoff_ts") -> DataFrame:
    """``minute`` and ``trips_under_way`` for each full minute at which their number changes.

    A trip is under way at the full minutes from its start on and before its end.  One without
    an end, or whose end is not after its start, never is.
    """
    minutes = trips.where(F.col(end) > F.col(start)).select(F.inline(F.array(
        F.struct(next_full_minute(start).alias("minute"), F.lit(1).alias("change")),
        F.struct(next_full_minute(end).alias("minute"), F.lit(-1).alias("change")),
    )))
    changes = minutes.groupBy("minute").agg(F.sum("change").alias("change")).where("change <> 0")
    return running_total(changes, "minute", "change").select("minute", F.col("total").cast("bigint").alias("trips_under_way"))
