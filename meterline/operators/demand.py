"""Reports on current trips: revenue with all subtotals, unusual hours and suspected double charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.text import normalize_code
from meterline.functions.times import clock_hour, clock_slot
from meterline.operators.lookup import lookup_join
from meterline.session import stored

SLOT_MINUTES = 5
MILES_APART = 0.105
#: A little over the distance apart, so that rounding never puts two close trips beyond neighbouring steps.
MILES_STEP = 0.11
#: Distances beyond so many steps, infinite ones included, share the outermost step.
LAST_STEP = 1e15


def revenue_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue by borough, day and payment type, for each of the eight ways to sum over them.

    A column summed over is null and its ``all_`` flag true; otherwise null is a group of its own.
    Trips are added up by all three columns first, so only those sums are taken eight times.
    """
    boroughs = zones.select(F.col("zip").alias("_zip"), "borough")
    placed = lookup_join(trips.select("pickup_zip", "pickup_ts", "payment_type", "total_amount"), boroughs, "pickup_zip", "_zip")
    finest = placed.groupBy(
        "borough", F.to_date("pickup_ts").alias("pickup_date"), normalize_code("payment_type", "lower").alias("payment_type")
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("amount"))
    return finest.cube("borough", "pickup_date", "payment_type").agg(
        (F.grouping("borough") == 1).alias("all_boroughs"),
        (F.grouping("pickup_date") == 1).alias("all_days"),
        (F.grouping("payment_type") == 1).alias("all_payment_types"),
        F.sum("trips").alias("trip_count"),
        F.round(F.sum("amount"), 2).alias("total_amount_sum"),
    ).where("trip_count > 0")


def unusual_zone_hours(trips: DataFrame, times_spread: float = 4.0) -> DataFrame:
    """Hours in which a zone had far more or fewer trips than is usual for that hour of the week.

    ``usual`` is the median over all such hours between the first and the last trip, those
    without trips included, and ``spread`` the median distance from it.  An hour is unusual if
    it is more than ``times_spread`` times the spread away, where the spread counts as 1 at
    least.  Trips without a pickup zone, or with the unknown zone 0, are left out.

    The counts, one row per zone and hour, are stored, so that trips are read once.
    """
    counted = trips.where("pickup_zip <> 0").groupBy("pickup_zip", clock_hour("pickup_ts").alias("hour_start")).agg(
        F.count("*").alias("trip_count")
    )
    counted = stored(counted, "zone-hours")
    first, last = counted.agg(F.min("hour_start"), F.max("hour_start")).first()
    hours = F.sequence(F.lit(first).cast("timestamp_ntz"), F.lit(last).cast("timestamp_ntz"), F.expr("INTERVAL 1 HOUR"))
    every = counted.select("pickup_zip").distinct().select("pickup_zip", F.explode(hours).alias("hour_start"))
    filled = every.join(counted, ["pickup_zip", "hour_start"], "left").fillna(0, ["trip_count"])
    alike = Window.partitionBy("pickup_zip", F.dayofweek("hour_start"), F.hour("hour_start"))
    judged = filled.withColumn("usual", F.median("trip_count").over(alike))
    judged = judged.withColumn("_away", F.abs(F.col("trip_count") - F.col("usual")))
    judged = judged.withColumn("spread", F.median("_away").over(alike))
    return judged.where(F.col("_away") > times_spread * F.greatest("spread", F.lit(1.0))).drop("_away")


def suspected_double_charges(trips: DataFrame) -> DataFrame:
    """Pairs of trips that look like one ride charged twice.

    They have the same vendor and zones, start at most five minutes apart and are about
    equally long.  Trips meet in small cells of time and distance: each looks for partners in
    its own cell, and in those beside it that no partner looks back from.
    """
    steps = F.greatest(F.least(F.col("trip_distance") / MILES_STEP, F.lit(LAST_STEP)), F.lit(-LAST_STEP))
    sound = trips.select(
        "trip_id", "pickup_ts", "total_amount", "trip_distance", "pickup_zip", "dropoff_zip",
        normalize_code("vendor_code").alias("vendor"),
        clock_slot("pickup_ts", SLOT_MINUTES).alias("slot"),
        F.floor(steps).alias("step"),
    ).where("vendor IS NOT NULL AND pickup_zip <> 0 AND dropoff_zip <> 0 AND trip_distance IS NOT NULL")
    beside = F.array(*[
        F.struct(F.lit(later).alias("later"), F.lit(longer).alias("longer"))
        for later, longer in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    ])
    looking = sound.select("*", F.inline(beside)).select(
        "vendor", "pickup_zip", "dropoff_zip",
        (F.col("slot") + F.make_dt_interval(mins=F.col("later") * SLOT_MINUTES)).alias("slot"),
        (F.col("step") + F.col("longer")).alias("step"),
        ((F.col("later") == 0) & (F.col("longer") == 0)).alias("own_cell"),
        F.struct("trip_id", "pickup_ts", "total_amount", "trip_distance").alias("one"),
    )
    waiting = sound.select(
        "vendor", "pickup_zip", "dropoff_zip", "slot", "step",
        F.struct("trip_id", "pickup_ts", "total_amount", "trip_distance").alias("other"),
    )
    limit = F.expr(f"INTERVAL {SLOT_MINUTES} MINUTE")
    near = (
        (~F.col("own_cell") | (F.col("one.trip_id") < F.col("other.trip_id")))
        & (F.col("one.pickup_ts") <= F.col("other.pickup_ts") + limit)
        & (F.col("other.pickup_ts") <= F.col("one.pickup_ts") + limit)
        & (F.abs(F.col("one.trip_distance") - F.col("other.trip_distance")) < MILES_APART)
    )
    pairs = looking.join(waiting, ["vendor", "pickup_zip", "dropoff_zip", "slot", "step"]).where(near)
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).select(
        F.col("a.trip_id").alias("trip_id"), F.col("b.trip_id").alias("other_trip_id"),
        F.col("a.pickup_ts").alias("pickup_ts"), F.col("b.pickup_ts").alias("other_pickup_ts"),
        F.col("a.total_amount").alias("total_amount"), F.col("b.total_amount").alias("other_total_amount"),
    )
