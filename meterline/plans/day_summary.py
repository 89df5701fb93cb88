"""A summary of current trips per pickup day, kept right by one run for each day of arrivals.

Two folders grow by one partition a run, and no run changes another's.  ``trip_days`` holds
which day each arriving trip counts towards from then on, and, marked ``left``, the version of
it that counted before.  ``day_totals`` holds the totals of the pickup days that the run touched,
split by the day on which their trips ``arrived``: so a run reads the trips of earlier arrival days
again only where one of them was replaced.  The newest run that speaks of such a part is right.
Running a day again replaces that day's partitions by the same rows, whether it had failed or
finished.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.versions import latest_version
from meterline.plans.write_jobs import TRIPS_CURRENT_SQL

TRIP_DAYS = "trip_id bigint, pickup_date date, total_amount double, arrived date, left boolean, run date"
DAY_TOTALS = "pickup_date date, arrived date, trip_count bigint, total_amount_sum double, run date"
MAX_BROADCAST_IDS = 4_000_000  # about 200 MB in each executor


def _read(spark: SparkSession, base_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{base_dir}/{name}")


def _write_run(rows: DataFrame, base_dir: str, name: str, day: date, *parts: str) -> None:
    writer = rows.withColumn("run", F.lit(day)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts, "run").parquet(f"{base_dir}/{name}")


def create_summary(spark: SparkSession, base_dir: str) -> None:
    """Make both folders, without rows."""
    for name, schema in (("trip_days", TRIP_DAYS), ("day_totals", DAY_TOTALS)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{base_dir}/{name}")


def place_arrivals(spark: SparkSession, trips: DataFrame, base_dir: str, day: date) -> None:
    """Store the pickup day of every trip that arrived on ``day``, and the versions that these replace.

    Of the stored rows, only ids, days and runs are read, and those of other trips are left out where
    they lie, unless too many trips arrived to broadcast their ids.  Rows that arrived at one moment are
    always in one run, so a later run's version of a trip is the newer one.
    """
    start = F.lit(day).cast("timestamp_ntz")
    arrived = trips.where((F.col("ingest_ts") >= start) & (F.col("ingest_ts") < start + F.expr("INTERVAL 1 DAY")))
    now = latest_version(arrived).select("trip_id", F.to_date("pickup_ts").alias("pickup_date"), "total_amount")
    ids = arrived.select("trip_id")
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    earlier = _read(spark, base_dir, "trip_days", TRIP_DAYS).where((F.col("run") < F.lit(day)) & ~F.col("left"))
    before = earlier.join(ids, "trip_id", "left_semi").groupBy("trip_id").agg(
        F.max_by("pickup_date", "run").alias("day_before"), F.max("run").alias("run_before")
    )
    stays = F.struct("pickup_date", "total_amount", F.lit(day).alias("arrived"), F.lit(False).alias("left"))
    leaves = F.struct(
        F.col("day_before").alias("pickup_date"), F.lit(None).cast("double").alias("total_amount"),
        F.col("run_before").alias("arrived"), F.lit(True).alias("left"),
    )
    rows = now.join(before, "trip_id", "left").select(
        "trip_id", F.inline(F.when(F.col("run_before").isNull(), F.array(stays)).otherwise(F.array(stays, leaves)))
    )
    _write_run(rows.hint("rebalance").sortWithinPartitions("left", "pickup_date"), base_dir, "trip_days", day, "left")


def total_touched_days(spark: SparkSession, base_dir: str, day: date) -> None:
    """Recompute the pickup days that the run of ``day`` touched, for the arrival days that it touched."""
    placed = _read(spark, base_dir, "trip_days", TRIP_DAYS).where(F.col("run") <= F.lit(day))
    touched = placed.where(F.col("run") == F.lit(day)).select("pickup_date", "arrived").distinct().collect()
    runs = {row.arrived for row in touched} | {day}
    placed = placed.where(F.col("pickup_date").isin({row.pickup_date for row in touched}))
    replaced = placed.where(F.col("left") & (F.col("run") > F.lit(min(runs)))).select("trip_id", "arrived", "left")
    versions = placed.where(~F.col("left") & F.col("run").isin(runs)).select("trip_id", "arrived", "pickup_date", "total_amount")
    here = F.col("left").isNull()
    totals = versions.join(replaced, ["trip_id", "arrived"], "left").groupBy("pickup_date", "arrived").agg(
        F.count_if(here).alias("trip_count"), F.sum(F.when(here, F.col("total_amount"))).alias("total_amount_sum")
    )
    _write_run(totals.coalesce(1), base_dir, "day_totals", day)  # one row for each pair of calendar days at most


def refresh_day(spark: SparkSession, trips: DataFrame, base_dir: str, day: date) -> None:
    """The daily run: take in the trips that arrived on ``day`` and mend the summary."""
    place_arrivals(spark, trips, base_dir, day)
    total_touched_days(spark, base_dir, day)


def read_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per pickup day that has current trips: their number and summed charge."""
    newest = _read(spark, base_dir, "day_totals", DAY_TOTALS).groupBy("pickup_date", "arrived").agg(
        F.max_by(F.struct("trip_count", "total_amount_sum"), "run").alias("last")
    )
    totals = newest.groupBy("pickup_date").agg(
        F.sum("last.trip_count").alias("trip_count"), F.sum("last.total_amount_sum").alias("total_amount_sum")
    )
    return totals.where("trip_count > 0")


TRIP_DAY_SUMMARY_SQL = f"""
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, sum(total_amount) AS total_amount_sum
FROM ({TRIPS_CURRENT_SQL}) GROUP BY 1
"""
