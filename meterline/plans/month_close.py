"""Closing trip revenue month by month in a ledger that only ever grows.

A month is closed over the trips that arrived in it.  Each becomes an entry under the month
of its pickup, and the version of it that an earlier close had booked is taken back.  Closed
entries are never written again, so published figures stay as they were.

``positions`` keeps, per closed month, the current row of every trip that arrived in it, cut
down to what a later close must take back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.times import calendar_month
from meterline.operators.versions import latest_version
from meterline.plans.table_writes import finished_days, mark_day_done
from meterline.plans.write_jobs import CURRENT_ORDER
from meterline.session import new_run_dir
from meterline.sources.tables import read_trips

POSITIONS_SCHEMA = "trip_id bigint, pickup_month date, amount double, booking_month date"
LEDGER_SCHEMA = (
    "pickup_month date, trips_added bigint, trips_taken_back bigint, net_amount double, booking_month date"
)


def arrivals_in(trips: DataFrame, month: date, arrival: str = "ingest_ts") -> DataFrame:
    """The rows that arrived in ``month`` (its first day), as a range that the scan can skip files by."""
    start = F.lit(month).cast("timestamp_ntz")
    return trips.where((F.col(arrival) >= start) & (F.col(arrival) < start + F.expr("INTERVAL 1 MONTH")))


def arrival_months(trips: DataFrame, arrival: str = "ingest_ts") -> list[date]:
    """The first day of each month in which trips arrived, in order."""
    return sorted(row[0] for row in trips.select(calendar_month(arrival)).distinct().collect())


def create_ledger(spark: SparkSession, base_dir: str) -> None:
    """Start empty tables under ``base_dir``."""
    for table, schema in (("positions", POSITIONS_SCHEMA), ("ledger", LEDGER_SCHEMA)):
        spark.createDataFrame([], schema).write.partitionBy("booking_month").parquet(f"{base_dir}/{table}")


def read_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The entries of all closed months; those of a run that died don't count."""
    closed = finished_days(spark, f"{base_dir}/closed")
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{base_dir}/ledger").where(F.col("booking_month").isin(closed))
    return ledger.select("booking_month", "pickup_month", "trips_added", "trips_taken_back", "net_amount")


def close_month(spark: SparkSession, trips: DataFrame, base_dir: str, month: date) -> bool:
    """Book the trips that arrived in ``month``; returns False if it was closed before.

    Months must be closed in order.  A run that dies before the month is recorded as closed
    leaves nothing that counts, and the next one starts it anew.
    """
    closed = finished_days(spark, f"{base_dir}/closed")
    if month in closed:
        return False
    if closed and month < max(closed):
        raise ValueError(f"{month:%Y-%m} can't be closed after {max(closed):%Y-%m}")
    current = latest_version(arrivals_in(trips, month)).select(
        "trip_id", calendar_month("pickup_ts").alias("pickup_month"), F.coalesce("total_amount", F.lit(0.0)).alias("amount")
    )
    _write_month(current, f"{base_dir}/positions", month)

    positions = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{base_dir}/positions")
    added = positions.where(F.col("booking_month") == F.lit(month)).drop("booking_month")
    earlier = positions.where(F.col("booking_month") < F.lit(month)).join(added.select("trip_id"), "trip_id", "left_semi")
    booked = latest_version(earlier, order="booking_month").select("trip_id", "pickup_month", (-F.col("amount")).alias("amount"))
    entries = added.withColumn("added", F.lit(1)).unionByName(booked.withColumn("added", F.lit(0)))
    _write_month(
        entries.groupBy("pickup_month").agg(
            F.sum("added").alias("trips_added"),
            F.sum(1 - F.col("added")).alias("trips_taken_back"),
            (F.round(F.sum("amount"), 2) + 0.0).alias("net_amount"),
        ),
        f"{base_dir}/ledger", month,
    )
    mark_day_done(spark, f"{base_dir}/closed", month)
    return True


def _write_month(rows: DataFrame, folder: str, month: date) -> None:
    writer = rows.withColumn("booking_month", F.lit(month)).write.mode("overwrite").partitionBy("booking_month")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def trip_month_close(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Close every month in which trips arrived, in order, and return the ledger.

    With the ``base_dir`` of an earlier run, only the months since then are closed.
    """
    trips = read_trips(spark, data_dir)
    if base_dir is None:
        base_dir = new_run_dir(spark, "trip_month_close")
        create_ledger(spark, base_dir)
    for month in arrival_months(trips):
        close_month(spark, trips, base_dir, month)
    return read_ledger(spark, base_dir)


TRIP_MONTH_CLOSE_SQL = f"""
WITH versions AS (
  SELECT trip_id, date_trunc('month', ingest_ts)::DATE AS booking_month, date_trunc('month', pickup_ts)::DATE AS pickup_month,
         coalesce(total_amount, 0) AS amount, row_number() OVER w AS version
  FROM trips WINDOW w AS ({CURRENT_ORDER})
), booked AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY trip_id, booking_month ORDER BY version DESC) = 1
), entries AS (
  SELECT booking_month, pickup_month, amount, 1 AS added FROM booked
  UNION ALL
  SELECT lead(booking_month) OVER w, pickup_month, -amount, 0 FROM booked
  WINDOW w AS (PARTITION BY trip_id ORDER BY booking_month)
)
SELECT booking_month, pickup_month, sum(added)::BIGINT AS trips_added, sum(1 - added)::BIGINT AS trips_taken_back,
       round(sum(amount), 2) AS net_amount
FROM entries WHERE booking_month IS NOT NULL GROUP BY ALL
"""
