"""Analyses over the current version of every trip, each with the SQL that states its result.

``{current}`` in the SQL stands for the current trips: per trip_id the row with the greatest
ingest_ts, and of tied ones the greatest compared column by column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators import demand, flow_rank, sketches, timelines, usual_value
from meterline.operators.versions import latest_version
from meterline.plans.write_jobs import TRIPS_CURRENT_SQL
from meterline.session import new_run_dir, stored
from meterline.sources import fixtures as fx
from meterline.sources.tables import read_fixture_files, read_trips, read_zones

FARES_KNOWN_UNTIL = datetime(2026, 12, 1)
FARE_RANKS = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}


def current_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_version(read_trips(spark, data_dir))


def adjustments_as_of_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fare adjustment beside the trip version that was current when its file was delivered."""
    files = fx.json_adjustment_files(read_fixture_files(spark, data_dir))
    adjustments = fx.adjustment_records(files, ("file_id", "modified_ts")).select("file_id", "trip_id", "amount", "modified_ts")
    adjustments = stored(adjustments, "adjustments")  # so that files are parsed once
    found = timelines.as_of_join(
        adjustments, read_trips(spark, data_dir), "trip_id", "modified_ts", "ingest_ts", ["ingest_ts", "fare_amount", "total_amount"]
    )
    return found.withColumnRenamed("ingest_ts", "version_ts")


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips were under way, for each minute at which that changed."""
    return timelines.under_way(current_trips(spark, data_dir))


TRIPS_UNDER_WAY_SQL = f"""
WITH rides AS (
  SELECT date_trunc('minute', pickup_ts + INTERVAL 59999999 MICROSECOND) AS first,
         date_trunc('minute', dropoff_ts + INTERVAL 59999999 MICROSECOND) AS until
  FROM ({TRIPS_CURRENT_SQL}) WHERE dropoff_ts > pickup_ts
), changes AS (
  SELECT minute, sum(change) AS change FROM (
    SELECT first AS minute, 1 AS change FROM rides UNION ALL SELECT until, -1 FROM rides
  ) GROUP BY minute HAVING sum(change) <> 0
)
SELECT minute, CAST(sum(change) OVER (ORDER BY minute) AS BIGINT) AS trips_under_way FROM changes
"""


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of trips under different ids that look like one ride."""
    return demand.suspected_double_charges(stored(current_trips(spark, data_dir), "current-trips"))


SUSPECTED_DOUBLE_CHARGES_SQL = f"""
WITH sound AS (
  SELECT *, upper(trim(vendor_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS vendor
  FROM ({TRIPS_CURRENT_SQL})
)
SELECT a.trip_id, b.trip_id AS other_trip_id, a.pickup_ts, b.pickup_ts AS other_pickup_ts, a.total_amount,
       b.total_amount AS other_total_amount
FROM sound a JOIN sound b ON a.vendor = b.vendor AND a.pickup_zip = b.pickup_zip AND a.dropoff_zip = b.dropoff_zip
WHERE a.trip_id < b.trip_id AND a.vendor <> '' AND a.pickup_zip <> 0 AND a.dropoff_zip <> 0
  AND abs(date_diff('second', a.pickup_ts, b.pickup_ts)) <= 300 AND abs(a.trip_distance - b.trip_distance) < 0.105
"""


def unusual_zone_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with far more or fewer trips in a zone than is usual for that hour of the week."""
    return demand.unusual_zone_hours(current_trips(spark, data_dir))


UNUSUAL_ZONE_HOURS_SQL = f"""
WITH trip_hours AS (
  SELECT pickup_zip, date_trunc('hour', pickup_ts) AS hour_start FROM ({TRIPS_CURRENT_SQL}) WHERE pickup_zip <> 0
), hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM trip_hours
), filled AS (
  SELECT z.pickup_zip, h.hour_start, count(t.pickup_zip) AS trip_count
  FROM (SELECT DISTINCT pickup_zip FROM trip_hours) z CROSS JOIN hours h
  LEFT JOIN trip_hours t ON t.pickup_zip = z.pickup_zip AND t.hour_start = h.hour_start GROUP BY ALL
), usual AS (
  SELECT *, median(trip_count) OVER (PARTITION BY pickup_zip, dayofweek(hour_start), hour(hour_start)) AS usual FROM filled
), judged AS (
  SELECT *, median(abs(trip_count - usual)) OVER (PARTITION BY pickup_zip, dayofweek(hour_start), hour(hour_start)) AS spread
  FROM usual
)
SELECT * FROM judged WHERE abs(trip_count - usual) > 4 * greatest(spread, 1)
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by borough, day and payment type, with the subtotals of every combination."""
    return demand.revenue_rollup(current_trips(spark, data_dir), read_zones(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
SELECT borough, pickup_date, payment_type, grouping(borough) = 1 AS all_boroughs, grouping(pickup_date) = 1 AS all_days,
       grouping(payment_type) = 1 AS all_payment_types, count(*) AS trip_count, round(sum(total_amount), 2) AS total_amount_sum
FROM (
  SELECT z.borough, CAST(pickup_ts AS DATE) AS pickup_date, total_amount,
         lower(nullif(trim(payment_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS payment_type
  FROM ({TRIPS_CURRENT_SQL}) LEFT JOIN taxi_zones z ON zip = pickup_zip
) GROUP BY CUBE (borough, pickup_date, payment_type) HAVING count(*) > 0
"""


def fare_sketches_per_day(spark: SparkSession, data_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Store a summary of each pickup day in ``sketch_dir``, and answer from those alone for the week up to each day."""
    sketch_dir = sketch_dir or f"{new_run_dir(spark, 'fare_sketches_per_day')}/sketches"
    summaries = sketches.day_sketches(read_trips(spark, data_dir), "pickup_ts", "trip_id", "fare_amount")
    summaries.write.parquet(sketch_dir)
    weeks = sketches.trailing_ranges(spark.read.schema(summaries.schema).parquet(sketch_dir), 7, FARE_RANKS)
    return weeks.withColumnRenamed("distinct_keys", "distinct_trips")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every zone with the share of steps that end there when cabs go from trip to trip."""
    zones = read_zones(spark, data_dir).select("zip", "zone_name")
    return flow_rank.flow_rank(current_trips(spark, data_dir), zones, "pickup_zip", "dropoff_zip", "zip")


def meter_fare_check(spark: SparkSession, data_dir: str, known_until: datetime = FARES_KNOWN_UNTIL) -> DataFrame:
    """Each fare of a trip from ``known_until`` on beside the one usual for its distance and duration.

    What is usual is learnt from earlier trips alone.  It is null for a trip without a finite
    distance or without an end.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("pickup_ts"), F.col("dropoff_ts")) / 60_000_000
    later = F.col("pickup_ts") >= F.lit(known_until).cast("timestamp_ntz")
    trips = current_trips(spark, data_dir).select(
        "trip_id", "fare_amount", "trip_distance", minutes.alias("minutes"), later.alias("later")
    )
    trips = stored(trips, "metered-fares")  # the fit reads them several times
    inputs = ["trip_distance", "minutes"]
    weights = usual_value.fit_usual(trips.where(~F.col("later")), "fare_amount", inputs)
    usual = F.lit(None).cast("double") if weights is None else usual_value.expected(weights, inputs)
    known = usual_value.is_finite(F.col("trip_distance"))
    return trips.where("later").select("trip_id", "fare_amount", F.when(known, usual).alias("expected_fare"))
