"""Trip reports over a data folder, each with the SQL that states its result.

The SQL constants are plain SQL over tables named ``trips`` and ``taxi_zones``; the tests
run them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.operators import estimates, inspection, trip_reports, versions
from meterline.sources.tables import TRIP_COLUMNS, read_trips, read_zones

_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def trips_per_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.trips_per_pickup_zone(read_trips(spark, data_dir))


TRIPS_PER_PICKUP_ZONE_SQL = """
SELECT pickup_zip, count(*) AS trip_count, count(DISTINCT trip_id) AS distinct_trips
FROM trips GROUP BY pickup_zip
"""


def trips_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.trips_per_borough(read_trips(spark, data_dir), read_zones(spark, data_dir))


TRIPS_PER_BOROUGH_SQL = """
SELECT z.borough, count(*) AS trip_count, sum(t.total_amount) AS total_amount_sum
FROM trips t LEFT JOIN taxi_zones z ON t.pickup_zip = z.zip AND t.pickup_zip <> 0
GROUP BY z.borough
"""


def trips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.trips_per_day(read_trips(spark, data_dir))


TRIPS_PER_DAY_SQL = """
SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trip_count, count(DISTINCT trip_id) AS distinct_trips
FROM trips GROUP BY 1
"""



def trips_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.hourly_zone_revenue(read_trips(spark, data_dir))


TRIPS_HOURLY_ZONE_REVENUE_SQL = """
SELECT pickup_zip, date_trunc('hour', pickup_ts) AS pickup_hour, count(*) AS trip_count,
       sum(total_amount) AS total_amount_sum
FROM trips GROUP BY 1, 2
"""

def trips_zone_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.trips_zone_enrich(read_trips(spark, data_dir), read_zones(spark, data_dir))


TRIPS_ZONE_ENRICH_SQL = """
SELECT t.*, p.borough AS pickup_borough, p.zone_name AS pickup_zone,
       d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
FROM trips t
LEFT JOIN taxi_zones p ON t.pickup_zip = p.zip AND t.pickup_zip <> 0
LEFT JOIN taxi_zones d ON t.dropoff_zip = d.zip AND t.dropoff_zip <> 0
"""


def borough_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.borough_flow_counts(read_trips(spark, data_dir), read_zones(spark, data_dir))


BOROUGH_FLOW_COUNTS_SQL = """
SELECT p.borough AS pickup_borough, d.borough AS dropoff_borough, count(*) AS trip_count
FROM trips t
LEFT JOIN taxi_zones p ON t.pickup_zip = p.zip AND t.pickup_zip <> 0
LEFT JOIN taxi_zones d ON t.dropoff_zip = d.zip AND t.dropoff_zip <> 0
GROUP BY 1, 2
"""


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.top_pickup_zones(read_trips(spark, data_dir), read_zones(spark, data_dir), n=10)


TOP_PICKUP_ZONES_SQL = """
WITH counts AS (
  SELECT pickup_zip, count(*) AS trip_count FROM trips
  WHERE pickup_zip IS NOT NULL AND pickup_zip <> 0 GROUP BY pickup_zip
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY trip_count DESC, pickup_zip) AS rank FROM counts
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.pickup_zip, z.zone_name, z.borough, r.trip_count
FROM ranked r LEFT JOIN taxi_zones z ON r.pickup_zip = z.zip
WHERE r.rank <= 10
"""


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.payment_type_counts(read_trips(spark, data_dir))


PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT lower(nullif(trim(payment_type, {_WS}), '')) AS payment_type, count(*) AS trip_count
FROM trips GROUP BY 1
"""


def vendor_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.vendor_code_counts(read_trips(spark, data_dir))


VENDOR_CODE_COUNTS_SQL = f"""
SELECT upper(nullif(trim(vendor_code, {_WS}), '')) AS vendor_code, count(*) AS trip_count
FROM trips GROUP BY 1
"""


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.zone_reference_check(read_trips(spark, data_dir), read_zones(spark, data_dir))


ZONE_REFERENCE_CHECK_SQL = """
WITH uses AS (
  SELECT 'pickup' AS side, pickup_zip AS zip FROM trips
  UNION ALL SELECT 'dropoff', dropoff_zip FROM trips
)
SELECT side, zip, count(*) AS trip_count FROM uses
WHERE zip IS NOT NULL AND zip <> 0 AND zip NOT IN (SELECT zip FROM taxi_zones)
GROUP BY side, zip
"""


def store_forward_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.store_forward_counts(read_trips(spark, data_dir))


STORE_FORWARD_COUNTS_SQL = f"""
SELECT CAST(ingest_ts AS DATE) AS ingest_date,
       count(*) FILTER (WHERE upper(trim(store_fwd_flag, {_WS})) = 'Y') AS stored,
       count(*) FILTER (WHERE upper(trim(store_fwd_flag, {_WS})) <> 'Y') AS direct,
       count(*) FILTER (WHERE store_fwd_flag IS NULL) AS unknown
FROM trips GROUP BY 1
"""


def arrival_lag_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.arrival_lag_per_day(read_trips(spark, data_dir))


ARRIVAL_LAG_PER_DAY_SQL = """
SELECT CAST(ingest_ts AS DATE) AS ingest_date, count(*) AS trip_count,
       max(date_diff('microsecond', pickup_ts, ingest_ts)) / 3600000000.0 AS max_lag_hours,
       count(*) FILTER (WHERE date_diff('microsecond', pickup_ts, ingest_ts) > 86400000000) AS late_count
FROM trips GROUP BY 1
"""


def trips_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_reports.trips_late_arrivals(read_trips(spark, data_dir))


TRIPS_LATE_ARRIVALS_SQL = """
SELECT trip_id, pickup_ts, ingest_ts,
       date_diff('microsecond', pickup_ts, ingest_ts) / 3600000000.0 AS delay_hours
FROM trips WHERE date_diff('microsecond', pickup_ts, ingest_ts) > 86400000000
"""


def trips_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspection.null_profile(read_trips(spark, data_dir))


TRIPS_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS row_count FROM trips"
    for c in TRIP_COLUMNS
)


def distinct_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.distinct_trip_count(read_trips(spark, data_dir))


DISTINCT_TRIP_COUNT_SQL = "SELECT count(DISTINCT trip_id) AS distinct_trips, count(*) AS row_count FROM trips"


def approx_distinct_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_trip_count(read_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_quantiles(read_trips(spark, data_dir), "fare_amount", (0.5, 0.9, 0.99))


def trips_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return estimates.sample_rows(read_trips(spark, data_dir), fraction, seed)


def trips_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.latest_version(read_trips(spark, data_dir))


def trips_exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.exact_repeats(read_trips(spark, data_dir))


_ALL_TRIP_COLUMNS = ", ".join(TRIP_COLUMNS)

TRIPS_EXACT_REPEATS_SQL = f"""
SELECT {_ALL_TRIP_COLUMNS}, count(*) AS copies FROM trips
GROUP BY ALL HAVING count(*) >= 2
"""


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.trip_corrections(read_trips(spark, data_dir))


TRIP_CORRECTIONS_SQL = f"""
WITH v AS (SELECT DISTINCT {_ALL_TRIP_COLUMNS} FROM trips)
SELECT trip_id, count(*) AS versions, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM v GROUP BY trip_id HAVING count(*) >= 2
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspection.row_count(read_trips(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"


def trip_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspection.row_count_check([("trips", read_trips(spark, data_dir))], threshold=5)


TRIP_COUNT_CHECK_SQL = "SELECT 'trips' AS table_name, count(*) AS row_count, count(*) > 5 AS passed FROM trips"
