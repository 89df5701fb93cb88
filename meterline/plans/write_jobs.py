"""Jobs that write trips into catalog tables: snapshots, the quarantine split and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.text import normalize_code
from meterline.operators.lookup import fits_broadcast, lookup_join
from meterline.operators.quality import with_reject_reason
from meterline.operators.versions import latest_version, version_history
from meterline.plans import catalog_jobs
from meterline.plans.table_writes import quarantine_split, snapshot_write, write_routed
from meterline.session import new_run_dir
from meterline.sources import catalog as cat
from meterline.sources.tables import read_trips, read_zones


def _target_schema(spark: SparkSession, base: str, prefix: str) -> str:
    schema = cat.safe_schema_name(base, prefix=prefix)
    cat.ensure_schema(spark, cat.SESSION_CATALOG, schema, f"{base}/{schema}.db")
    return schema


def trips_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trips table (read by its qualified name) into a target table."""
    source = spark.read.table(catalog_jobs.trips_table_name(spark, data_dir))
    base = new_run_dir(spark, "trips_snapshot_write")
    schema = _target_schema(spark, base, "snapshot")
    return snapshot_write(spark, source, cat.SESSION_CATALOG, schema, "trips_copy", base)


def dedup_snapshot(spark: SparkSession, trips: DataFrame, catalog: str, schema: str, base_dir: str) -> DataFrame:
    """Replace the tables ``trips_current`` (one current row per trip) and ``trips_audit`` (its
    row counts before and after collapsing); return the rows beside the counts."""
    current = snapshot_write(spark, latest_version(trips), catalog, schema, "trips_current", base_dir)
    before, after = trips.count(), current.count()
    counts = spark.createDataFrame([(before, after)], "rows_before bigint, rows_after bigint")
    snapshot_write(spark, counts, catalog, schema, "trips_audit", base_dir)
    return current.withColumns({"rows_before": F.lit(before).cast("bigint"), "rows_after": F.lit(after).cast("bigint")})


def trips_dedup_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "trips_dedup_snapshot")
    return dedup_snapshot(spark, read_trips(spark, data_dir), cat.SESSION_CATALOG, _target_schema(spark, base, "current"), base)


CURRENT_ORDER = """PARTITION BY trip_id ORDER BY ingest_ts, vendor_code NULLS FIRST, pickup_ts, dropoff_ts NULLS FIRST,
  passenger_count NULLS FIRST, trip_distance NULLS FIRST, pickup_zip NULLS FIRST, dropoff_zip NULLS FIRST,
  payment_type NULLS FIRST, fare_amount NULLS FIRST, tip_amount NULLS FIRST, total_amount NULLS FIRST,
  store_fwd_flag NULLS FIRST"""

TRIP_VERSION_HISTORY_SQL = f"""
SELECT *, row_number() OVER w AS version, lead(ingest_ts) OVER w AS valid_to
FROM (SELECT DISTINCT * FROM trips) WINDOW w AS ({CURRENT_ORDER})
"""

TRIPS_CURRENT_SQL = f"""
SELECT * EXCLUDE (valid_to, version) FROM ({TRIP_VERSION_HISTORY_SQL}) WHERE valid_to IS NULL
"""

TRIPS_DEDUP_SNAPSHOT_SQL = f"""
SELECT *, (SELECT count(*) FROM trips) AS rows_before, (SELECT count(DISTINCT trip_id) FROM trips) AS rows_after
FROM ({TRIPS_CURRENT_SQL})
"""


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip with the time until which it was the current one."""
    return version_history(read_trips(spark, data_dir))


def trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_run_dir(spark, "trips_quarantine")
    schema = _target_schema(spark, base, "checked")
    return quarantine_split(spark, read_trips(spark, data_dir), read_zones(spark, data_dir), cat.SESSION_CATALOG, schema, base)


TRIPS_QUARANTINE_SQL = """
SELECT t.*, CASE
  WHEN t.dropoff_ts < t.pickup_ts THEN 'dropoff_before_pickup'
  WHEN t.trip_distance < 0 THEN 'negative_distance'
  WHEN t.pickup_zip IS NULL OR t.pickup_zip = 0 OR t.pickup_zip NOT IN (SELECT zip FROM taxi_zones) THEN 'unknown_pickup_zone'
END AS reject_reason
FROM trips t
"""


def cleaned_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per trip: its current version with tidy codes, boroughs and ``reject_reason``.

    The version is chosen before it is judged, so an older sound one never stands in for a
    current one that fails.
    """
    current = latest_version(trips).withColumns(
        {"vendor_code": normalize_code("vendor_code", "upper"), "payment_type": normalize_code("payment_type", "lower")}
    )
    small = fits_broadcast(zones)
    for side in ("pickup", "dropoff"):
        names = zones.select(F.col("zip").alias(f"_{side}"), F.col("borough").alias(f"{side}_borough"))
        current = lookup_join(current, names, f"{side}_zip", f"_{side}", broadcast_ok=small).drop(f"_{side}")
    return with_reject_reason(current, zones)


def trip_clean_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean trip table and the table of failing trips anew from the raw records."""
    base = new_run_dir(spark, "trip_clean_refresh")
    cleaned = cleaned_trips(read_trips(spark, data_dir), read_zones(spark, data_dir))
    return write_routed(spark, cleaned, cat.SESSION_CATALOG, _target_schema(spark, base, "clean"), base)


TRIP_CLEAN_REFRESH_SQL = f"""
SELECT t.* REPLACE (
    upper(nullif(trim(vendor_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS vendor_code,
    lower(nullif(trim(payment_type, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '')) AS payment_type),
  p.borough AS pickup_borough, d.borough AS dropoff_borough, CASE
    WHEN dropoff_ts < pickup_ts THEN 'dropoff_before_pickup'
    WHEN trip_distance < 0 THEN 'negative_distance'
    WHEN p.zip IS NULL OR p.zip = 0 THEN 'unknown_pickup_zone'
  END AS reject_reason
FROM ({TRIPS_CURRENT_SQL}) t LEFT JOIN taxi_zones p ON pickup_zip = p.zip LEFT JOIN taxi_zones d ON dropoff_zip = d.zip
"""
