"""Reports over trip records: counts by zone, borough, day, code and arrival, and lookups.

Every report aggregates the trips before it joins the zone lookup, so the only shuffle of
trip-sized data is a map-side-combined partial aggregate, and the join sees one row per
zone (or zone pair) rather than one per trip.  Counts of rows are exact and include
repeats and corrections; distinct counts use Spark's two-level distinct aggregation, which
spreads a hot zone's trip ids over all reducers before the per-zone total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.times import clock_hour
from meterline.functions.text import normalize_code, trim_space
from meterline.operators.lookup import lookup_join

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000


def lag_micros(start: str, end: str):
    """``end - start`` in microseconds, for timestamp_ntz columns (no time zone involved)."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _zone_lookup(zones: DataFrame, prefix: str, columns=("borough", "zone_name")) -> DataFrame:
    return zones.select(F.col("zip").alias(f"{prefix}_zip_key"), *[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def trips_per_pickup_zone(trips: DataFrame) -> DataFrame:
    """Per pickup_zip (null and 0 each their own group): rows and distinct trip ids."""
    return trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_distinct("trip_id").alias("distinct_trips")
    )



def hourly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup_zip and clock hour of pickup: rows and summed total_amount (nulls skipped).

    Grouping by hour as well as zone spreads the busiest zone over many groups, and the
    partial aggregation combines each task's rows before the shuffle.
    """
    return trips.groupBy("pickup_zip", clock_hour("pickup_ts").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount_sum")
    )

def trips_per_day(trips: DataFrame) -> DataFrame:
    """Per calendar date of pickup_ts as stored: rows and distinct trip ids."""
    return trips.groupBy(F.to_date("pickup_ts").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.count_distinct("trip_id").alias("distinct_trips")
    )


def _known_zone(zip_col: str) -> F.Column:
    return F.col(zip_col).isNotNull() & (F.col(zip_col) != 0)


def trips_per_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup borough (null for null, 0 or unknown zones): rows and summed total_amount."""
    per_zip = trips.groupBy("pickup_zip").agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_amount_sum")
    )
    lookup = _zone_lookup(zones.where(F.col("zip") != 0), "pickup", ("borough",))
    joined = lookup_join(per_zip, lookup, "pickup_zip", "pickup_zip_key")
    return joined.groupBy(F.col("pickup_borough").alias("borough")).agg(
        F.sum("trip_count").cast("long").alias("trip_count"), F.sum("total_amount_sum").alias("total_amount_sum")
    )


def trips_zone_enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row with the borough and zone name of its pickup and dropoff zones."""
    known = zones.where(F.col("zip") != 0)
    pickup = _zone_lookup(known, "pickup")
    dropoff = _zone_lookup(known, "dropoff")
    out = lookup_join(trips, pickup, "pickup_zip", "pickup_zip_key")
    out = lookup_join(out, dropoff, "dropoff_zip", "dropoff_zip_key")
    return out.select(
        *trips.columns,
        F.col("pickup_borough"),
        F.col("pickup_zone_name").alias("pickup_zone"),
        F.col("dropoff_borough"),
        F.col("dropoff_zone_name").alias("dropoff_zone"),
    )


def borough_flow_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows per (pickup borough, dropoff borough), null being a value on either side."""
    per_pair = trips.groupBy("pickup_zip", "dropoff_zip").agg(F.count(F.lit(1)).alias("trip_count"))
    known = zones.where(F.col("zip") != 0)
    out = lookup_join(per_pair, _zone_lookup(known, "pickup", ("borough",)), "pickup_zip", "pickup_zip_key")
    out = lookup_join(out, _zone_lookup(known, "dropoff", ("borough",)), "dropoff_zip", "dropoff_zip_key")
    return out.groupBy("pickup_borough", "dropoff_borough").agg(F.sum("trip_count").cast("long").alias("trip_count"))


def top_pickup_zones(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` pickup zones with most rows (ties to the smaller zip), named from the lookup."""
    counts = trips.where(_known_zone("pickup_zip")).groupBy("pickup_zip").agg(F.count(F.lit(1)).alias("trip_count"))
    top = counts.orderBy(F.col("trip_count").desc(), F.col("pickup_zip").asc()).limit(n)
    named = lookup_join(top, _zone_lookup(zones, "pickup"), "pickup_zip", "pickup_zip_key")
    ranked = named.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("trip_count").desc(), F.col("pickup_zip").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int"),
        "pickup_zip",
        F.col("pickup_zone_name").alias("zone_name"),
        F.col("pickup_borough").alias("borough"),
        "trip_count",
    )


def payment_type_counts(trips: DataFrame) -> DataFrame:
    """Rows per payment type, trimmed and lower-cased; blank or null is null."""
    return trips.groupBy(normalize_code("payment_type", "lower").alias("payment_type")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def vendor_code_counts(trips: DataFrame) -> DataFrame:
    """Rows per vendor code, trimmed and upper-cased; blank or null is null."""
    return trips.groupBy(normalize_code("vendor_code", "upper").alias("vendor_code")).agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def zone_reference_check(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per (side, zip): uses of a non-null, non-zero zone code the lookup does not hold."""
    sides = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("side"), F.col("pickup_zip").alias("zip")),
                F.struct(F.lit("dropoff").alias("side"), F.col("dropoff_zip").alias("zip")),
            )
        ).alias("u")
    ).select("u.side", "u.zip")
    used = sides.where(_known_zone("zip")).groupBy("side", "zip").agg(F.count(F.lit(1)).alias("trip_count"))
    lookup = zones.select(F.col("zip").alias("zip_key"))
    return lookup_join(used, lookup, "zip", "zip_key", how="left_anti").select("side", "zip", "trip_count")


def store_forward_counts(trips: DataFrame) -> DataFrame:
    """Per ingest date: rows the meter stored first ('Y'), sent at once, and unknown (null)."""
    flag = F.upper(trim_space("store_fwd_flag"))
    return trips.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count_if(flag == "Y").alias("stored"),
        F.count_if(flag.isNotNull() & (flag != "Y")).alias("direct"),
        F.count_if(flag.isNull()).alias("unknown"),
    )


def arrival_lag_per_day(trips: DataFrame) -> DataFrame:
    """Per ingest date: rows, greatest arrival lag in hours, rows more than 24 hours late."""
    lag = lag_micros("pickup_ts", "ingest_ts")
    return trips.groupBy(F.to_date("ingest_ts").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        (F.max(lag) / F.lit(MICROS_PER_HOUR)).alias("max_lag_hours"),
        F.count_if(lag > F.lit(MICROS_PER_DAY)).alias("late_count"),
    )


def trips_late_arrivals(trips: DataFrame) -> DataFrame:
    """Rows that arrived more than 24 hours after pickup, with the delay in hours."""
    lag = lag_micros("pickup_ts", "ingest_ts")
    return trips.where(lag > F.lit(MICROS_PER_DAY)).select(
        "trip_id", "pickup_ts", "ingest_ts", (lag / F.lit(MICROS_PER_HOUR)).alias("delay_hours")
    )
