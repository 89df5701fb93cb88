"""The project's three tables, read from a data folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIP_COLUMNS = [
    "trip_id", "vendor_code", "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
    "pickup_zip", "dropoff_zip", "payment_type", "fare_amount", "tip_amount", "total_amount",
    "store_fwd_flag", "ingest_ts",
]

TRIPS_SCHEMA = (
    "trip_id bigint, vendor_code string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count int, trip_distance double, pickup_zip int, dropoff_zip int, payment_type string, "
    "fare_amount double, tip_amount double, total_amount double, store_fwd_flag string, ingest_ts timestamp_ntz"
)

FIXTURE_FILES_SCHEMA = "file_id bigint, folder string, file_name string, body string, modified_ts timestamp_ntz"

PROJECT_TABLES = ("trips", "taxi_zones", "fixture_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def read_fixture_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixture_files")
