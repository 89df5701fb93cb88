"""Jobs that bring trips and the fares in fixture files together: settlement and reconciliation.

Both take only the newest delivery of each file, so a file that was sent again never counts
twice, and only the current version of each trip, so corrections never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.lookup import drop_unwanted
from meterline.operators.versions import latest_version
from meterline.plans.fixture_jobs import typed_fare_sheet
from meterline.session import new_run_dir, stored
from meterline.sources import fixtures as fx
from meterline.sources.tables import read_fixture_files, read_trips

HALF_A_CENT = 0.005


def settled_trips(trips: DataFrame, adjustments: DataFrame) -> DataFrame:
    """One row per trip: its current charge, its adjustments, and both together.

    ``adjustment_count`` counts adjustments without an amount too; ``adjustment_sum`` is 0
    where there is none.  A trip without a charge has no ``settled_amount``.
    """
    per_trip = adjustments.where("trip_id IS NOT NULL").groupBy("trip_id").agg(
        F.count("*").alias("adjustment_count"), F.sum("amount").alias("adjustment_sum")
    )
    total = F.coalesce("adjustment_sum", F.lit(0.0))
    return latest_version(trips).select("trip_id", "total_amount").join(per_trip, "trip_id", "left").select(
        "trip_id", "total_amount", F.coalesce("adjustment_count", F.lit(0)).cast("bigint").alias("adjustment_count"),
        F.round(total, 2).alias("adjustment_sum"), F.round(F.col("total_amount") + total, 2).alias("settled_amount"),
    )


def trip_fare_settlement(spark: SparkSession, data_dir: str, unmatched_dir: str | None = None) -> DataFrame:
    """Settle every trip; adjustments that name no trip are written to ``unmatched_dir``."""
    unmatched_dir = unmatched_dir or f"{new_run_dir(spark, 'trip_fare_settlement')}/unmatched"
    trips = read_trips(spark, data_dir)
    newest = fx.latest_deliveries(read_fixture_files(spark, data_dir))
    adjustments = stored(fx.load_json_records(newest), "adjustments")  # so that files are parsed once
    known = drop_unwanted(trips.select("trip_id"), adjustments, "trip_id")
    adjustments.join(known, "trip_id", "left_anti").select(*adjustments.columns).write.parquet(unmatched_dir)
    return settled_trips(trips, adjustments)


def reconciled_fares(sheets: DataFrame, trips: DataFrame) -> DataFrame:
    """Every fare-sheet record beside the metered fare of its trip, and how the two compare.

    ``status`` is ``incomplete`` without a trip id or fare on the sheet, ``no_trip`` or
    ``no_meter_fare`` where there is nothing to compare with, ``agrees`` for fares less than
    half a cent apart, else ``differs``.  ``sheets`` are read twice.
    """
    meter = latest_version(drop_unwanted(trips, sheets, "trip_id")).select(
        "trip_id", F.col("fare_amount").alias("meter_fare"), F.lit(True).alias("_found")
    )
    status = (
        F.when(F.col("trip_id").isNull() | F.col("sheet_fare").isNull(), "incomplete")
        .when(F.col("_found").isNull(), "no_trip")
        .when(F.col("meter_fare").isNull(), "no_meter_fare")
        .when(F.abs(F.col("sheet_fare") - F.col("meter_fare")) < HALF_A_CENT, "agrees")
        .otherwise("differs")
    )
    fares = sheets.select("file_id", "trip_id", F.col("fare").alias("sheet_fare"))
    return fares.join(meter, "trip_id", "left").select(
        "file_id", "trip_id", "sheet_fare", "meter_fare", status.alias("status")
    )


def fare_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    newest = fx.latest_deliveries(read_fixture_files(spark, data_dir))
    sheets = stored(typed_fare_sheet(fx.load_csv_strings(newest)), "fare-sheets")  # so that files are parsed once
    return reconciled_fares(sheets, read_trips(spark, data_dir))
