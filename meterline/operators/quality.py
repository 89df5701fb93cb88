"""Validating trip records and routing failures to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.operators.lookup import lookup_join

DROPOFF_BEFORE_PICKUP = "dropoff_before_pickup"
NEGATIVE_DISTANCE = "negative_distance"
UNKNOWN_PICKUP_ZONE = "unknown_pickup_zone"


def with_reject_reason(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip row plus ``reject_reason``: the first rule it fails, or null.

    Rules, in order: dropoff earlier than pickup; negative distance; pickup zone null, 0 or
    not in the lookup.  A null dropoff or distance fails neither of the first two.
    """
    known = zones.where(F.col("zip") != 0).select(F.col("zip").alias("_known_zip"))
    flagged = lookup_join(trips, known, "pickup_zip", "_known_zip")
    reason = (
        F.when(F.col("dropoff_ts") < F.col("pickup_ts"), F.lit(DROPOFF_BEFORE_PICKUP))
        .when(F.col("trip_distance") < 0, F.lit(NEGATIVE_DISTANCE))
        .when(F.col("_known_zip").isNull(), F.lit(UNKNOWN_PICKUP_ZONE))
    )
    return flagged.select(*trips.columns, reason.alias("reject_reason"))
