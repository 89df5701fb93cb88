"""Repeats and versions of trip records.

``trip_id`` does not decide a row: the feed repeats rows exactly and re-sends a trip with
changed amounts and a later ``ingest_ts``.  These operators collapse, list and pick among
those copies, mostly with aggregations, so that no key's rows are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(trips: DataFrame, key: str = "trip_id", order: str = "ingest_ts") -> DataFrame:
    """One row per ``key``: a whole row having the greatest ``order`` value for that key.

    The row travels in the aggregate as one struct ordered by (order, other columns), so
    ties on ``order`` resolve to one whole row, never a mix of rows.  Every task reduces its own
    rows before the shuffle, so a key with very many rows sends one row from each task.
    """
    others = [c for c in trips.columns if c not in (key, order)]
    best = trips.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_row"))
    return best.select(*[F.col(key) if c == key else F.col(f"_row.{c}") for c in trips.columns])


def version_history(trips: DataFrame, key: str = "trip_id", order: str = "ingest_ts") -> DataFrame:
    """Every distinct row with its ``version`` number, from 1 per key, and ``valid_to``.

    A version is current from its ``order`` value until just before ``valid_to``, the value of
    the next version; the last one has none.  Ties are ordered by the other columns.  Copies
    are dropped before the sort, which then holds one key's distinct rows together.
    """
    others = [c for c in trips.columns if c not in (key, order)]
    in_order = Window.partitionBy(key).orderBy(order, *others)
    return trips.distinct().select(
        *trips.columns,
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.lead(order).over(in_order).alias("valid_to"),
    )


def exact_repeats(df: DataFrame) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Grouping compares null with null as equal and floats by value.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def trip_corrections(trips: DataFrame, key: str = "trip_id", arrival: str = "ingest_ts") -> DataFrame:
    """Keys with two or more distinct rows (versions), with first and last arrival.

    Distinct rows first (copies collapse map-side), then one small aggregate per key.
    """
    versions = trips.groupBy(*trips.columns).agg(F.lit(1).alias("_one"))
    return (
        versions.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(arrival).alias("first_ingest_ts"),
            F.max(arrival).alias("last_ingest_ts"),
        )
        .where(F.col("versions") >= 2)
    )
