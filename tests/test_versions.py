"""Picking the current version of each key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from meterline.operators.versions import latest_version


def test_a_very_frequent_key_is_reduced_before_the_shuffle(spark):
    rows = spark.range(20_000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(-1).alias("trip_id"),
        F.timestamp_seconds("id").cast("timestamp_ntz").alias("ingest_ts"),
        F.col("id").cast("string").alias("note"),
    )
    current = latest_version(rows)
    got = {row.trip_id: row for row in current.collect()}
    assert len(got) == 6668
    assert got[-1].note == "19999"
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning(trip_id") < plan.index("partial_max")  # the partial step comes below


def test_ties_give_one_whole_row(spark):
    at = datetime(2026, 11, 1)
    rows = spark.createDataFrame([(1, at, "a", 9), (1, at, "b", 1), (1, at, None, 99)], "trip_id int, ingest_ts timestamp_ntz, v string, n int")
    assert [tuple(row) for row in latest_version(rows).collect()] == [(1, at, "b", 1)]
