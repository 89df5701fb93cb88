"""Fare settlement, fare-sheet reconciliation and the daily summary on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from conftest import assert_matches_sql
from meterline.plans import day_summary, fare_jobs, write_jobs
from meterline.sources import fixtures as fx
from meterline.sources.tables import TRIPS_SCHEMA


def trips_of(spark, rows):
    """Trips from (trip_id, pickup day, arrival day, fare, total)."""
    return spark.createDataFrame(
        [
            (i, "VTS", datetime(2026, 10, pickup), None, None, 1.0, 1, 1, None, fare, None, total, None, datetime(2026, 10, arrival, 5))
            for i, pickup, arrival, fare, total in rows
        ],
        TRIPS_SCHEMA,
    )


def test_settlement_counts_every_adjustment_of_a_current_trip(spark):
    trips = trips_of(spark, [(1, 1, 1, 5.0, 9.0), (1, 1, 2, 5.0, 10.0), (2, 1, 1, 5.0, None), (3, 1, 1, 5.0, 7.0)])
    adjustments = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, None), (2, 1.0), (None, 4.0), (9, 4.0)], "trip_id bigint, amount double")
    got = sorted(map(tuple, fare_jobs.settled_trips(trips, adjustments).collect()))
    assert got == [(1, 10.0, 3, 0.3, 10.3), (2, None, 1, 1.0, None), (3, 7.0, 0, 0.0, 7.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_settlement_keeps_unmatched_adjustments_apart(spark, data_root, tmp_dir, folder):
    settled = fare_jobs.trip_fare_settlement(spark, f"{data_root}/{folder}", f"{tmp_dir}/unmatched")
    trips = spark.read.parquet(f"{data_root}/{folder}/trips.parquet")
    ids = {r[0] for r in trips.select("trip_id").distinct().collect()}
    rows = settled.collect()
    assert sorted(r.trip_id for r in rows) == sorted(ids)
    unmatched = spark.read.parquet(f"{tmp_dir}/unmatched").collect()
    assert not ids & {r.trip_id for r in unmatched}
    newest = fx.latest_deliveries(spark.read.parquet(f"{data_root}/{folder}/fixture_files.parquet"))
    assert sum(r.adjustment_count for r in rows) + len(unmatched) == fx.load_json_records(newest).count() > 0


def test_reconciliation_names_the_first_reason(spark):
    trips = trips_of(spark, [(1, 1, 1, 4.0, 0.0), (1, 1, 2, 5.0, 0.0), (1, 1, 2, 5.0, 0.0), (2, 1, 1, None, 0.0)])
    sheets = spark.createDataFrame(
        [(7, 1, 5.004), (7, 1, 4.0), (7, 2, 3.0), (7, 3, 3.0), (7, None, 3.0), (7, 3, None), (7, 1, 5.004)],
        "file_id bigint, trip_id bigint, fare double",
    )
    got = sorted(((r.trip_id, r.sheet_fare, r.meter_fare, r.status) for r in fare_jobs.reconciled_fares(sheets, trips).collect()), key=repr)
    assert got == sorted(
        [
            (1, 5.004, 5.0, "agrees"), (1, 5.004, 5.0, "agrees"), (1, 4.0, 5.0, "differs"), (2, 3.0, None, "no_meter_fare"),
            (3, 3.0, None, "no_trip"), (None, 3.0, None, "incomplete"), (3, None, None, "incomplete"),
        ],
        key=repr,
    )


def test_summary_follows_corrections_and_reruns(spark, tmp_dir):
    trips = trips_of(spark, [
        (1, 1, 1, 0.0, 5.0), (2, 2, 2, 0.0, 1.0), (2, 2, 2, 0.0, 1.0),
        (1, 2, 3, 0.0, 6.0),  # moves to the second, so nothing is left on the first
        (3, 4, 4, 0.0, None), (1, 1, 5, 0.0, 7.0),  # and back again
    ])
    day_summary.create_summary(spark, tmp_dir)
    summary = lambda: sorted(map(tuple, day_summary.read_summary(spark, tmp_dir).collect()))
    day_summary.refresh_day(spark, trips, tmp_dir, date(2026, 10, 1))
    day_summary.refresh_day(spark, trips, tmp_dir, date(2026, 10, 2))
    day_summary.place_arrivals(spark, trips, tmp_dir, date(2026, 10, 3))  # this run stops halfway
    day_summary.refresh_day(spark, trips, tmp_dir, date(2026, 10, 3))
    assert summary() == [(date(2026, 10, 2), 2, 7.0)]
    for day in (4, 5, 5, 3):
        day_summary.refresh_day(spark, trips, tmp_dir, date(2026, 10, day))
    assert summary() == [(date(2026, 10, 1), 1, 7.0), (date(2026, 10, 2), 1, 1.0), (date(2026, 10, 4), 1, None)]
    touched = spark.read.parquet(f"{tmp_dir}/day_totals").where("run = DATE'2026-10-04'")
    assert [r.pickup_date for r in touched.collect()] == [date(2026, 10, 4)]


def test_summary_rereads_only_arrival_days_with_replaced_trips(spark, tmp_dir):
    trips = trips_of(spark, [
        (1, 1, 1, 0.0, 5.0), (2, 1, 2, 0.0, 1.0), (3, 1, 3, 0.0, float("inf")), (3, 1, 4, 0.0, 2.0), (4, 1, 4, 0.0, 3.0),
    ])
    day_summary.create_summary(spark, tmp_dir)
    for day in (1, 2, 3, 4):
        day_summary.refresh_day(spark, trips, tmp_dir, date(2026, 10, day))
    last = spark.read.parquet(f"{tmp_dir}/day_totals").where("run = DATE'2026-10-04'")
    got = sorted((r.arrived.day, r.trip_count, r.total_amount_sum) for r in last.collect())
    assert got == [(3, 0, None), (4, 2, 5.0)]
    assert list(map(tuple, day_summary.read_summary(spark, tmp_dir).collect())) == [(date(2026, 10, 1), 4, 11.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_refresh_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(write_jobs.trip_clean_refresh(spark, data_dir), write_jobs.TRIP_CLEAN_REFRESH_SQL, data_dir)
