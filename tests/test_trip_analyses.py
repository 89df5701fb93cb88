"""Analyses of current trips against their SQL, run by DuckDB, or against brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest

from conftest import assert_matches_sql, duckdb_rows, normalized
from meterline.operators import demand, flow_rank, timelines, usual_value
from meterline.plans import trip_analyses as analyses
from meterline.sources import fixtures as fx
from meterline.sources.tables import TRIPS_SCHEMA, read_fixture_files

WITH_SQL = [
    (analyses.trips_under_way, analyses.TRIPS_UNDER_WAY_SQL),
    (analyses.suspected_double_charges, analyses.SUSPECTED_DOUBLE_CHARGES_SQL),
    (analyses.unusual_zone_hours, analyses.UNUSUAL_ZONE_HOURS_SQL),
    (analyses.revenue_rollup, analyses.REVENUE_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[job.__name__ for job, _ in WITH_SQL])
def test_analysis_matches_sql(spark, data_root, folder, job, sql):
    assert_matches_sql(job(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


def t(hours=0, **more):
    return datetime(2026, 11, 1) + timedelta(hours=hours, **more)


def trips(spark, **columns):
    """Made-up trips: equal but for the given columns."""
    base = dict(
        trip_id=1, vendor_code="VTS", pickup_ts=t(), dropoff_ts=t(1), passenger_count=1, trip_distance=2.0, pickup_zip=5,
        dropoff_zip=6, payment_type="card", fare_amount=1.0, tip_amount=0.0, total_amount=1.0, store_fwd_flag="N", ingest_ts=t(2),
    )
    rows = [tuple({**base, **dict(zip(columns, values))}.values()) for values in zip(*columns.values())]
    return spark.createDataFrame(rows, TRIPS_SCHEMA)


# As-of join ------------------------------------------------------------------------------


def test_each_row_gets_the_version_current_at_its_time(spark):
    rows = spark.createDataFrame(
        [(1, t(0), "early"), (1, t(5), "tie"), (1, t(5), "tie"), (1, t(400), "late"), (2, t(1), "none"), (None, t(9), "null"), (1, None, "no time")],
        "k int, at timestamp_ntz, _version string",
    )
    versions = spark.createDataFrame(
        [(1, t(5), "a", 1.0), (1, t(5), "b", None), (1, t(4, minutes=59), "z", 3.0), (1, t(6), "c", 4.0), (None, t(1), "n", 9.0), (2, t(2), "d", 1.0)],
        "k int, since timestamp_ntz, name string, v double",
    )
    got = timelines.as_of_join(rows, versions, "k", "at", "since", ["since", "v", "name"])
    assert got.columns == ["k", "at", "_version", "since", "v", "name"]
    assert sorted((r._version, r.since, r.name) for r in got.collect()) == [
        ("early", None, None), ("late", t(6), "c"), ("no time", None, None), ("none", None, None), ("null", None, None),
        ("tie", t(5), "b"), ("tie", t(5), "b"),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_adjustments_as_of_delivery_match_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    versions = defaultdict(list)
    lowest = lambda v: (v is not None, isinstance(v, float) and math.isnan(v), v)  # null lowest, NaN highest
    for row in duckdb.sql(f"SELECT DISTINCT * FROM read_parquet('{data_dir}/trips.parquet')").fetchall():
        versions[row[0]].append((row[13], [lowest(v) if v is not None else (False,) for v in row[1:13]], row))
    times = {r.file_id: r.modified_ts for r in read_fixture_files(spark, data_dir).select("file_id", "modified_ts").collect()}
    want = []
    for r in fx.load_json_records(read_fixture_files(spark, data_dir)).collect():
        known = [v for v in versions[r.trip_id] if r.trip_id is not None and v[0] <= times[r.file_id]]
        row = max(known, key=lambda v: v[:2])[2] if known else [None] * 14
        want.append((r.file_id, r.trip_id, r.amount, times[r.file_id], row[13], row[9], row[11]))
    got = analyses.adjustments_as_of_delivery(spark, data_dir)
    assert got.columns == ["file_id", "trip_id", "amount", "modified_ts", "version_ts", "fare_amount", "total_amount"]
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)
    assert any(row[4] for row in want)


# Running totals and pairs ----------------------------------------------------------------


def test_trips_under_way_at_the_edges_of_minutes_and_days(spark):
    table = trips(
        spark,
        pickup_ts=[t(23), t(23, seconds=1), t(1, seconds=5), t(2), t(3), t(4)],
        dropoff_ts=[t(25), t(25, seconds=1), t(1, seconds=50), t(2), t(2), None],
    )
    got = [tuple(row) for row in timelines.under_way(table).orderBy("minute").collect()]
    assert got == [(t(23), 1), (t(23, minutes=1), 2), (t(25), 1), (t(25, minutes=1), 0)]


def test_double_charges_at_the_limits(spark):
    table = trips(
        spark,
        trip_id=[9, 2, 3, 4, 5, 6, 7],
        pickup_ts=[t(minutes=4), t(minutes=9), t(minutes=9, seconds=1), t(minutes=4), t(minutes=4), t(minutes=4), t(minutes=4)],
        trip_distance=[1.0, 1.1, 1.0, 1.1051, math.nan, None, 1.0],
        vendor_code=["VTS", " vts", "VTS", "VTS", "VTS", "VTS", " "],
    )
    got = sorted((r.trip_id, r.other_trip_id) for r in demand.suspected_double_charges(table).collect())
    assert got == [(2, 3), (2, 4), (2, 9)]


def test_double_charges_with_endless_distances(spark):
    table = trips(spark, trip_id=[1, 2, 3, 4, 5, 6], trip_distance=[math.inf, math.inf, 1e300, 1e300, -math.inf, -1e300])
    got = [(r.trip_id, r.other_trip_id) for r in demand.suspected_double_charges(table).collect()]
    assert got == [(3, 4)]


# Sketches --------------------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weeks_answered_from_sketches_are_within_their_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = duckdb.sql(f"SELECT CAST(pickup_ts AS DATE), trip_id, fare_amount FROM read_parquet('{data_dir}/trips.parquet')").fetchall()
    by_day = defaultdict(list)
    for day, trip_id, fare in exact:
        by_day[day].append((trip_id, fare))
    got = {row.to_date: row for row in analyses.fare_sketches_per_day(spark, data_dir).collect()}
    assert got.keys() == by_day.keys()
    for day, row in got.items():
        rows = [r for back in range(7) for r in by_day.get(day - timedelta(days=back), [])]
        ids, fares = {r[0] for r in rows}, sorted(r[1] for r in rows if r[1] is not None)
        assert row.from_date == day - timedelta(days=6)
        assert abs(row.distinct_trips - len(ids)) <= 0.05 * len(ids)
        for rank, fare in ((0.5, row.fare_p50), (0.9, row.fare_p90), (0.99, row.fare_p99)):
            if not fares:
                assert fare is None
                continue
            low, high = fares.index(fare) + 1, len(fares) - fares[::-1].index(fare)
            assert low - 1 <= rank * len(fares) + 0.01 * len(fares) + 1 and high >= rank * len(fares) - 0.01 * len(fares) - 1


# Flows and fares -------------------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zone_flow_rank_solves_the_long_run(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    flows = duckdb_rows(
        f"SELECT pickup_zip, dropoff_zip, count(*) FROM ({analyses.TRIPS_CURRENT_SQL}) GROUP BY ALL", data_dir
    )
    zones = duckdb_rows("SELECT zip, zone_name FROM taxi_zones ORDER BY zip", data_dir)
    place = {zip_: i for i, (zip_, _) in enumerate(zones)}
    counts = np.zeros((len(zones), len(zones)))
    for start, end, trips_ in flows:
        if start in place and end in place:
            counts[place[start], place[end]] = trips_
    leaving = counts.sum(axis=1, keepdims=True)
    steps = np.where(leaving > 0, 0.85 * counts / np.maximum(leaving, 1) + 0.15 / len(zones), 1 / len(zones))
    want = np.linalg.lstsq(np.vstack([steps.T - np.eye(len(zones)), np.ones(len(zones))]), np.eye(len(zones) + 1)[-1], rcond=None)[0]
    got = sorted(map(tuple, analyses.zone_flow_rank(spark, data_dir).collect()))
    assert [row[:2] for row in got] == zones
    assert np.allclose([row[2] for row in got], want, atol=1e-9)


def test_flow_rank_without_trips_is_even(spark):
    places = spark.createDataFrame([(1, "a"), (2, "b")], "zip int, zone_name string")
    table = trips(spark, pickup_zip=[1, None, 9], dropoff_zip=[9, 1, 2])
    assert [r.score for r in flow_rank.flow_rank(table, places, "pickup_zip", "dropoff_zip", "zip").collect()] == [0.5, 0.5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_expected_fares_are_near_the_metered_ones(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.trip_id: r for r in analyses.meter_fare_check(spark, data_dir).collect()}
    current = duckdb_rows(f"SELECT trip_id, fare_amount, trip_distance, dropoff_ts, pickup_ts FROM ({analyses.TRIPS_CURRENT_SQL})", data_dir)
    later = {r[0]: r for r in current if r[4] >= analyses.FARES_KNOWN_UNTIL}
    assert got.keys() == later.keys()
    usual = np.median([r[1] for r in current if r[0] not in later and r[1] is not None])
    for trip_id, (_, fare, distance, end, _) in later.items():
        assert got[trip_id].fare_amount == fare or math.isnan(fare)
        assert (got[trip_id].expected_fare is None) == (end is None or distance is None or not math.isfinite(distance))
    both = [r for r in got.values() if r.fare_amount is not None and r.expected_fare is not None]
    errors = [abs(r.fare_amount - r.expected_fare) for r in both]
    assert np.median(errors) <= np.median([abs(r.fare_amount - usual) for r in both]) / 100


def test_usual_values_of_few_rows(spark):
    rows = lambda *values: spark.createDataFrame(values, "y double, a double, b double")
    assert usual_value.fit_usual(rows((1.0, None, 2.0), (math.nan, 1.0, 1.0)), "y", ["a", "b"]) is None
    weights = usual_value.fit_usual(rows((4.0, 1.0, 0.0)), "y", ["a", "b"])
    assert weights[0] + weights[1] == pytest.approx(4)
    line = [(3.0 + 2 * a - b, float(a), float(b)) for a in range(9) for b in range(9)]
    assert usual_value.fit_usual(rows(*line, (900.0, 1.0, 1.0)), "y", ["a", "b"]) == pytest.approx([3, 2, -1])
