"""Jobs that run month by month, against SQL run by DuckDB and on rows made up here."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from conftest import assert_matches_sql, duckdb_rows, normalized
from meterline.plans import month_close, month_merges
from meterline.sources import catalog as cat
from meterline.sources.tables import TRIPS_SCHEMA, read_trips


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(month_close.trip_month_close(spark, data_dir), month_close.TRIP_MONTH_CLOSE_SQL, data_dir)


def test_closed_months_stay_as_they_are(spark, tmp_dir):
    def trips(*rows):
        return spark.createDataFrame(
            [(i, "VTS", pickup, None, None, 1.0, 1, 1, None, 1.0, None, total, None, arrival) for i, pickup, arrival, total in rows],
            TRIPS_SCHEMA,
        )

    first = [(1, datetime(2026, 10, 3), datetime(2026, 10, 4), 5.0), (2, datetime(2026, 10, 3), datetime(2026, 10, 4), None)]
    second = [*first, (1, datetime(2026, 9, 30), datetime(2026, 11, 1), 7.5), (1, datetime(2026, 9, 30), datetime(2026, 11, 1), 7.5)]
    oct_, nov = date(2026, 10, 1), date(2026, 11, 1)
    ledger = lambda: sorted(map(tuple, month_close.read_ledger(spark, tmp_dir).collect()))
    month_close.create_ledger(spark, tmp_dir)
    assert month_close.close_month(spark, trips(*first), tmp_dir, oct_)
    closed = ledger()
    assert closed == [(oct_, oct_, 2, 0, 5.0)]
    late = (3, datetime(2026, 10, 9), datetime(2026, 10, 9), 4.0)
    assert not month_close.close_month(spark, trips(*first, late), tmp_dir, oct_)
    assert month_close.close_month(spark, trips(*second), tmp_dir, nov)
    assert ledger() == [*closed, (nov, date(2026, 9, 1), 1, 0, 7.5), (nov, oct_, 0, 1, -5.0)]
    with pytest.raises(ValueError):
        month_close.close_month(spark, trips(*second), tmp_dir, date(2026, 9, 1))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_months_count_every_trip_so_far(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = month_merges.trips_batches_compaction(spark, data_dir).orderBy("batch_month").collect()
    months = duckdb_rows("SELECT DISTINCT date_trunc('month', ingest_ts)::DATE FROM trips ORDER BY 1", data_dir)
    assert [(row.batch_month,) for row in got] == months
    for row in got:
        so_far = f"ingest_ts < DATE '{row.batch_month}' + INTERVAL 1 MONTH"
        ((trips,),) = duckdb_rows(f"SELECT count(DISTINCT trip_id) FROM trips WHERE {so_far}", data_dir)
        assert (row.rows_before, row.rows_after, row.rows_equal, row.files_after) == (trips, trips, True, 1)
        assert row.files_before >= 1
    ledger = duckdb_rows(f"SELECT sum(net_amount) FROM ({month_close.TRIP_MONTH_CLOSE_SQL})", data_dir)
    assert got[-1].total_amount_sum == pytest.approx(ledger[0][0])


def test_compaction_joins_files_and_keeps_rows(spark, sf_small, tmp_dir):
    schema = cat.safe_schema_name(tmp_dir, prefix="files")
    cat.ensure_schema(spark, cat.SESSION_CATALOG, schema, f"{tmp_dir}/{schema}.db")
    trips = read_trips(spark, sf_small).repartition(7)
    month_merges.replace_table(spark, trips, cat.SESSION_CATALOG, schema, "t", tmp_dir)
    before, after = month_merges.compact_files(spark, cat.SESSION_CATALOG, schema, "t", tmp_dir)
    assert (before.files, after.files) == (7, 1) and month_merges.same_rows(before, after)
    table = spark.read.table(cat.qualified_name(cat.SESSION_CATALOG, schema, "t"))
    assert len(table.inputFiles()) == 1
    assert normalized(map(tuple, table.collect())) == normalized(map(tuple, trips.collect()))
    changed = trips.limit(trips.count() - 1)
    changed.write.parquet(f"{tmp_dir}/changed")
    assert not month_merges.same_rows(before, month_merges.contents(spark.read.parquet(f"{tmp_dir}/changed")))


def test_compaction_reports_from_the_scans_that_compare_rows(spark, sf_small, monkeypatch):
    scans = []
    contents = month_merges.contents
    monkeypatch.setattr(month_merges, "contents", lambda *args: scans.append(contents(*args)) or scans[-1])
    report = month_merges.trips_batches_compaction(spark, sf_small).collect()
    assert len(scans) == 2 * len(report)  # the files read and the files written, once each
    assert [row.total_amount_sum for row in report] == [scan.total_amount for scan in scans[1::2]]


def test_contents_count_files_that_hold_rows(spark, tmp_dir):
    rows = [(1, 2.0, "a"), (1, 2.0, "a"), (None, None, None), (4, 0.5, "")]
    frame = spark.createDataFrame(rows, "id bigint, amount double, note string")
    for part in (frame.where("id = 1"), frame.where("id IS NULL OR id = 4"), frame.limit(0)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/rows")
    stored = spark.read.parquet(f"{tmp_dir}/rows")
    sizes = {r.p: r.s for r in stored.selectExpr("_metadata.file_path p", "_metadata.file_size s").collect()}
    got = month_merges.contents(stored, "amount")
    assert (got.rows, got.files, got.bytes, got.amount) == (4, 2, sum(sizes.values()), 4.5)
    nothing = month_merges.contents(stored.where("id > 4"), "amount")
    assert tuple(nothing) == (0, None, 0, 0, None)
