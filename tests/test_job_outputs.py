"""Job-level outputs checked against exact answers from DuckDB over the same files, on the
smallest tables and on the odd copy."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from conftest import duckdb_rows
from meterline.plans import catalog_jobs, exports, preview_job, reports
from meterline.session import shared_root
from meterline.sources import catalog as cat
from meterline.sources.tables import PROJECT_TABLES, TRIP_COLUMNS


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _multiset(rows):
    return Counter(repr(tuple(r)) for r in rows)


def test_schema_count_sweep_counts_every_table(spark, folder):
    got = {r.table_name: (r.row_count, r.passed) for r in catalog_jobs.schema_count_sweep(spark, folder).collect()}
    assert set(got) == set(PROJECT_TABLES)
    for name in PROJECT_TABLES:
        n = duckdb_rows(f"SELECT count(*) FROM {name}", folder)[0][0]
        assert got[name] == (n, n > 5)


def test_preview_and_refresh_jobs(spark, folder):
    ordered = [(r.trip_id, r.ingest_ts) for r in catalog_jobs.preview_job_ordered(spark, folder).collect()]
    assert ordered == [tuple(r) for r in duckdb_rows("SELECT trip_id, ingest_ts FROM trips ORDER BY 1, 2 LIMIT 5", folder)]
    source = _multiset(duckdb_rows(f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips", folder))
    preview = _multiset(catalog_jobs.trip_preview_job(spark, folder).select(*TRIP_COLUMNS).collect())
    assert sum(preview.values()) == min(5, sum(source.values()))
    assert all(source[row] >= copies for row, copies in preview.items())
    refreshed = _multiset(catalog_jobs.daily_trip_refresh(spark, folder).select(*TRIP_COLUMNS).collect())
    assert refreshed == source


def _files(spark) -> set:
    """Every file in the shared folder and the warehouse."""
    roots = [shared_root(spark), spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")]
    return {path for root in roots for path in Path(root).rglob("*")}


def test_daily_refresh_writes_nothing_and_needs_its_default_namespace(spark, sf_small):
    table = catalog_jobs.trips_table_name(spark, sf_small)
    before = _files(spark), cat.current_namespace(spark)
    first = catalog_jobs.daily_trip_refresh(spark, sf_small).count()
    assert catalog_jobs.daily_trip_refresh(spark, sf_small).count() == first > 0
    with pytest.raises(Exception, match="banking"):  # the default catalog, unknown to this session
        preview_job.daily_refresh(spark, table)
    assert (_files(spark), cat.current_namespace(spark)) == before


def test_registered_tables_are_external_and_saved_ones_are_not(spark, sf_small):
    listed = {r.table_name: r.is_external for r in catalog_jobs.schema_table_listing(spark, sf_small).collect()}
    assert listed == dict.fromkeys(PROJECT_TABLES, True)
    cat.ensure_schema(spark, cat.SESSION_CATALOG, "owned_tables")
    spark.range(1).write.mode("overwrite").saveAsTable("owned_tables.numbers")
    owned = cat.schema_table_listing(spark, cat.SESSION_CATALOG, "owned_tables").collect()
    assert [(r.table_name, r.is_external) for r in owned] == [("numbers", False)]


def test_latest_version_keeps_newest_whole_row_per_trip(spark, folder):
    df = reports.trips_latest_version(spark, folder).select(*TRIP_COLUMNS)
    rows = [tuple(r) for r in df.collect()]
    want = dict(duckdb_rows("SELECT trip_id, max(ingest_ts) FROM trips GROUP BY trip_id", folder))
    assert len(rows) == len(want)
    assert {r[0]: r[-1] for r in rows} == want
    source = _multiset(duckdb_rows(f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips", folder))
    assert all(repr(r) in source for r in rows)


def test_exports_load_back_every_trip(spark, folder):
    n = duckdb_rows("SELECT count(*) FROM trips", folder)[0][0]
    inferred = exports.load_json_inferred(spark, folder)
    assert inferred.count() == n
    assert set(inferred.columns) == set(TRIP_COLUMNS)
