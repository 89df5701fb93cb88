"""Every report whose result SQL can state matches that SQL, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql

from meterline.plans import write_jobs
from meterline.plans import  write_jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (write_jobs.trips_dedup_snapshot, write_jobs.TRIPS_DEDUP_SNAPSHOT_SQL),
        (write_jobs.trip_version_history, write_jobs.TRIP_VERSION_HISTORY_SQL),
    ],
)
def test_version_jobs_match_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)
