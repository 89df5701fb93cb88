"""The preview command with its two required arguments."""

from __future__ import annotations

import pytest

from meterline.plans import preview_job
from meterline.sources import catalog as cat


def test_command_prints_rows_of_the_trips_table(spark, sf_small, capfd):
    cat.ensure_schema(spark, cat.SESSION_CATALOG, "nyctaxi")
    cat.register_parquet_table(spark, cat.qualified_name(cat.SESSION_CATALOG, "nyctaxi", "trips"), f"{sf_small}/trips.parquet")
    preview_job.main(["--catalog", "spark_catalog", "--schema", "default"], spark)
    printed = capfd.readouterr().out
    assert "trip_id" in printed and printed.count("|") >= 6 * 15
    with pytest.raises(SystemExit):
        preview_job.main(["--catalog", "spark_catalog"], spark)
