"""JSON-array export on built rows: every file one array of at most the chosen size, and
the files together hold every row exactly once, odd values included."""

from __future__ import annotations

import glob
import json
import uuid
from datetime import datetime

import pytest

from meterline.plans.exports import read_csv_typed, write_csv, write_json_arrays, write_partitioned_by_date


def test_json_arrays_are_bounded_and_complete(spark):
    rows = [
        (i, None if i % 7 == 0 else f'note "{i}", ünïcode\n', datetime(2026, 11, 1, 8, 0, 0, i * 1000))
        for i in range(53)
    ]
    df = spark.createDataFrame(rows, "id bigint, note string, ts timestamp_ntz").repartition(4)
    out = f"{spark.conf.get('spark.checkpoint.dir')}/json-arrays-{uuid.uuid4().hex[:10]}"
    write_json_arrays(df, out, max_records=10)
    seen = []
    for path in glob.glob(f"{out}/part-*"):
        with open(path, encoding="utf-8") as handle:
            value = json.loads(handle.read())
        assert isinstance(value, list) and 1 <= len(value) <= 10
        seen.extend(value)
    assert sorted(r["id"] for r in seen) == list(range(53))
    by_id = {r["id"]: r for r in seen}
    assert by_id[7].get("note") is None
    assert by_id[8]["note"] == 'note "8", ünïcode\n'
    assert by_id[8]["ts"] == "2026-11-01T08:00:00.008000"


def test_csv_keeps_nulls_and_empty_strings_apart(spark, tmp_dir):
    schema = "id bigint, a string, b string, amount double"
    texts = [None, "", " padded ", 'a "quote", and comma', "two\nlines", '""', "\\"]
    rows = [(i, text, other, None if i % 2 else 1.5) for i, (text, other) in enumerate((t, o) for t in texts for o in texts)]
    write_csv(spark.createDataFrame(rows, schema), f"{tmp_dir}/rows.csv")
    assert sorted(map(tuple, read_csv_typed(spark, f"{tmp_dir}/rows.csv", schema).collect())) == rows


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_partitioned_export_is_replaced_and_has_few_files(spark, tmp_dir, mode):
    rows = [(i, datetime(2026, 10, 1 + i % 5, 12)) for i in range(500)]
    days = spark.createDataFrame(rows, "trip_id bigint, pickup_ts timestamp_ntz").repartition(16)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        write_partitioned_by_date(days, f"{tmp_dir}/days")
        assert len(glob.glob(f"{tmp_dir}/days/*/part-*")) == 5
        one = spark.read.parquet(f"{tmp_dir}/days").where("pickup_date = DATE'2026-10-02'")
        assert sorted(r.trip_id for r in one.collect()) == list(range(1, 500, 5))
        write_partitioned_by_date(days.where("day(pickup_ts) = 3"), f"{tmp_dir}/days")
        assert spark.read.parquet(f"{tmp_dir}/days").count() == 100
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
