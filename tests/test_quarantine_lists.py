"""Which fixture files the strict loaders refuse, and what they make of odd but valid ones."""

from __future__ import annotations

import pytest
from meterline.sources import fixtures as fx

FILES = "file_id bigint, folder string, file_name string, body string, modified_ts timestamp_ntz"
HEADER = "trip_id,fare,note,zip\n"
# Made-up files: name, body, and the reason to refuse it.
CASES = [
    ("a.json", '[{"trip_id": 1}]', None),
    ("b.json", " [] ", None),
    ("c.JSON", '{"trip_id": 1}', "not_object_array"),
    ("d.json", '[{"trip_id": 1},', "not_object_array"),
    ("e.json", "", "not_object_array"),
    ("f.json", "[1]", "not_object_array"),
    ("g.json", "[],[]", "not_object_array"),
    ("h.json", '[{"trip_id": "1"}]', "field_kind"),
    ("i.json", '[{"trip_id": 1, "trip_id": 2}]', None),
    ("j.csv", HEADER + '007,, a "b" c ,\n', None),
    ("k.csv", HEADER + '1,2,"x"y,"\n"', None),
    ("l.csv", HEADER + "1,2,3,4\n\n", "field_count"),
    ("m.csv", HEADER + '1,2,"3,4\n', "open_quote"),
    ("n.csv", "trip_id,fare\n", "header"),
    ("o.Csv", "", None),
    ("p.csv", HEADER + "1,2,3\n", "field_count"),
    ("q.txt", "anything", None),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("files"))
    rows = [(i, "misc", name, body, None) for i, (name, body, _) in enumerate(CASES)]
    spark.createDataFrame([*rows, rows[3]], FILES).write.parquet(f"{path}/fixture_files.parquet")
    return path


def test_blank_records_count_in_one_column_files(spark):
    files = spark.createDataFrame([(1, "misc", "a.csv", "note\nx\n\ny\n", None)], FILES)
    assert fx.load_by_suffix(files).first()["row_count"] == 3
