"""Fixture files held as table rows: classification and loading, checked against Python's
own JSON and CSV parsers run file by file (a brute-force version of the same rules)."""

from __future__ import annotations

import csv
import io
import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from meterline.sources import fixtures as fx

INT64 = (-(1 << 63), (1 << 63) - 1)
WHITESPACE = " \t\n\r\f\v"
FARE_HEADER = {"trip_id", "fare", "note", "zip"}


def _suffix(name: str):
    dot = name.rfind(".")
    return name[dot:].lower() if dot > 0 else None


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1]


def _no_constants(text):
    raise ValueError(text)


def _adjustment_ok(obj) -> bool:
    def absent_or(key, check):
        return obj.get(key) is None or check(obj[key])

    def meta_ok(m):
        return isinstance(m, dict) and (m.get("src") is None or isinstance(m["src"], str)) and (
            m.get("seq") is None or _is_int(m["seq"])
        )

    return (
        absent_or("trip_id", _is_int)
        and absent_or("amount", lambda v: isinstance(v, (int, float)) and not isinstance(v, bool))
        and absent_or("reason", lambda v: isinstance(v, str))
        and absent_or("meta", meta_ok)
        and absent_or("tags", lambda v: isinstance(v, list) and all(t is None or isinstance(t, str) for t in v))
    )


def brute_force(rows):
    """Per distinct file: status and records, by Python's parsers."""
    by_id = {r["file_id"]: r for r in rows}
    outcome, adjustments, fares = {}, [], []
    for file_id, r in by_id.items():
        suffix = _suffix(r["file_name"])
        if suffix == ".json":
            try:
                value = json.loads(r["body"], parse_constant=_no_constants)
                ok = isinstance(value, list) and all(isinstance(e, dict) and _adjustment_ok(e) for e in value)
            except ValueError:
                ok = False
            outcome[file_id] = ("loaded", len(value)) if ok else ("malformed", None)
            if ok:
                for e in value:
                    meta = e.get("meta")
                    adjustments.append((
                        file_id, e.get("trip_id"), None if e.get("amount") is None else float(e["amount"]),
                        e.get("reason"), None if meta is None else (meta.get("src"), meta.get("seq")), e.get("tags"),
                    ))
        elif suffix == ".csv":
            try:
                records = [x for x in csv.reader(io.StringIO(r["body"], newline=""), strict=True) if x]
                ok = not records or (
                    set(records[0]) == FARE_HEADER and len(records[0]) == 4
                    and all(len(x) == len(records[0]) for x in records)
                )
            except csv.Error:
                ok = False
            count = max(len(records) - 1, 0) if ok else None
            outcome[file_id] = ("loaded", count) if ok else ("malformed", None)
            if ok and records:
                header = records[0]
                for x in records[1:]:
                    named = dict(zip(header, x))
                    fares.append((file_id, named["trip_id"], named["fare"], named["note"], named["zip"]))
        else:
            outcome[file_id] = ("unsupported", None)
    return outcome, adjustments, fares


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def fixture_case(request, data_root):
    folder = f"{data_root}/{request.param}"
    rows = pq.read_table(f"{folder}/fixture_files.parquet").to_pylist()
    return folder, brute_force(rows)


def test_file_outcomes_match_python_parser(spark, fixture_case):
    folder, (outcome, _, _) = fixture_case
    json_csv = {r.file_id: (r.status, r.row_count) for r in fx.classify_files(
        fx.distinct_files(spark.read.parquet(f"{folder}/fixture_files.parquet")),
        check_adjustment_fields=True, required_csv_header=fx.FARE_SHEET_COLUMNS).collect()}
    assert json_csv == outcome


# Rows built for the test: small invented files covering the broken shapes.
CASES = [
    ("a.json", '  [{"trip_id": 1, "amount": 2, "tags": ["x", "x"], "meta": {"src": "m", "seq": 3}}]\n', "loaded", 1),
    ("b.JSON", "[]", "loaded", 0),
    ("c.json", "", "malformed", None),
    ("d.json", '[{"trip_id": 1}', "malformed", None),
    ("e.json", '{"trip_id": 1}\n{"trip_id": 2}\n', "malformed", None),
    ("f.json", '{"trip_id": 1}', "malformed", None),
    ("g.json", '[{"trip_id": "1"}]', "malformed", None),
    ("h.json", '[{"Trip_ID": "x", "note_src": 5}]', "loaded", 1),
    ("i.csv", "trip_id,fare,note,zip\n007, 1.50 ,\"a, \"\"b\"\"\nc\",\n", "loaded", 1),
    ("j.Csv", "zip,note,fare,trip_id", "loaded", 0),
    ("k.csv", "trip_id,fare,note,zip\n1,2,3\n", "malformed", None),
    ("l.csv", "trip_id,fare,note,zip\n1,2,\"open,4\n", "malformed", None),
    ("m.csv", "a,b,c,d\n1,2,3,4\n", "malformed", None),
    ("n.csv.gz", "trip_id\n1\n", "unsupported", None),
    ("o", "[]", "unsupported", None),
    ("p.json.bak", "[]", "unsupported", None),
    ("q.json", "[{'trip_id': 1}]", "malformed", None),
    ("r.json", '[{"amount": NaN}]', "malformed", None),
    ("s.json", '[{"amount": -Infinity}]', "malformed", None),
    ("t.json", '[{"trip_id": 1}],["end"]] junk', "malformed", None),
]


def _strict(text, pattern, convert, low=None, high=None):
    value = None if text is None else text.strip(WHITESPACE)
    if not value:
        return None, True
    if not re.fullmatch(pattern, value):
        return None, False
    number = convert(value)
    if low is not None and not low <= number <= high:
        return None, False
    return number, True

@pytest.fixture(scope="module")
def built_files(spark):
    rows = [(i, "misc", name, body, datetime(2026, 10, 1)) for i, (name, body, _, _) in enumerate(CASES)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, body string, modified_ts timestamp_ntz")


def test_built_file_outcomes(spark, built_files):
    got = {r.file_id: (r.status, r.row_count) for r in fx.classify_files(
        fx.distinct_files(built_files), check_adjustment_fields=True,
        required_csv_header=fx.FARE_SHEET_COLUMNS).collect()}
    assert got == {i: (status, count) for i, (_, _, status, count) in enumerate(CASES)}


def test_built_csv_values_kept_exactly_by_header_name(spark, built_files):
    rows = [tuple(r) for r in fx.load_csv_strings(built_files).collect()]
    assert rows == [(8, "007", " 1.50 ", 'a, "b"\nc', "")]


def test_built_json_types_and_case_sensitive_keys(spark, built_files):
    rows = {r.file_id: r for r in fx.load_json_records(built_files).collect()}
    assert rows[0].amount == 2.0 and rows[0].meta.seq == 3 and rows[0].tags == ["x", "x"]
    assert rows[7].trip_id is None and rows[7].reason is None


def test_latest_delivery_per_file_name(spark):
    rows = [
        (1, "f", "a.json", "[]", datetime(2026, 10, 1)),
        (2, "f", "a.json", "[{}]", datetime(2026, 10, 2)),
        (2, "f", "a.json", "[{}]", datetime(2026, 10, 2)),
        (3, "f", "b.csv", "x", datetime(2026, 10, 1)),
    ]
    files = spark.createDataFrame(rows, "file_id bigint, folder string, file_name string, body string, modified_ts timestamp_ntz")
    got = {(r.file_name, r.file_id, r.deliveries) for r in fx.fixture_latest_files(files).collect()}
    assert got == {("a.json", 2, 2), ("b.csv", 3, 1)}
    assert {r.file_id for r in fx.latest_deliveries(files).collect()} == {2, 3}
    resends = fx.fixture_resends(files).collect()
    assert [(r.file_name, r.deliveries, r.distinct_bodies) for r in resends] == [("a.json", 2, 2)]
