"""Loading the fixture files that arrive as rows of (file_id, folder, file_name, body, modified_ts).

Each file is one row, so every check and parse here is a per-row expression: files are
classified, validated and typed where they lie, with no shuffle and nothing gathered on
the driver.  The only shuffles are the ones the semantics need: collapsing exact copies of
a delivery (same ``file_id``) and picking the newest delivery of a file name.

* ``.json`` files must be exactly one JSON array of objects; for adjustment files the
  declared fields must also hold the declared JSON kinds.
* ``.csv`` files are split into header-named text records; every value stays text and an
  empty field is ''.
* Files that fail are *malformed* and add no rows; files with any other suffix are
  *unsupported*.  A file is never loaded in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import csv_text, json_arrays
from meterline.functions.text import suffix_format

ADJUSTMENT_STRUCT = (
    "struct<trip_id:bigint,amount:double,reason:string,meta:struct<src:string,seq:bigint>,tags:array<string>>"
)
ADJUSTMENT_COLUMNS = ["trip_id", "amount", "reason", "meta", "tags"]
FARE_SHEET_COLUMNS = ["trip_id", "fare", "note", "zip"]

LOADED, MALFORMED, UNSUPPORTED = "loaded", "malformed", "unsupported"


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per ``file_id``: rows sharing a file_id are exact copies of one delivery."""
    return files.dropDuplicates(["file_id"])


def latest_deliveries(files: DataFrame, keep_body: bool = True) -> DataFrame:
    """The newest delivery of each (folder, file_name), by greatest modified_ts.

    One aggregation keyed by the file name, with the chosen row carried in the aggregate
    buffer, so copies and older deliveries collapse map-side before the shuffle and a file
    name with very many deliveries never gathers its rows in one task.  Ties on modified_ts
    go to the larger file_id.
    """
    carried = ["modified_ts", "file_id"] + (["body"] if keep_body else [])
    newest = files.groupBy("folder", "file_name").agg(F.max(F.struct(*carried)).alias("_newest"))
    return newest.select("_newest.file_id", "folder", "file_name", *[f"_newest.{c}" for c in carried if c != "file_id"])


def fixture_latest_files(files: DataFrame) -> DataFrame:
    """Per (folder, file_name): the file_id and modified_ts of its newest delivery, and the
    number of distinct deliveries."""
    keys = files.select("folder", "file_name", "file_id", "modified_ts")
    return keys.groupBy("folder", "file_name").agg(
        F.max(F.struct("modified_ts", "file_id")).alias("_newest"),
        F.count_distinct("file_id").alias("deliveries"),
    ).select("folder", "file_name", "_newest.file_id", "_newest.modified_ts", "deliveries")


def fixture_resends(files: DataFrame) -> DataFrame:
    """Files delivered under two or more file_ids, with how many distinct bodies they carried.

    Bodies are compared by their SHA-256 digest, so the shuffle carries 64 characters per
    delivery instead of whole file texts.
    """
    deliveries = files.select("folder", "file_name", "file_id", "modified_ts", F.sha2("body", 256).alias("_digest"))
    return (
        deliveries.groupBy("folder", "file_name")
        .agg(
            F.count_distinct("file_id").alias("deliveries"),
            F.count_distinct("_digest").alias("distinct_bodies"),
            F.min("modified_ts").alias("first_modified_ts"),
            F.max("modified_ts").alias("last_modified_ts"),
        )
        .where(F.col("deliveries") >= 2)
    )


def _evaluate_once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """``df``'s ``keep`` columns plus ``exprs``, each evaluated once per row.

    The values come out of a generator (``inline`` over a one-element array).  The
    optimizer never pushes a filter on a generator's output below the generator, so
    filters and projections further up read the computed values instead of inlining the
    parse that made them, which would repeat it for every reference.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
    return df.select(*keep, F.inline(packed))


def classify_files(
    files: DataFrame,
    check_adjustment_fields: bool = False,
    required_csv_header: list[str] | None = None,
) -> DataFrame:
    """Per file: format by suffix, status, record count and the typed records.

    Returns the input's columns other than ``body``, plus ``format``, ``status``, ``reason``
    (why a file is malformed: ``not_object_array`` or ``field_kind`` for JSON, ``open_quote``,
    ``header`` or ``field_count`` for CSV),
    ``row_count`` (null unless loaded), ``adjustments`` (typed JSON objects of loaded JSON
    files), and ``csv_header`` and ``csv_records`` (the header and the data records, as
    text fields, of loaded CSV files).

    ``check_adjustment_fields`` also requires the declared adjustment fields to hold their
    declared JSON kinds; ``required_csv_header`` requires the CSV header to name exactly
    those columns, in any order.
    """
    json_arrays.allow_repeated_keys(files.sparkSession)
    keep = [c for c in files.columns if c != "body"]
    fmt = suffix_format("file_name")
    staged = files.select(*keep, fmt.alias("format"), "body")
    text = F.when(F.col("format") == "csv", F.col("body"))
    staged = _evaluate_once(
        staged.select(*keep, "format", "body", text.alias("_text")),
        [*keep, "format", "_text"],
        _doc=F.when(F.col("format") == "json", json_arrays.wrapped_document("body")),
        _mark=F.when(F.col("format") == "json", json_arrays.end_mark("body")),
        _raw=csv_text.raw_records(F.col("_text")),
    )
    staged = _evaluate_once(
        staged,
        [*keep, "format"],
        _elements=json_arrays.array_elements(F.col("_doc"), F.col("_mark")),
        _covered=csv_text.covers_text(F.col("_text"), F.col("_raw")),
        _parsed=csv_text.parsed_records(F.col("_raw")),
    ).withColumn("_header", csv_text.header(F.col("_parsed")))

    elements = F.col("_elements")
    json_reason = F.when(
        ~F.coalesce(json_arrays.all_objects(elements), F.lit(False)), F.lit("not_object_array")
    )
    if check_adjustment_fields:
        json_reason = json_reason.when(~json_arrays.all_adjustments(elements), F.lit("field_kind"))

    parsed = F.col("_parsed")
    csv_reason = F.when(~F.col("_covered"), F.lit("open_quote"))
    if required_csv_header:
        expected = F.array(*[F.lit(c) for c in sorted(required_csv_header)])
        csv_reason = csv_reason.when(F.array_sort(F.col("_header")) != expected, F.lit("header"))
    csv_reason = csv_reason.when(~csv_text.rows_match_header(parsed), F.lit("field_count"))
    reason = F.when(F.col("format") == "json", json_reason).when(F.col("format") == "csv", csv_reason)
    count = F.when(F.col("format") == "json", F.size(elements)).when(
        F.col("format") == "csv", F.size(csv_text.data_records(parsed))
    )

    classified = _evaluate_once(
        staged, [*keep, "format", "_elements", "_parsed", "_header"], reason=reason, _count=count.cast("long")
    )
    status = (
        F.when(F.col("format").isNull(), F.lit(UNSUPPORTED))
        .when(F.col("reason").isNull(), F.lit(LOADED))
        .otherwise(F.lit(MALFORMED))
    )
    classified = classified.withColumn("status", status)
    loaded = F.col("status") == LOADED
    is_csv = loaded & (F.col("format") == "csv")
    adjustments = F.transform("_elements", lambda e: F.try_variant_get(e, "$", ADJUSTMENT_STRUCT))
    return classified.select(
        *keep,
        "format",
        "status",
        "reason",
        F.when(loaded, F.col("_count")).alias("row_count"),
        F.when(loaded & (F.col("format") == "json"), adjustments).alias("adjustments"),
        F.when(is_csv, F.col("_header")).alias("csv_header"),
        F.when(is_csv, csv_text.data_records(F.col("_parsed"))).alias("csv_records"),
    )


def adjustment_records(classified: DataFrame, of_file: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per object of each loaded JSON file: the columns ``of_file`` and the declared fields."""
    return classified.where(F.col("adjustments").isNotNull()).select(
        *of_file, F.inline("adjustments")
    ).select(*of_file, *ADJUSTMENT_COLUMNS)


def fare_sheet_records(classified: DataFrame, columns: list[str] = FARE_SHEET_COLUMNS) -> DataFrame:
    """One row per data record of each loaded CSV file: file_id and the named text columns
    (null where the header lacks one).

    Each column's position in the header is found once per file, and the records are
    exploded before fields are picked by those positions, so per-file work is never
    repeated per record.
    """
    positions = [
        F.coalesce(F.array_position("csv_header", F.lit(name)).cast("int"), F.lit(0)).alias(f"_pos{i}")
        for i, name in enumerate(columns)
    ]
    records = classified.where(F.col("csv_records").isNotNull()).select(
        "file_id", *positions, F.explode("csv_records").alias("_record")
    )
    return records.select(
        "file_id",
        *[
            F.when(F.col(f"_pos{i}") > 0, F.try_element_at("_record", F.col(f"_pos{i}"))).alias(name)
            for i, name in enumerate(columns)
        ],
    )


def quarantined(classified: DataFrame, include_unsupported: bool = False) -> DataFrame:
    """The files that were not loaded, with their status."""
    bad = [MALFORMED, UNSUPPORTED] if include_unsupported else [MALFORMED]
    return classified.where(F.col("status").isin(*bad)).select("file_id", "file_name", "format", "status")


def json_adjustment_files(files: DataFrame) -> DataFrame:
    """Distinct ``.json`` files classified with the adjustment field checks."""
    fmt = suffix_format("file_name")
    return classify_files(distinct_files(files.where(fmt == "json")), check_adjustment_fields=True)


def csv_fare_sheet_files(files: DataFrame) -> DataFrame:
    """Distinct ``.csv`` files classified with the fare-sheet header check."""
    fmt = suffix_format("file_name")
    return classify_files(distinct_files(files.where(fmt == "csv")), required_csv_header=FARE_SHEET_COLUMNS)


def strict_quarantine(files: DataFrame) -> DataFrame:
    """Every file that the strict JSON and CSV loaders refuse, with the first reason that holds."""
    refused = json_adjustment_files(files).unionByName(csv_fare_sheet_files(files)).where(F.col("status") == MALFORMED)
    return refused.select("file_id", "folder", "file_name", "format", "reason")


def load_json_records(files: DataFrame) -> DataFrame:
    """Adjustment objects of every well-formed ``.json`` file; malformed files add nothing."""
    return adjustment_records(json_adjustment_files(files))


def load_csv_strings(files: DataFrame) -> DataFrame:
    """Text records of every well-formed ``.csv`` fare sheet; malformed files add nothing."""
    return fare_sheet_records(csv_fare_sheet_files(files))


def load_by_suffix(files: DataFrame) -> DataFrame:
    """Per distinct file: format by lower-cased last suffix, status and loaded record count."""
    classified = classify_files(distinct_files(files))
    return classified.select("file_id", "file_name", "format", "status", "row_count")
