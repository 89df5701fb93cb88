"""Streaming fixture ingest: load each arriving fixture file once, by its suffix.

Every delivery (file_id) is a file of its own, resends included; exact copies of a
delivery's row are collapsed with streaming de-duplication on file_id, whose state holds
one key per delivery.  Each micro-batch is classified once and written, under its batch
id, to five tables partitioned by ``batch_id``:

* ``fixture_classified``: the per-file classification, written first; the other four are
  derived from this stored copy, so a file is parsed once per batch;
* ``adjustments`` and ``fare_sheets``: the records of the loaded JSON and CSV files;
* ``fixture_quarantine``: files that were malformed or carry an unsupported suffix;
* ``fixture_log``: one row per file with its format, status and record count.

A batch's writes replace that batch's partition only (a static partition overwrite), so a
batch replayed after a failure rewrites the same rows instead of adding them again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.sources import catalog as cat
from meterline.sources import fixtures as fx
from meterline.streaming.arrivals import with_trigger

BATCH = "batch_id"
LOG_COLUMNS = ["file_id", "folder", "file_name", "format", "status", "row_count"]
TABLES = ("fixture_classified", "adjustments", "fare_sheets", "fixture_quarantine", "fixture_log")


def _ensure_table(spark: SparkSession, name: str, df: DataFrame, location: str) -> None:
    if spark.catalog.tableExists(name):
        return
    spark.sql(
        f"CREATE TABLE {name} ({cat.column_ddl(df)}) USING parquet PARTITIONED BY ({BATCH}) "
        f"LOCATION {cat.string_literal(location)}"
    )


def _write_partition(spark: SparkSession, df: DataFrame, name: str, location: str, batch_id: int) -> None:
    """Replace partition ``batch_id`` of ``name`` with the rows of ``df`` (one static
    partition spec, so no other batch's partition is touched)."""
    _ensure_table(spark, name, df.select("*", F.lit(batch_id).cast("long").alias(BATCH)), location)
    session = df.sparkSession
    view = f"_fixture_batch_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        columns = ", ".join(f"`{c}`" for c in df.columns)
        session.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({BATCH} = {int(batch_id)}) SELECT {columns} FROM {view}")
    finally:
        session.catalog.dropTempView(view)
    spark.catalog.refreshTable(name)


def ingest_batch(
    spark: SparkSession, files: DataFrame, batch_id: int, catalog: str, schema: str, base_dir: str
) -> None:
    """Classify one batch of distinct deliveries and write its records, quarantine and log."""
    base = base_dir.rstrip("/")
    names = {t: cat.qualified_name(catalog, schema, t) for t in TABLES}
    classified = fx.classify_files(files)
    _write_partition(spark, classified, names["fixture_classified"], f"{base}/fixture_classified", batch_id)
    stored = spark.read.table(names["fixture_classified"]).where(F.col(BATCH) == batch_id).drop(BATCH)
    outputs = {
        "adjustments": fx.adjustment_records(stored),
        "fare_sheets": fx.fare_sheet_records(stored),
        "fixture_quarantine": fx.quarantined(stored, include_unsupported=True),
        "fixture_log": stored.select(*LOG_COLUMNS),
    }
    for table, rows in outputs.items():
        _write_partition(spark, rows, names[table], f"{base}/{table}", batch_id)


def start_fixture_ingest(
    spark: SparkSession,
    stream: DataFrame,
    catalog: str,
    schema: str,
    base_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Ingest arriving fixture files into the tables of ``catalog.schema`` (see the module)."""
    deliveries = stream.dropDuplicates(["file_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, batch_id, catalog, schema, base_dir)

    writer = (
        deliveries.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("fixture_ingest")
    )
    return with_trigger(writer, trigger).start()


def ingest_log(spark: SparkSession, catalog: str, schema: str) -> DataFrame:
    """One row per ingested delivery: file_id, file_name, format, status, row_count."""
    log = spark.read.table(cat.qualified_name(catalog, schema, "fixture_log"))
    return log.select("file_id", "file_name", "format", "status", "row_count")
