"""Writing tables: atomic snapshots, latest-wins merges, daily appends and quarantine routing.

Tables are external Parquet tables in a catalog.  A replacement never rewrites files in
place: the new contents go to a fresh version folder, and only when that write has
committed does the table's location move to it, in one catalog operation.  Readers
therefore see the old copy or the new one, never a mix, and a run that dies midway leaves
the table as it was (plus an unreferenced folder).  Old version folders are left for the
caller's retention policy.  Merged tables are views over batches: a merge adds its batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.operators.quality import with_reject_reason
from meterline.operators.versions import latest_version
from meterline.session import stored
from meterline.sources import catalog as cat


def replace_table(spark: SparkSession, df: DataFrame, catalog: str, schema: str, table: str, base_dir: str) -> str:
    """Write ``df`` as the new contents of ``catalog.schema.table``; return the version folder."""
    version = f"{base_dir.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    point_table(spark, cat.qualified_name(catalog, schema, table), version, df)
    return version


def point_table(spark: SparkSession, name: str, path: str, df: DataFrame) -> None:
    """Let the external table ``name`` read ``path``, in one catalog operation."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {cat.string_literal(path)}")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({cat.column_ddl(df)}) USING parquet LOCATION {cat.string_literal(path)}")


def snapshot_write(
    spark: SparkSession, source: DataFrame, catalog: str, schema: str, table: str, base_dir: str
) -> DataFrame:
    """Copy ``source`` into the target table, replacing earlier contents in one step."""
    replace_table(spark, source, catalog, schema, table, base_dir)
    return spark.read.table(cat.qualified_name(catalog, schema, table))


# Latest-wins merges ------------------------------------------------------------------------

BATCH = "_batch"
COMPACTED = -1
COLUMNS_ONLY = -2
FOLDER_PROPERTY = "meterline.batches"


def merge_latest(
    spark: SparkSession,
    batch: DataFrame,
    catalog: str,
    schema: str,
    table: str,
    base_dir: str,
    key: str = "trip_id",
    order: str = "ingest_ts",
    batch_id: int | None = None,
    earlier_wins: bool = True,
) -> DataFrame:
    """Upsert ``batch`` into ``catalog.schema.table``: per key the row with the greatest ``order``.

    Only the batch's own rows are written, as a partition named by ``batch_id`` (by default
    the next free number), so the cost follows the batch and not the table.  The table is a
    view that picks the newest row of each key over all batches; between rows with equal
    ``order`` the earlier batch wins, or, without ``earlier_wins``, the row that is greatest
    column by column, so that the way rows are cut into batches never shows.  Merging a batch again changes nothing.  Call
    ``compact_batches`` from time to time to keep reads cheap.
    """
    name = cat.qualified_name(catalog, schema, table)
    folder = _batch_folder(spark, name)
    if folder is None:
        folder = _new_batch_folder(spark, batch, table, base_dir)
        batch_id = 0 if batch_id is None else batch_id
        _write_batch(latest_version(batch, key, order), folder, batch_id)
        _show_latest(spark, name, folder, batch.columns, key, order, earlier_wins)
    else:
        if batch_id is None:
            batch_id = (spark.read.parquet(folder).agg(F.max(BATCH)).first()[0] or 0) + 1
        _write_batch(latest_version(batch, key, order), folder, batch_id)
    return spark.read.table(name)


def compact_batches(
    spark: SparkSession,
    catalog: str,
    schema: str,
    table: str,
    base_dir: str,
    key: str = "trip_id",
    order: str = "ingest_ts",
    earlier_wins: bool = True,
) -> str:
    """Write the table's current rows as one batch in a new folder and let the table read that.

    Run it while no merge is under way.  Returns the folder read before, which nothing needs
    any more once its last readers have finished.
    """
    name = cat.qualified_name(catalog, schema, table)
    rows, before = spark.read.table(name), _batch_folder(spark, name)
    folder = _new_batch_folder(spark, rows, table, base_dir)
    _write_batch(rows, folder, COMPACTED)
    _show_latest(spark, name, folder, rows.columns, key, order, earlier_wins)
    return before


def _new_batch_folder(spark: SparkSession, rows: DataFrame, table: str, base_dir: str) -> str:
    """A fresh folder that states the columns of ``rows``, so that it can be read without any row."""
    folder = f"{base_dir.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    spark.createDataFrame([], rows.schema).write.parquet(f"{folder}/{BATCH}={COLUMNS_ONLY}")
    return folder


def _write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``rows`` as the partition of ``batch_id``, replacing an earlier attempt's."""
    writer = rows.withColumn(BATCH, F.lit(batch_id).cast("int")).write.mode("overwrite").partitionBy(BATCH)
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def _batch_folder(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    return {row[0]: row[1] for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}[FOLDER_PROPERTY]


def _show_latest(
    spark: SparkSession, name: str, folder: str, columns: list[str], key: str, order: str, earlier_wins: bool
) -> None:
    """Make ``name`` a view of the newest row per key over the batches in ``folder``."""
    quoted = [cat.quote_identifier(c) for c in columns]
    ranks = [cat.quote_identifier(order), *[f"-{BATCH} AS _age"] * earlier_wins]
    chosen = f"max(struct({', '.join(ranks + [q for c, q in zip(columns, quoted) if c not in (key, order)])}))"
    picked = ", ".join(q if c == key else f"_row.{q}" for c, q in zip(columns, quoted))
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{FOLDER_PROPERTY}' = {cat.string_literal(folder)}) AS "
        f"SELECT {picked} FROM (SELECT {cat.quote_identifier(key)}, {chosen} AS _row "
        f"FROM parquet.{cat.quote_identifier(folder)} GROUP BY {cat.quote_identifier(key)})"
    )


def replace_keys(
    spark: SparkSession, rows: DataFrame, catalog: str, schema: str, table: str, base_dir: str, key: str
) -> DataFrame:
    """Upsert ``rows`` into the table where the incoming row always wins for its ``key``.

    Stored rows whose key is not in ``rows`` are kept; the result is written as a new
    version, so writing the same rows twice gives the same table.
    """
    name = cat.qualified_name(catalog, schema, table)
    columns = rows.columns
    rows = stored(rows, "replaced-keys")  # read twice below
    if spark.catalog.tableExists(name):
        existing = spark.read.table(name).select(*columns)
        kept = existing.join(rows.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
        rows = kept.unionByName(rows)
    replace_table(spark, rows, catalog, schema, table, base_dir)
    return spark.read.table(name)


# Daily append ---------------------------------------------------------------------------

DAY_COLUMN = "ingest_date"


def finished_days(spark: SparkSession, log_dir: str) -> set:
    """Days already recorded as finished (a small table: one row per day)."""
    try:
        rows = spark.read.schema(f"{DAY_COLUMN} date, finished_at timestamp").parquet(log_dir).select(DAY_COLUMN).distinct().collect()
    except AnalysisException as error:
        if cat.error_condition(error) == "PATH_NOT_FOUND":
            return set()
        raise
    return {row[0] for row in rows}


def write_day(source: DataFrame, target_dir: str, day, arrival: str = "ingest_ts") -> None:
    """Write the rows of ``source`` that arrived on ``day`` as that day's partition.

    Only the day's partition is replaced (dynamic partition overwrite), and Spark moves the
    new files in only when the write commits, so rerunning a day after any failure never
    leaves a row twice.  The day is selected as a range of ``arrival`` so the filter reaches
    the Parquet scan and row groups outside the day are skipped by their statistics.
    """
    start = F.lit(day).cast("timestamp_ntz")
    in_day = (F.col(arrival) >= start) & (F.col(arrival) < start + F.expr("INTERVAL 1 DAY"))
    rows = source.where(in_day).withColumn(DAY_COLUMN, F.to_date(arrival))
    (
        rows.hint("rebalance")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY_COLUMN)
        .parquet(target_dir)
    )


def mark_day_done(spark: SparkSession, log_dir: str, day) -> None:
    spark.createDataFrame([(day,)], f"{DAY_COLUMN} date").withColumn(
        "finished_at", F.current_timestamp()
    ).write.mode("append").parquet(log_dir)


def append_day(spark: SparkSession, source: DataFrame, target_dir: str, log_dir: str, day) -> bool:
    """Run the daily append for ``day``; a day already finished is skipped.  Returns whether it ran."""
    if day in finished_days(spark, log_dir):
        return False
    write_day(source, target_dir, day)
    mark_day_done(spark, log_dir, day)
    return True


def read_appended(spark: SparkSession, target_dir: str, columns) -> DataFrame:
    return spark.read.parquet(target_dir).select(*columns)


# Quarantine --------------------------------------------------------------------------------

ROUTE = "route"


def quarantine_split(
    spark: SparkSession, trips: DataFrame, zones: DataFrame, catalog: str, schema: str, base_dir: str
) -> DataFrame:
    """Flag every trip with its first failed rule and write it once, routed by outcome."""
    return write_routed(spark, with_reject_reason(trips, zones), catalog, schema, base_dir)


def write_routed(spark: SparkSession, flagged: DataFrame, catalog: str, schema: str, base_dir: str) -> DataFrame:
    """Replace the tables ``trips_clean`` and ``trips_quarantine`` by the rows of ``flagged``
    without and with a ``reject_reason``; return them all as written.

    One pass writes a folder partitioned by route; the clean table and the quarantine table
    are the two partitions, so every input row lands in exactly one of them.
    """
    routed = flagged.withColumn(ROUTE, F.when(F.col("reject_reason").isNull(), "clean").otherwise("quarantine"))
    folder = f"{base_dir.rstrip('/')}/trips_checked/v-{uuid.uuid4().hex}"
    routed.write.mode("errorifexists").partitionBy(ROUTE).parquet(folder)
    for route, table in (("clean", "trips_clean"), ("quarantine", "trips_quarantine")):
        name = cat.qualified_name(catalog, schema, table)
        path = f"{folder}/{ROUTE}={route}"
        point_table(spark, name, path, flagged)
    return spark.read.schema(routed.schema).parquet(folder).select(*flagged.columns)
