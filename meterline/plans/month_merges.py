"""Merging trips into a stored table month by month, with its files compacted after each merge.

Both the merge and the compaction write a new version folder and then move the table there in
one step, so readers see the old files or the new ones.  A compaction whose rows differ from
those it read is left unused.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterline.operators.versions import latest_version
from meterline.plans.month_close import arrival_months, arrivals_in
from meterline.plans.table_writes import point_table, replace_table
from meterline.session import new_run_dir
from meterline.sources import catalog as cat
from meterline.sources.tables import read_trips

FILE_BYTES = 512 * 1024 * 1024
REPORT_SCHEMA = (
    "batch_month date, rows_before bigint, rows_after bigint, rows_equal boolean, total_amount_sum double, "
    "files_before bigint, files_after bigint"
)


def contents(rows: DataFrame, *sums: str) -> Row:
    """What ``rows``, read whole from Parquet files, hold: ``rows``, a ``digest`` of them in any order, ``files`` and
    ``bytes``, and the sum of each column in ``sums`` under its name.

    The digest adds up a hash of every row, and a file counts where its first row is read, so one
    pass gives it all and nothing but one row of sums a task is shuffled.
    """
    row_hash = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")
    first_in_file = F.col("_metadata.row_index") == 0
    file_size = F.when(first_in_file, F.col("_metadata.file_size"))
    return rows.agg(
        F.count("*").alias("rows"), F.sum(row_hash).alias("digest"),
        F.count_if(first_in_file).alias("files"), F.coalesce(F.sum(file_size), F.lit(0)).alias("bytes"),
        *[F.sum(name).alias(name) for name in sums],
    ).first()


def merge_arrivals(spark: SparkSession, batch: DataFrame, catalog: str, schema: str, table: str, base_dir: str) -> None:
    """Add ``batch`` to the table, which keeps the current row of every trip."""
    name = cat.qualified_name(catalog, schema, table)
    rows = spark.read.table(name).unionByName(batch) if spark.catalog.tableExists(name) else batch
    replace_table(spark, latest_version(rows), catalog, schema, table, base_dir)


def compact_files(
    spark: SparkSession, catalog: str, schema: str, table: str, base_dir: str, file_bytes: int = FILE_BYTES,
    sums: tuple[str, ...] = (),
) -> tuple[Row, Row]:
    """Rewrite the table into files of about ``file_bytes``; returns the contents read and those written.

    The table moves to the new files only if these ``may_replace`` the old ones.  The contents include
    the sums of the columns in ``sums``, so that a report on the table needs no scan of its own.
    """
    name = cat.qualified_name(catalog, schema, table)
    rows = spark.read.table(name)
    before = contents(rows, *sums)
    version = f"{base_dir.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    rows.coalesce(max(1, min(before.files, ceil(before.bytes / file_bytes)))).write.mode("errorifexists").parquet(version)
    after = contents(spark.read.schema(rows.schema).parquet(version), *sums)
    if may_replace(before, after):
        point_table(spark, name, version, rows)
    return before, after


def same_rows(one: Row, other: Row) -> bool:
    return (one.rows, one.digest) == (other.rows, other.digest)


def may_replace(before: Row, after: Row) -> bool:
    """Whether the files written hold the same rows as those read, in no more files."""
    return same_rows(before, after) and after.files <= before.files


def trips_batches_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trips of each month of arrival in order, compact after each, and report on every step."""
    trips = read_trips(spark, data_dir)
    base = new_run_dir(spark, "trips_batches_compaction")
    schema = cat.safe_schema_name(base, prefix="merged")
    cat.ensure_schema(spark, cat.SESSION_CATALOG, schema, f"{base}/{schema}.db")
    target = (cat.SESSION_CATALOG, schema, "trips_current")
    report = []
    for month in arrival_months(trips):
        merge_arrivals(spark, arrivals_in(trips, month), *target, base)
        before, after = compact_files(spark, *target, base, sums=("total_amount",))
        table = after if may_replace(before, after) else before
        report.append(
            (month, before.rows, after.rows, same_rows(before, after), table.total_amount, before.files, table.files)
        )
    return spark.createDataFrame(report, REPORT_SCHEMA)
