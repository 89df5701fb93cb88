"""Catalog jobs over a data folder: register its tables, then scan, describe, list and check them.

The data folder's tables are registered as external Parquet tables in the session catalog,
in a schema named after the folder path (see ``safe_schema_name``), so running the jobs for
two folders in one session never mixes them.  Nothing is written but catalog entries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from meterline.operators.inspection import row_count_check as count_check
from meterline.plans import preview_job as jobs
from meterline.sources import catalog as cat
from meterline.sources.tables import PROJECT_TABLES, read_table, table_path

CATALOG = cat.SESSION_CATALOG


def registered_schema(spark: SparkSession, data_dir: str, suffix: str = "") -> str:
    """Register the project tables of ``data_dir`` (once) and return their schema name."""
    schema = cat.safe_schema_name(data_dir) + suffix
    cat.register_tables(spark, data_dir, schema, CATALOG, PROJECT_TABLES)
    return schema


def trips_table_name(spark: SparkSession, data_dir: str) -> str:
    return f"{CATALOG}.{registered_schema(spark, data_dir)}.trips"


def register_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = cat.safe_schema_name(data_dir)
    return cat.register_tables(spark, data_dir, schema, CATALOG, PROJECT_TABLES)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trips rows, read by the three-part name whatever the current namespace."""
    return cat.table_scan(spark, trips_table_name(spark, data_dir))


def table_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.describe_table(spark, trips_table_name(spark, data_dir))


def schema_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.schema_table_listing(spark, CATALOG, registered_schema(spark, data_dir))


def scoped_table_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two schemas each holding a table named ``zones``: the zone lookup in the first, the
    trips in the second.  Reading the bare name with the first schema current returns the
    zone lookup."""
    base = cat.safe_schema_name(data_dir)
    first, second = f"{base}_s1", f"{base}_s2"
    for schema, source in ((first, "taxi_zones"), (second, "trips")):
        cat.ensure_schema(spark, CATALOG, schema)
        cat.register_parquet_table(spark, cat.qualified_name(CATALOG, schema, "zones"), table_path(data_dir, source))
    return cat.scoped_table_read(spark, CATALOG, first, "zones")


def _status(error: Exception) -> str:
    condition = cat.error_condition(error) or ""
    if condition.startswith("SCHEMA_NOT_FOUND"):
        return "schema_not_found"
    if condition.startswith("TABLE_OR_VIEW_NOT_FOUND"):
        return "table_not_found"
    if condition.startswith("CATALOG_NOT_FOUND"):
        return "catalog_not_found"
    return "error"


def scoped_read_attempt(spark: SparkSession, catalog: str, schema: str, table: str) -> tuple[str, bool]:
    """Try a scoped read; return its status and whether the caller's namespace survived."""
    before = cat.current_namespace(spark)
    try:
        cat.scoped_table_read(spark, catalog, schema, table)
        status = "ok"
    except AnalysisException as error:
        status = _status(error)
    return status, cat.current_namespace(spark) == before


def namespace_restore_on_error(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = registered_schema(spark, data_dir)
    attempts = [
        (CATALOG, schema + "_missing", "trips"),
        (CATALOG, schema, "trips_missing"),
        (CATALOG, schema, "trips"),
    ]
    rows = [(i + 1, *scoped_read_attempt(spark, *a)) for i, a in enumerate(attempts)]
    return spark.createDataFrame(rows, "attempt int, status string, restored boolean")


def set_schema_outcome(spark: SparkSession, catalog: str, schema: str) -> str:
    """'set' if ``schema`` exists and can be made current, 'not_found' if not, 'rejected' for
    a name with a backtick (refused before any command runs).  The namespace is restored."""
    try:
        cat.quote_identifier(schema)
    except ValueError:
        return "rejected"
    try:
        with cat.use_namespace(spark, catalog, schema):
            pass
    except AnalysisException as error:
        if _status(error) in ("schema_not_found", "catalog_not_found"):
            return "not_found"
        raise
    return "set"


def identifier_quoting_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema names with a space, a dot and a backtick are each taken as one name."""
    existing = "trips_db"
    cat.ensure_schema(spark, CATALOG, existing)
    cat.register_parquet_table(spark, cat.qualified_name(CATALOG, existing, "trips"), table_path(data_dir, "trips"))
    names = [existing, "Trips DB", "a.b", "x`y"]
    rows = [(name, set_schema_outcome(spark, CATALOG, name)) for name in names]
    return spark.createDataFrame(rows, "name string, outcome string")


def schema_count_sweep(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Row count and threshold check for every table of the data folder's schema."""
    schema = registered_schema(spark, data_dir)
    return count_schema_tables(spark, CATALOG, schema, threshold)


def count_schema_tables(spark: SparkSession, catalog: str, schema: str, threshold: int = 5) -> DataFrame:
    with cat.use_namespace(spark, catalog, schema):
        names = [name for name, _ in cat.list_schema_tables(spark, catalog, schema)]
        tables = [(name, spark.read.table(cat.qualified_name(catalog, schema, name))) for name in names]
    return count_check(tables, threshold)


def row_count_check(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    return count_check([(name, read_table(spark, data_dir, name)) for name in PROJECT_TABLES], threshold)


def trip_preview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = registered_schema(spark, data_dir)
    return jobs.preview_job(spark, CATALOG, schema, trips_table_name(spark, data_dir), n=5)


def preview_job_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = registered_schema(spark, data_dir)
    return jobs.preview_job(
        spark, CATALOG, schema, trips_table_name(spark, data_dir), n=5, order_by=["trip_id", "ingest_ts"], show=False
    )


def daily_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = registered_schema(spark, data_dir)
    return jobs.daily_refresh(spark, trips_table_name(spark, data_dir), CATALOG, schema)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    from meterline.operators.inspection import table_preview as preview

    return preview(read_table(spark, data_dir, "trips"), 5, ["trip_id", "ingest_ts"])


TABLE_PREVIEW_SQL = "SELECT * FROM trips ORDER BY trip_id, ingest_ts LIMIT 5"
TABLE_SCAN_SQL = "SELECT * FROM trips"
SCOPED_TABLE_READ_SQL = "SELECT * FROM taxi_zones"
ROW_COUNT_CHECK_SQL = """
SELECT 'trips' AS table_name, count(*) AS row_count, count(*) > 5 AS passed FROM trips
UNION ALL SELECT 'taxi_zones', count(*), count(*) > 5 FROM taxi_zones
UNION ALL SELECT 'fixture_files', count(*), count(*) > 5 FROM fixture_files
"""
