"""Catalog access: reading tables by qualified or bare name, switching namespace, registering files.

Names are passed to Spark SQL as single back-quoted identifiers, so a space or a dot in a
catalog or schema name never splits it; a name holding a backtick is refused before any
command runs.  Namespace switches always restore the caller's catalog and schema, also when
the read fails, so a failed job leaves the session as it found it.
"""

from __future__ import annotations

import hashlib
import re
from contextlib import contextmanager
from collections.abc import Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.sources.tables import PROJECT_TABLES, table_path

SESSION_CATALOG = "spark_catalog"


def quote_identifier(name: str) -> str:
    """Back-quote one identifier; refuse names holding a backtick."""
    if not isinstance(name, str) or name == "":
        raise ValueError("an identifier must be a non-empty string")
    if "`" in name:
        raise ValueError(f"identifier {name!r} contains a backtick")
    return f"`{name}`"



def string_literal(text: str) -> str:
    """``text`` as a SQL string literal, with backslashes and single quotes escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_ddl(df: DataFrame) -> str:
    """The columns of ``df`` as the column list of a CREATE TABLE statement."""
    return ", ".join(f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)

def qualified_name(catalog: str, schema: str, table: str) -> str:
    return ".".join(quote_identifier(part) for part in (catalog, schema, table))


def error_condition(error: Exception) -> str | None:
    """The error class of a Spark error, such as SCHEMA_NOT_FOUND."""
    for getter in ("getCondition", "getErrorClass"):
        method = getattr(error, getter, None)
        if method is not None:
            value = method()
            if value:
                return value
    return None


def current_namespace(spark: SparkSession) -> tuple[str, str]:
    return spark.catalog.currentCatalog(), spark.catalog.currentDatabase()


def _set_namespace(spark: SparkSession, catalog: str, schema: str | None) -> None:
    # The catalog goes first: switching it resets the current schema.
    spark.sql(f"SET CATALOG {quote_identifier(catalog)}")
    if schema:
        spark.sql(f"USE SCHEMA {quote_identifier(schema)}")


@contextmanager
def use_namespace(spark: SparkSession, catalog: str, schema: str) -> Iterator[None]:
    """Make ``catalog.schema`` current for the block, restoring the caller's namespace after it."""
    quote_identifier(catalog)
    quote_identifier(schema)
    before_catalog, before_schema = current_namespace(spark)
    try:
        _set_namespace(spark, catalog, schema)
        yield
    finally:
        _set_namespace(spark, before_catalog, before_schema)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a table.  A qualified name ignores the current namespace."""
    return spark.read.table(name)


def scoped_table_read(spark: SparkSession, catalog: str, schema: str, name: str) -> DataFrame:
    """Read ``name`` with ``catalog.schema`` current, so a bare name resolves inside it.

    The returned DataFrame stays bound to the table it resolved to after the caller's
    namespace is restored.
    """
    with use_namespace(spark, catalog, schema):
        return spark.read.table(name)


def safe_schema_name(data_dir: str, prefix: str = "data") -> str:
    """A schema name derived from a data folder path: lower-case letters, digits and underscores.

    The readable part comes from the path's last components; a digest of the whole path keeps
    two folders with the same tail apart.
    """
    tail = "_".join(part for part in data_dir.rstrip("/").split("/")[-2:] if part)
    readable = re.sub(r"[^a-z0-9]+", "_", tail.lower()).strip("_")[:40]
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{prefix}_{readable}_{digest}" if readable else f"{prefix}_{digest}"


def ensure_schema(spark: SparkSession, catalog: str, schema: str, location: str | None = None) -> None:
    sql = f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(catalog)}.{quote_identifier(schema)}"
    if location:
        sql += " LOCATION " + string_literal(location)
    spark.sql(sql)


def register_parquet_table(spark: SparkSession, qualified: str, path: str) -> bool:
    """Register an external Parquet table over ``path``; return False if it already existed."""
    if spark.catalog.tableExists(qualified):
        return False
    try:
        spark.catalog.createTable(qualified, path=path, source="parquet")
    except AnalysisException as error:
        if error_condition(error) not in ("TABLE_OR_VIEW_ALREADY_EXISTS", "TABLE_ALREADY_EXISTS"):
            raise
        return False
    return True


def register_tables(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    catalog: str = SESSION_CATALOG,
    tables: Iterable[str] = PROJECT_TABLES,
    schema_location: str | None = None,
) -> DataFrame:
    """Register the Parquet files of ``tables`` under ``catalog.schema``; safe to run again.

    Creates the schema if missing and each table once, as an external table over its files;
    nothing is copied.  Returns one row per table with its qualified name and its row count
    read back through that name.
    """
    schema = schema or safe_schema_name(data_dir)
    ensure_schema(spark, catalog, schema, schema_location)
    counts = []
    for name in tables:
        qualified = qualified_name(catalog, schema, name)
        register_parquet_table(spark, qualified, table_path(data_dir, name))
        counts.append(
            spark.read.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(f"{catalog}.{schema}.{name}").alias("qualified_name"),
                F.col("row_count"),
            )
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def list_schema_tables(spark: SparkSession, catalog: str, schema: str) -> list[tuple[str, bool]]:
    """Names of the tables registered in ``catalog.schema`` (temporary views left out), with
    whether each is external.  This is catalog metadata, read on the driver."""
    namespace = f"{quote_identifier(catalog)}.{quote_identifier(schema)}"
    listed = spark.catalog.listTables(namespace)
    return sorted(
        (table.name, (table.tableType or "").upper() == "EXTERNAL")
        for table in listed
        if not table.isTemporary
    )


def schema_table_listing(spark: SparkSession, catalog: str, schema: str) -> DataFrame:
    rows = list_schema_tables(spark, catalog, schema)
    return spark.createDataFrame(rows, "table_name string, is_external boolean")


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """One row per column of a table: 1-based ordinal, stored name, SQL type name, nullability."""
    fields = spark.read.table(name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")
