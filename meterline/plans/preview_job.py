"""The preview job and the daily refresh job: set a namespace, read the trips table by its
fully qualified name, and print (or return) its rows.

Run from the command line::

    meterline-preview --catalog spark_catalog --schema nyctaxi [--rows 5] [--order-by trip_id,ingest_ts]

Because the table name is fully qualified, the catalog and schema arguments never choose
the data, but an unknown one stops the job with an error before anything is read.  The
daily refresh is the same read without the preview; schedule it once a day with the
scheduler of your platform.  It writes nothing, so a rerun after a stopped run is safe.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.operators.inspection import table_preview
from meterline.sources.catalog import quote_identifier, table_scan, use_namespace

DEFAULT_CATALOG = "banking"
DEFAULT_SCHEMA = "metadata"
TRIPS_TABLE = "spark_catalog.nyctaxi.trips"


def preview_job(
    spark: SparkSession,
    catalog: str,
    schema: str,
    table: str,
    n: int = 5,
    order_by: Sequence[str] | None = None,
    show: bool = True,
) -> DataFrame:
    """Set ``catalog`` then ``schema``, read ``table``, print ``n`` rows; restore the namespace."""
    quote_identifier(catalog)
    quote_identifier(schema)
    with use_namespace(spark, catalog, schema):
        rows = table_preview(table_scan(spark, table), n, order_by)
        if show:
            rows.show(n, truncate=False)
    return rows


def daily_refresh(
    spark: SparkSession, table: str, catalog: str = DEFAULT_CATALOG, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Bind the namespace parameters, set catalog then schema, and read the whole table."""
    with use_namespace(spark, catalog, schema):
        return table_scan(spark, table)


def parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Preview a table after setting the session's catalog and schema.")
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", required=True)
    parser.add_argument("--table", default=TRIPS_TABLE, help="fully qualified table name (default: %(default)s)")
    parser.add_argument("--rows", type=int, default=5)
    parser.add_argument("--order-by", default=None, help="comma-separated columns")
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_args(argv)
    if spark is None:
        from meterline.session import build_session

        spark = build_session("meterline-preview")
    order = [c.strip() for c in args.order_by.split(",")] if args.order_by else None
    preview_job(spark, args.catalog, args.schema, args.table, args.rows, order)


if __name__ == "__main__":
    main()
