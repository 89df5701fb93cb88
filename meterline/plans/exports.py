"""Exporting trips to files other tools read: JSON arrays, CSV and a date-partitioned folder.

Spark's JSON writer emits one object per line; consumers that expect each file to be one
JSON array get it here.  Each row is serialised by ``to_json`` on the JVM, and each run of at
most ``max_records`` consecutive objects within a partition is joined into one array by
Arrow's vectorised string join (``mapInArrow``), so nothing is shuffled and no Python code
runs per row; one array is written per file.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import new_run_dir
from meterline.sources import files
from meterline.sources.tables import TRIPS_SCHEMA, read_trips

MAX_RECORDS_PER_JSON_FILE = 10_000
# Files with line breaks inside fields are read whole by one task each.
MAX_RECORDS_PER_CSV_FILE = 500_000
# Stands for a quoted empty field while CSV is read, which Spark would else take for null.
EMPTY_MARK = "\u0001empty\u0001"

# Timestamps are written to the microsecond; the writers' defaults stop at milliseconds.
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def _json_arrays(max_records: int):
    """Arrow batches of JSON objects in, batches of JSON-array texts out (``max_records`` each at most)."""

    def join(batches):
        for batch in batches:
            objects = batch.column(0)
            for start in range(0, len(objects), max_records):
                run = objects.slice(start, max_records)
                listed = pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), run)
                body = pc.binary_join(listed, ",")
                yield pa.RecordBatch.from_arrays([pc.binary_join_element_wise("[", body, "]", "")], ["value"])

    return join


def write_json_arrays(df: DataFrame, path: str, max_records: int = MAX_RECORDS_PER_JSON_FILE) -> None:
    """Write ``df`` as files each holding one JSON array of at most ``max_records`` objects."""
    objects = df.select(F.to_json(F.struct(*df.columns), JSON_WRITE_OPTIONS).alias("value"))
    arrays = objects.mapInArrow(_json_arrays(max_records), "value string")
    arrays.write.mode("errorifexists").option("maxRecordsPerFile", 1).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; null is an empty field, an empty string a quoted empty field."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", MAX_RECORDS_PER_CSV_FILE).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files of ``write_csv``; null and the empty string come back as they were."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_WRITE_OPTIONS)
        .option("emptyValue", EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({name: F.when(F.col(name) == EMPTY_MARK, "").otherwise(F.col(name)) for name in texts})


def write_partitioned_by_date(df: DataFrame, path: str, ts_column: str = "pickup_ts", date_column: str = "pickup_date") -> None:
    """Write Parquet partitioned by the calendar date of ``ts_column``, replacing the folder.

    Rows are gathered by date first, so the number of files follows the size of the data;
    adaptive execution splits a busy day over several tasks.
    """
    dated = df.withColumn(date_column, F.to_date(ts_column)).hint("rebalance", date_column)
    dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(date_column).parquet(path)


def trips_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "trips_json_export") + "/trips.json"
    write_json_arrays(read_trips(spark, data_dir), out)
    return files.load_json_records(spark, out, schema=TRIPS_SCHEMA)


def trips_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "trips_csv_export") + "/trips.csv"
    write_csv(read_trips(spark, data_dir), out)
    return read_csv_typed(spark, out, TRIPS_SCHEMA)


def trips_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_run_dir(spark, "trips_partitioned_export") + "/trips_by_pickup_date"
    write_partitioned_by_date(read_trips(spark, data_dir), out)
    return spark.read.schema(f"{TRIPS_SCHEMA}, pickup_date date").parquet(out)


def load_json_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips as JSON arrays, then load the folder inferring its columns and types."""
    out = new_run_dir(spark, "load_json_inferred") + "/trips.json"
    write_json_arrays(read_trips(spark, data_dir), out)
    return files.load_json_records(spark, out)


TRIPS_PARTITIONED_EXPORT_SQL = "SELECT *, CAST(pickup_ts AS DATE) AS pickup_date FROM trips"
