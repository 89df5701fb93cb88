"""Alerts for trips that are corrected again and again in quick succession.

A burst is a series of versions of one trip, each arriving soon after the one before.  A
micro-batch continues the bursts left open by its predecessor and stores those still open
after it, so the state holds the trips of the last few days alone.  State and alerts are
written under the batch's number: a batch that is run again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline.streaming.arrivals import with_trigger

OPEN_BURSTS = "trip_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, versions bigint, last_marks array<bigint>"
ALERTS = "trip_id bigint, first_ts timestamp_ntz, alert_ts timestamp_ntz"


def place_versions(arrived: DataFrame, open_: DataFrame, pause: str) -> DataFrame:
    """Each new version of a trip with its ``burst`` (0: one that was open), that burst's ``first_ts`` and its ``number`` in it.

    Versions are the distinct rows of ``arrived``; copies of those that ended an open burst are
    left out.
    """
    mark = F.xxhash64(*arrived.columns, *[F.col(c).isNull() for c in arrived.columns])
    versions = arrived.select("trip_id", "ingest_ts", mark.alias("mark")).distinct().join(open_, "trip_id", "left")
    known = (F.col("ingest_ts") == F.col("last_ts")) & F.array_contains("last_marks", F.col("mark"))
    in_order = Window.partitionBy("trip_id").orderBy("ingest_ts", "mark")
    before = F.coalesce(F.lag("ingest_ts").over(in_order), F.col("last_ts"))
    starts = before.isNull() | (F.col("ingest_ts") > before + F.expr(f"INTERVAL {pause}"))
    placed = versions.where(~F.coalesce(known, F.lit(False))).withColumn("starts", starts.cast("int"))
    placed = placed.withColumn("burst", F.sum("starts").over(in_order))
    in_burst = Window.partitionBy("trip_id", "burst").orderBy("ingest_ts", "mark")
    goes_on = F.col("burst") == 0
    return placed.select(
        "trip_id", "ingest_ts", "mark", "burst",
        F.when(goes_on, F.col("first_ts")).otherwise(F.first("ingest_ts").over(in_burst)).alias("first_ts"),
        (F.row_number().over(in_burst) + F.when(goes_on, F.col("versions")).otherwise(0)).alias("number"),
        F.when(F.col("ingest_ts") == F.col("last_ts"), F.col("last_marks")).alias("earlier_marks"),
    )


def still_open(placed: DataFrame, open_: DataFrame, pause: str) -> DataFrame:
    """The last burst of each trip, unless nothing can continue it any more."""
    last = placed.groupBy("trip_id").agg(F.max(F.struct("ingest_ts", "number", "first_ts")).alias("last"))
    marks = placed.join(last, "trip_id").where(F.col("ingest_ts") == F.col("last.ingest_ts")).groupBy("trip_id", "last").agg(
        F.array_union(F.collect_set("mark"), F.coalesce(F.first("earlier_marks", ignorenulls=True), F.array().cast("array<bigint>")))
        .alias("last_marks")
    )
    moved = marks.select("trip_id", "last.first_ts", F.col("last.ingest_ts").alias("last_ts"), F.col("last.number").alias("versions"), "last_marks")
    bursts = moved.unionByName(open_.join(placed.select("trip_id"), "trip_id", "left_anti"))
    latest = placed.agg(F.max("ingest_ts")).first()[0]
    return bursts.where(F.col("last_ts") >= F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {pause}")) if latest else bursts


def start_correction_alerts(
    trips: DataFrame, base_dir: str, checkpoint_dir: str, versions: int = 3, pause: str = "72 HOURS", trigger: dict | None = None
) -> StreamingQuery:
    """Alert when the version numbered ``versions`` of a burst arrives; ``pause`` is the longest gap within one.

    ``trips`` must arrive in the order of ``ingest_ts``, batch by batch.
    """

    def folder(kind: str, batch_id: int) -> str:
        return f"{base_dir}/{kind}/batch={batch_id}"

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        open_ = spark.read.schema(OPEN_BURSTS).parquet(folder("open", batch_id - 1)) if batch_id else spark.createDataFrame([], OPEN_BURSTS)
        place_versions(batch, open_, pause).write.mode("overwrite").parquet(folder("placed", batch_id))
        placed = spark.read.parquet(folder("placed", batch_id))
        alerts = placed.where(F.col("number") == versions).select("trip_id", "first_ts", F.col("ingest_ts").alias("alert_ts"))
        alerts.write.mode("overwrite").parquet(folder("alerts", batch_id))
        still_open(placed, open_, pause).write.mode("overwrite").parquet(folder("open", batch_id))

    writer = trips.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", checkpoint_dir)
    return with_trigger(writer.queryName("correction_alerts"), trigger).start()


def read_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(ALERTS).parquet(f"{base_dir}/alerts").select("trip_id", "first_ts", "alert_ts")


CORRECTION_ALERTS_SQL = """
WITH gaps AS (
  SELECT trip_id, ingest_ts, coalesce(ingest_ts > lag(ingest_ts) OVER w + INTERVAL 72 HOUR, true) AS starts
  FROM (SELECT DISTINCT * FROM trips) WINDOW w AS (PARTITION BY trip_id ORDER BY ingest_ts)
), bursts AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY trip_id ORDER BY ingest_ts ROWS UNBOUNDED PRECEDING) AS burst FROM gaps
), numbered AS (
  SELECT *, row_number() OVER w AS number, min(ingest_ts) OVER (PARTITION BY trip_id, burst) AS first_ts
  FROM bursts WINDOW w AS (PARTITION BY trip_id, burst ORDER BY ingest_ts)
)
SELECT trip_id, first_ts, ingest_ts AS alert_ts FROM numbered WHERE number = 3
"""
