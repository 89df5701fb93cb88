"""Dealing records to weighted shards by rendezvous hashing.

Every record draws a number for each shard from the hash of its key and the shard's name,
and goes where the draw, stretched by the shard's weight, is best.  The draws don't depend
on each other, so a new shard only takes records and the others exchange none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_BUCKETS = 256


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard, from 0, of each key.  A null key is a key like any other; weights must be above 0."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("cost"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def with_slots(rows: DataFrame, shard: str, *keys: str, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """``rows`` with ``slot``: gapless numbers from 0 in each shard, in no given order.

    Each shard is split into buckets by the hash of ``keys``; several keys spread rows that share
    one of them.  Bucket sizes, a table of shards
    times buckets rows, give where a bucket's numbers begin, so no task sorts a whole shard.
    Rows with equal keys get different numbers.
    """
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*keys, F.lit("slot")), F.lit(buckets)))
    sizes = rows.groupBy(shard, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(shard, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_begin"))
    inside = Window.partitionBy(shard, "_bucket").orderBy(*keys)
    return (
        rows.join(F.broadcast(begins), [shard, "_bucket"])
        .withColumn("slot", F.col("_begin") + F.row_number().over(inside) - 1)
        .drop("_bucket", "_begin")
    )


def write_shards(rows: DataFrame, key: str, weights: list[float], path: str, column: str = "shard") -> None:
    """Write all rows as Parquet with one folder for each shard."""
    rows.withColumn(column, shard_of(F.col(key), weights)).hint("rebalance", column).write.partitionBy(column).parquet(path)
