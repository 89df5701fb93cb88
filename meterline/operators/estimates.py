"""Exact and estimated counts, quantiles and samples over trip records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_trip_count(trips: DataFrame) -> DataFrame:
    """Exact number of distinct trip ids, and of all rows."""
    return trips.agg(F.count_distinct("trip_id").alias("distinct_trips"), F.count(F.lit(1)).alias("row_count"))


def approx_distinct_trip_count(trips: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trip ids in one pass.

    ``relative_sd`` 0.01 keeps the standard error at 1% with a sketch of a few tens of KB
    per task, so a 5% error bound holds with a wide margin.
    """
    return trips.agg(F.approx_count_distinct("trip_id", rsd=relative_sd).cast("double").alias("approx_distinct_trips"))


def approx_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """One row per quantile q: a value of ``column`` whose rank is within n/accuracy of q*n.

    Spark's percentile sketch merges per-task summaries; nulls are ignored, and the result
    is null when no value is present.
    """
    estimate = df.agg(F.percentile_approx(column, list(quantiles), accuracy).alias("_values"))
    picked = estimate.select(F.posexplode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("_i", "quantile"), "_values")
    return picked.select("quantile", F.element_at("_values", F.col("_i") + 1).alias(column))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; the same seed over the same
    files and partitioning keeps the same rows."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
