"""Looking at a table: previews, row counts, count checks and a null profile."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def table_preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """At most ``n`` rows: any rows by default (the scan stops early), or the first ``n`` in
    the given order (a per-partition top-n, then one small merge)."""
    if n < 0:
        raise ValueError("n must not be negative")
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeats and null-bearing rows included; 0 when empty."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_count_check(tables: Iterable[tuple[str, DataFrame]], threshold: int = 5) -> DataFrame:
    """Per named table: its row count and whether it is strictly greater than ``threshold``."""
    parts = [
        row_count(df).select(
            F.lit(name).alias("table_name"),
            F.col("row_count"),
            (F.col("row_count") > F.lit(threshold)).alias("passed"),
        )
        for name, df in tables
    ]
    if not parts:
        raise ValueError("no tables to check")
    result = parts[0]
    for more in parts[1:]:
        result = result.unionByName(more)
    return result


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows holding null and all rows, from one pass over the table.

    NaN and empty strings are values, not nulls.
    """
    columns = df.columns
    totals = df.agg(
        F.count(F.lit(1)).alias("__row_count"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(columns)]
    return totals.select(F.explode(F.array(*pairs)).alias("p"), F.col("__row_count").alias("row_count")).select(
        "p.column_name", "p.null_count", "row_count"
    )
