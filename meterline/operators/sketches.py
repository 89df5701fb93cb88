"""One small summary per day, from which any range of days can be answered.

A summary holds a HyperLogLog sketch of the keys and a KLL sketch of the values.  Both merge,
and neither grows beyond a set size, so a question about a year reads 365 short rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 to this power registers; estimates are off by about 0.6 %.
KEY_BITS = 15
#: Ranks are off by about 0.3 % of the values.
KLL_SIZE = 1000


def day_sketches(rows: DataFrame, time: str, key: str, value: str) -> DataFrame:
    """``day``, ``keys`` and ``values_seen``: the summary of each date of ``time``.

    Null keys and values add nothing; a day without any value has null for ``values_seen``.
    """
    return rows.groupBy(F.to_date(time).alias("day")).agg(
        F.hll_sketch_agg(key, F.lit(KEY_BITS)).alias("keys"),
        F.when(F.count(value) > 0, F.kll_sketch_agg_double(value, F.lit(KLL_SIZE))).alias("values_seen"),
    )


def trailing_ranges(sketches: DataFrame, days: int, ranks: dict[str, float]) -> DataFrame:
    """For each stored day, the distinct keys and the quantiles of the ``days`` days that end with it.

    ``ranks`` names the quantiles.  Days without a summary add nothing.
    """
    ends = sketches.select(F.col("day").alias("to_date"))
    spread = sketches.select("keys", "values_seen", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("to_date"))
    merged = spread.join(ends, "to_date").groupBy("to_date").agg(
        F.hll_union_agg("keys").alias("keys"), F.kll_merge_agg_double("values_seen").alias("values_seen"),
        F.count("values_seen").alias("with_values"),
    )
    found = F.when(F.col("with_values") > 0, F.col("values_seen"))
    return merged.select(
        "to_date", F.date_sub("to_date", days - 1).alias("from_date"),
        F.hll_sketch_estimate("keys").cast("double").alias("distinct_keys"),
        *[F.kll_sketch_get_quantile_double(found, F.lit(rank)).alias(name) for name, rank in ranks.items()],
    )
