"""Fitting small linear models on a bounded sample of labelled texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import stored

#: Among a million features, chance gives under a hundred with a stronger link than this.
DEVIATIONS = 4.0
#: Weaker links add more noise than they tell, however sure they are.
LINKED = 0.11
RIDGE = 3e-4


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled texts (``label`` double, ``text``), the same ones in every run.

    Rows are picked by the hash of their doc_id.  Rows without an id, label or text are left out,
    and of several texts with one id, the greatest is taken.
    """
    picked = (
        labels.select("doc_id", F.col(label).cast("double").alias("label"))
        .where("doc_id IS NOT NULL AND label IS NOT NULL AND NOT isnan(label)")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    found = texts.join(F.broadcast(picked), "doc_id").groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return found.select("label", "text")


def telling_rows(sample: DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """The sample, reduced to the features that go with the label, and those features.

    ``sample`` has ``label``, ``features`` and ``values``, and perhaps more columns.  Spark
    compares every feature with the label.  All that are seen in three rows or more and are
    linked with it reach the driver, by over ``DEVIATIONS`` times what chance gives and by a
    correlation over ``LINKED``; the others, nearly all of a long text, stay behind.
    """
    sample = stored(sample, "labelled-sample")
    rows, mean, spread = sample.agg(F.count("*"), F.avg("label"), F.stddev_pop("label")).first()
    centred = (F.col("label") - (mean or 0.0)) / (spread or 1.0)
    cells = sample.select(centred.alias("label"), F.inline(F.arrays_zip("features", "values")))
    strength = F.abs(F.sum(F.col("label") * F.col("values"))) / F.sqrt(F.sum(F.col("values") * F.col("values")))
    best = cells.where("values <> 0").groupBy("features").agg(strength.alias("strength"), F.count("*").alias("seen"))
    best = best.where((F.col("seen") >= 3) & (F.col("strength") > max(DEVIATIONS, LINKED * rows**0.5)))
    names = np.array(sorted(row[0] for row in best.collect()), dtype=np.int64)

    def reduce(batches):
        for batch in batches:
            kept_names, kept_values = [], []
            for features, values in zip(batch.column(1), batch.column(2)):
                features, values = features.values.to_numpy(), values.values.to_numpy()
                kept = np.isin(features, names)
                kept_names.append(features[kept])
                kept_values.append(values[kept])
            batch = batch.set_column(1, batch.schema.field(1), pa.array(kept_names, batch.schema.field(1).type))
            yield batch.set_column(2, batch.schema.field(2), pa.array(kept_values, batch.schema.field(2).type))

    return sample.mapInArrow(reduce, sample.schema).toPandas(), names


class SparseRows:
    """Rows of features with values; every column is scaled to the same mean square, or by ``scale``."""

    def __init__(self, features, values, names: np.ndarray, scale: np.ndarray | None = None):
        sizes = [len(f) for f in features]
        self.rows, self.names = len(sizes), names
        self.row = np.repeat(np.arange(self.rows), sizes)
        self.column = np.searchsorted(names, np.concatenate([*features, np.zeros(0, dtype=np.int64)]).astype(np.int64))
        value = np.concatenate([*values, np.zeros(0)]).astype(np.float64)
        if scale is None:
            scale = 1 / np.sqrt(np.bincount(self.column, value**2, len(names)) / max(1, self.rows) + 1e-12)
        self.scale = scale
        self.value = value * self.scale[self.column]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.rows)

    def transposed_times(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * rows[self.row], len(self.names))


def minimise(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam on the full sample, with a rate that falls to zero."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        slope = gradient(at)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        moved = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        at -= rate * (1 - step / (steps + 1)) * moved
    return at


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))
