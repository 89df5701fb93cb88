"""The usual value of a column given other columns, learnt so that faulty rows don't count.

The value is fitted as a constant plus a weight for each input.  Spark adds up the products
that the fit needs, so a handful of numbers reaches the driver, however many rows there are.
"""

from __future__ import annotations

from functools import reduce
from operator import add, and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 5
OUTER_SHARE = 0.01
#: A row further from the fit than this many median distances is taken for a fault.
FAULTY_FROM = 3


def is_finite(value: Column) -> Column:
    """False for null, NaN and infinite values."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def expected(weights: list[float], inputs: list[str]) -> Column:
    return reduce(add, [F.lit(weight) * F.col(name) for weight, name in zip(weights[1:], inputs)], F.lit(weights[0]))


def fit_usual(rows: DataFrame, target: str, inputs: list[str]) -> list[float] | None:
    """The constant and the weights of ``inputs`` that give ``target``; None if no row has finite values in all.

    The outermost hundredth of every column on each side is left out first.  Then the fit is
    repeated without the rows that lay far from the one before.  ``rows`` are read several times.
    """
    columns = [target, *inputs]
    known = rows.where(reduce(and_, [is_finite(F.col(c)) for c in columns]))
    ends = known.agg(*[F.percentile_approx(c, [OUTER_SHARE, 1 - OUTER_SHARE], 10_000).alias(c) for c in columns]).first()
    if ends[target] is None:
        return None
    central = kept = known.where(reduce(and_, [F.col(c).between(*ends[c]) for c in columns]))
    for _ in range(ROUNDS):
        weights = _least_squares(kept, target, inputs)
        distance = F.abs(F.col(target) - expected(weights, inputs))
        median = central.agg(F.percentile_approx(distance, 0.5, 10_000)).first()[0]
        kept = central.where(distance <= FAULTY_FROM * median)
    return weights


def _least_squares(rows: DataFrame, target: str, inputs: list[str]) -> list[float]:
    terms = [F.lit(1.0), *map(F.col, inputs)]
    sums = rows.agg(*[F.sum(a * b) for a in terms for b in [*terms, F.col(target)]]).first()
    table = np.array(sums, dtype=float).reshape(len(terms), len(terms) + 1)
    return np.linalg.lstsq(table[:, :-1], table[:, -1], rcond=None)[0].tolist()
