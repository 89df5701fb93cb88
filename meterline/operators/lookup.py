"""Joining facts to a lookup table, broadcasting the lookup only when its size is checked.

The zone lookup is small, but nothing forces a lookup to stay small.  Its rows are counted
first, with the count capped so the check itself stays cheap: up to ``max_broadcast_rows``
the lookup is broadcast and the facts are not shuffled at all; past it, both sides are
shuffled on the key, with the facts spread over ``salt_buckets`` salts (a hash of
the whole row, the same in every attempt of a task) and the lookup
repeated once per salt, so a hot key (one zone may hold a large share of the trips) is
split over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000
DEFAULT_SALT_BUCKETS = 64


def fits_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> bool:
    """True when the lookup has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def drop_unwanted(
    facts: DataFrame, wanted: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """``facts`` before they are joined to the rows of ``wanted`` by ``key``, without those that can't match.

    They are left out where they lie, so that few facts are shuffled, if the distinct keys of
    ``wanted`` are few enough to broadcast; otherwise all facts stay for the join to tell apart.
    ``wanted`` is read once more for this.
    """
    keys = wanted.select(key).where(F.col(key).isNotNull()).distinct()
    if not fits_broadcast(keys, max_broadcast_rows):
        return facts
    return facts.join(F.broadcast(keys), key, "left_semi").select(*facts.columns)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    fact_key: str,
    lookup_key: str,
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
    broadcast_ok: bool | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``facts[fact_key] == lookup[lookup_key]``.

    ``lookup`` must hold each key at most once.  ``how`` is any join type in which the
    lookup is the right side ("left", "inner", "left_semi", "left_anti").
    """
    if broadcast_ok is None:
        broadcast_ok = fits_broadcast(lookup, max_broadcast_rows)
    if broadcast_ok:
        return facts.join(F.broadcast(lookup), facts[fact_key] == lookup[lookup_key], how)
    salted_facts = facts.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(salt_buckets)).cast("int"))
    salted_lookup = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    condition = (salted_facts[fact_key] == salted_lookup[lookup_key]) & (
        salted_facts["_salt"] == salted_lookup["_salt"]
    )
    joined = salted_facts.join(salted_lookup, condition, how)
    return joined.drop(salted_facts["_salt"]).drop(salted_lookup["_salt"]) if how in ("left", "inner") else joined.drop("_salt")
