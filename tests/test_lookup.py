"""Lookup joins, broadcast and salted, against a brute-force join on built rows.

One key holds a third of the facts; some fact keys match nothing and some are null.
"""

from __future__ import annotations

import pytest

from meterline.operators.lookup import drop_unwanted, fits_broadcast, lookup_join

FACTS = [(i, 7 if i % 3 == 0 else (None if i % 11 == 0 else i % 13)) for i in range(300)]
LOOKUP = [(k, f"zone {k}") for k in range(0, 10)]


def brute_force(how):
    names = dict(LOOKUP)
    out = []
    for fact_id, key in FACTS:
        hit = key in names
        if how == "left":
            out.append((fact_id, key, key if hit else None, names.get(key)))
        elif how == "inner" and hit:
            out.append((fact_id, key, key, names[key]))
        elif how == "left_semi" and hit:
            out.append((fact_id, key))
        elif how == "left_anti" and not hit:
            out.append((fact_id, key))
    return sorted(out, key=repr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_ok", [True, False])
def test_lookup_join_matches_brute_force(spark, how, broadcast_ok):
    facts = spark.createDataFrame(FACTS, "fact_id int, k int").repartition(4)
    lookup = spark.createDataFrame(LOOKUP, "zip int, name string")
    joined = lookup_join(facts, lookup, "k", "zip", how=how, broadcast_ok=broadcast_ok, salt_buckets=8)
    assert "_salt" not in joined.columns
    got = sorted((tuple(r) for r in joined.collect()), key=repr)
    assert got == brute_force(how)


def test_broadcast_check_is_capped(spark):
    lookup = spark.createDataFrame(LOOKUP, "zip int, name string")
    assert fits_broadcast(lookup, max_rows=10)
    assert not fits_broadcast(lookup, max_rows=9)


def test_facts_without_a_wanted_key_are_dropped_if_the_keys_are_few(spark):
    facts = spark.createDataFrame(FACTS, "fact_id int, k int")
    wanted = spark.createDataFrame([(3,), (7,), (7,), (None,), (99,)], "k int")
    kept = drop_unwanted(facts, wanted, "k", max_broadcast_rows=3)
    assert kept.columns == facts.columns
    assert sorted(map(tuple, kept.collect())) == [row for row in FACTS if row[1] in (3, 7)]
    assert drop_unwanted(facts, wanted, "k", max_broadcast_rows=2).count() == len(FACTS)
