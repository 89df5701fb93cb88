"""Ranking places by where chains of trips end up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import stored

FOLLOW = 0.85
CLOSE_ENOUGH = 1e-10


def flow_rank(trips: DataFrame, places: DataFrame, start: str, end: str, place: str, follow: float = FOLLOW) -> DataFrame:
    """``places`` with ``score``, the share of steps that end there in the long run.

    With probability ``follow`` a step takes one of the trips that leave its place, each
    equally likely.  Otherwise, and always where no trip leaves, it goes to any place.  Trips
    from or to an unlisted place are left out.  ``place`` must be unique and never null.

    Trips are counted by their two ends first, so each round reads one row per pair of places
    however many trips there are.  Rounds end when the scores move by less than ``CLOSE_ENOUGH``
    in total; each shrinks that movement to ``follow`` of the last or less.
    """
    n = places.count()
    if not n:
        return places.withColumn("score", F.lit(None).cast("double"))
    pairs = trips.groupBy(F.col(start).alias("_from"), F.col(end).alias("_to")).agg(F.count("*").alias("trips"))
    for side in ("_from", "_to"):
        pairs = pairs.join(places.select(F.col(place).alias(side)), side, "left_semi")
    leaving = pairs.groupBy("_from").agg(F.sum("trips").alias("leaving"))
    chance = follow * F.col("trips") / F.col("leaving")
    steps = stored(pairs.join(leaving, "_from").select("_from", "_to", chance.alias("chance")), "place-steps")

    names = places.select(F.col(place).alias("_place"))
    moved, elsewhere = names.withColumn("by_trip", F.lit(0.0)), 1 / n
    while True:
        scores = moved.select("_place", "by_trip", (F.col("by_trip") + elsewhere).alias("score"))
        arriving = (
            steps.join(scores, steps["_from"] == scores["_place"])
            .groupBy(F.col("_to").alias("_place"))
            .agg(F.sum(F.col("chance") * F.col("score")).alias("arriving"))
        )
        by_trip = F.coalesce("arriving", F.lit(0.0))
        moved = scores.join(arriving, "_place", "left").select("_place", F.col("by_trip").alias("before"), by_trip.alias("by_trip"))
        moved = stored(moved, "place-scores")
        total, change = moved.agg(F.sum("by_trip"), F.sum(F.abs(F.col("by_trip") - F.col("before")))).first()
        elsewhere = (1 - total) / n  # what no trip took is spread evenly
        if change < CLOSE_ENOUGH:
            break
    scored = moved.select("_place", (F.col("by_trip") + elsewhere).alias("score"))
    return places.join(scored, places[place] == scored["_place"]).select(*[places[c] for c in places.columns], "score")
