"""Which places are central in a network of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.sources.storage import scratch_dir, write_and_reload


def central_places(
    spark: SparkSession, trips: DataFrame, follow: float = 0.85, error: float = 1e-6, passes: int = 500
) -> DataFrame:
    """Rank places by where a traveller would be found who mostly takes trips.

    ``trips`` has a row ``(origin, dest)`` for each trip.  With chance ``follow`` the
    traveller takes a trip from where they are, weighted by how many go where, and otherwise
    moves to any place; from a place without outgoing trips they move to any place, too.
    Returns ``place``, ``trips_out``, ``trips_in`` and ``rank``; ranks add up to 1.

    Trips are counted once by route.  Each pass joins the routes with the ranks
    before it and is stored, so a lost executor costs one pass.  Passes end when
    every rank is proven to be within ``error`` of its limit, relatively: the
    distance left is at most ``follow / (1 - follow)`` times the last change.
    """
    keep = lambda df, name: write_and_reload(spark, df, scratch_dir(spark, name))
    known = trips.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
    routes = keep(known.groupBy("origin", "dest").agg(F.count("*").alias("n")), "routes")
    ends = routes.select(F.col("origin").alias("place"), F.col("n").alias("out"), F.lit(0).alias("in")).unionByName(
        routes.select(F.col("dest").alias("place"), F.lit(0).alias("out"), F.col("n").alias("in"))
    )
    places = keep(ends.groupBy("place").agg(F.sum("out").alias("trips_out"), F.sum("in").alias("trips_in")), "places")
    count = max(1, places.count())
    links = routes.join(places.select(F.col("place").alias("origin"), "trips_out"), "origin")
    links = keep(links.select("origin", "dest", (F.col("n") / F.col("trips_out")).alias("share")), "links")
    ranks = places.select("place", F.lit(1 / count).alias("rank"))
    for _ in range(passes):
        given = (
            links.join(ranks, F.col("origin") == F.col("place"))
            .groupBy("dest")
            .agg(F.sum(F.col("rank") * F.col("share")).alias("given"))
        )
        step = ranks.join(given, F.col("place") == F.col("dest"), "left")
        step = keep(step.select("place", F.col("rank").alias("before"), F.coalesce("given", F.lit(0.0)).alias("given")), "ranks")
        stranded = 1 - (step.agg(F.sum("given")).first()[0] or 0.0)
        rank = F.lit((1 - follow + follow * stranded) / count) + follow * F.col("given")
        change = step.agg(F.sum(F.abs(rank - F.col("before")))).first()[0] or 0.0
        ranks = step.select("place", rank.alias("rank"))
        if change * follow / (1 - follow) <= error * (1 - follow) / count:
            break
    return places.join(ranks, "place")
