"""Ranks of places against the exact solution of the linear equations."""

import random
from collections import Counter

import numpy as np
import pytest

from lapse.plans.marketplace import central_cities
from lapse.plans.network import central_places


def solved(trips, follow=0.85):
    trips = Counter(t for t in trips if None not in t)
    places = sorted({p for t in trips for p in t})
    moves = np.zeros((len(places), len(places)))
    for (a, b), n in trips.items():
        moves[places.index(b), places.index(a)] = n
    out = moves.sum(0)
    moves = np.where(out, moves / np.where(out, out, 1), 1 / len(places))
    ranks = np.linalg.solve(np.eye(len(places)) - follow * moves, np.full(len(places), (1 - follow) / len(places)))
    into = Counter(b for (_, b), n in trips.items() for _ in range(n))
    return {p: (int(out[i]), into[p], pytest.approx(ranks[i], rel=1e-6)) for i, p in enumerate(places)}


def test_ranks_solve_the_equations(spark):
    rng = random.Random(3)
    names = ["a", "A", "b ", "b", "é", "z", "end", None]
    trips = [(rng.choice([n for n in names if n != "end"]), rng.choice(names)) for _ in range(60)]  # none leaves "end"
    got = central_places(spark, spark.createDataFrame(trips, "origin string, dest string")).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == solved(trips)
    assert central_places(spark, spark.createDataFrame([], "origin string, dest string")).collect() == []


def test_cities(spark, odd):
    latest = {}
    for r in spark.read.parquet(f"{odd}/cargo_posts.parquet").collect():
        if r.post_id not in latest or r.updated_at > latest[r.post_id].updated_at:
            latest[r.post_id] = r
    got = central_cities(spark, odd).collect()
    assert {r["city"]: (r["trips_out"], r["trips_in"], r["rank"]) for r in got} == solved(
        [(r.origin_city, r.dest_city) for r in latest.values()]
    )
