"""Triangles, sets, gaps, states as of a day and forecasts against plain loops over made-up rows."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from linework.operators import as_of, forecast, gaps, graph, similar_sets
from linework.plans import trips
from linework.plans.tables import load


def test_triangles_with_a_hub(spark):
    rng = random.Random(1)
    ids = [f"v{n}" for n in range(120)]
    links = {frozenset(rng.sample(ids, 2)) for _ in range(300)} | {frozenset(("hub", i)) for i in ids}
    rows = [rng.sample(sorted(link), 2) for link in links]
    rows += [r[::-1] for r in rows[:50]] + rows[:20]
    nodes = spark.createDataFrame([(i,) for i in [*ids, "hub", "alone"]], "id string")
    found = {r.id: (r.n_links, r.triangles) for r in graph.triangles(nodes, spark.createDataFrame(rows, "src string, dst string")).collect()}
    around = {i: {j for link in links if i in link for j in link - {i}} for i in [*ids, "hub", "alone"]}
    assert found == {i: (len(near), sum(frozenset(p) in links for p in combinations(near, 2))) for i, near in around.items()}


def test_a_hub_is_not_paired_with_itself(spark):
    """A star of 3000 links has no triangle; pairing its links would give 4.5 million rows, not one."""
    star = spark.range(3000).select(F.lit(-1).cast("long").alias("src"), F.col("id").alias("dst"))
    nodes = spark.range(-1, 3000)
    assert graph.triangles(nodes, star).agg(F.sum("triangles"), F.max("n_links")).first()[:] == (0, 3000)


def _often_together(sets, k):
    expected, names = set(), set().union(*sets.values())
    for a in names:
        scored = []
        for b in names - {a}:
            both, either = sum({a, b} <= h for h in sets.values()), sum(bool({a, b} & h) for h in sets.values())
            if both:
                scored.append((-both / either, b, both))
        expected |= {(a, rank, b, both, -score) for rank, (score, b, both) in enumerate(sorted(scored)[:k], 1)}
    return expected


def test_members_of_the_same_sets(spark):
    rng = random.Random(2)
    sets = {s: {"popular", *rng.sample("abcdefghijklmnop", rng.randint(0, 6))} for s in range(80)}
    rows = [(s, m) for s, held in sets.items() for m in held] * 2
    found = similar_sets.often_together(spark.createDataFrame(rows, "s int, m string"), "s", "m", 4).collect()
    assert {tuple(r) for r in found} == _often_together(sets, 4)


def test_rare_and_popular_members_of_the_same_sets(spark):
    """Scores tie across different counts; a null set counts as one more set, and null members as none."""
    rng = random.Random(3)
    names = [f"m{n * 37 % 101}" for n in range(101)]
    sets = {s: {names[int(101 * rng.random() ** 3)] for _ in range(rng.randint(1, 12))} for s in [None, *range(70)]}
    rows = [(s, m) for s, held in sets.items() for m in [*held, None]]
    found = similar_sets.often_together(spark.createDataFrame(rows, "s int, m string"), "s", "m", 3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _often_together(sets, 3)


def test_sets_travel_as_numbers_alone(spark):
    """What each member receives of a set is one list of numbers, without how many sets these are in."""
    def nodes(plan):
        yield plan
        for n in range(plan.children().size()):
            yield from nodes(plan.children().apply(n))

    rows = spark.range(900).select((F.col("id") % 300).alias("s"), (F.col("id") * 7 % 450).alias("m"))
    plan = similar_sets.often_together(rows, "s", "m", 3)._jdf.queryExecution().optimizedPlan()
    sent = [p.schema().simpleString() for p in nodes(plan) if p.nodeName() == "RepartitionByExpression"]
    assert sent == ["struct<m:bigint,ms:array<bigint>>"]


def test_pairs_of_members_are_counted_where_they_arise(spark):
    """No shuffle is keyed by two members, so none carries the pairs of all sets."""
    rows = spark.range(900).select((F.col("id") % 300).alias("s"), F.concat(F.lit("m"), F.col("id") * 7 % 450).alias("m"))
    found = similar_sets.often_together(rows, "s", "m", 3)
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert keys and not [k for k in keys if "," in k]


def test_gaps_and_how_they_coincide(spark):
    rng, start = random.Random(3), date(2025, 1, 1)
    days = {k: {d for d in range(60) if rng.random() < 0.8} | {0} for k in "abcdefgh"} | {"late": {900, 903}, "one": {5}}
    rows = [(k, start + timedelta(d)) for k, ds in days.items() for d in ds] * 2 + [("a", None)]
    runs = gaps.missing_runs(spark.createDataFrame(rows, "k string, d date"), "k", "d")
    missing = {k: set(range(min(ds), max(ds))) - ds for k, ds in days.items()}
    expected = set()
    for k, gone in missing.items():
        for first in (d for d in gone if d - 1 not in gone):
            last = next(d for d in range(first, 2000) if d + 1 not in gone)
            span = set(range(first, last + 1))
            others = [m for other, m in missing.items() if other != k]
            expected.add((k, start + timedelta(first), start + timedelta(last), sum(bool(span & m) for m in others), sum(span <= m for m in others)))
    assert {tuple(r) for r in gaps.shared_runs(runs, "k").collect()} == expected
    assert gaps.shared_runs(runs.limit(0), "k").count() == 0


def test_states_as_of_given_days(spark):
    rng, days = random.Random(4), [date(2025, 3, 31), date(2025, 1, 31), date(2025, 6, 1)]
    rows = [(rng.choice("abc"), datetime(2025, 1, 1) + timedelta(hours=h), rng.choice((None, 1, 2))) for h in rng.sample(range(5000), 40)]
    found = as_of.state_as_of(spark.createDataFrame(rows, "k string, t timestamp_ntz, v int"), "k", "t", days).collect()
    expected = set()
    for day in days:
        for k in "abc":
            known = [r for r in rows if r[0] == k and r[1].date() <= day]
            if known:
                expected.add((day, *max(known, key=lambda r: r[1])))
    assert {tuple(r) for r in found} == expected


def test_forecast_of_a_weekly_rhythm(spark):
    start = date(2025, 1, 6)
    rows = [(k, start + timedelta(d), level * (2 if d % 7 == 5 else 1)) for k, level in (("a", 10), ("b", 300), ("zero", 0)) for d in range(70)]
    daily = spark.createDataFrame([*rows, ("new", start, 7)], "k string, d date, n long")
    found = {(r.k, r.d.isoweekday()): r.predicted for r in
             forecast.weekly_forecast(daily, "k", "d", "n", date(2025, 6, 2), date(2025, 6, 8)).collect()}
    assert len(found) == 28 and found["a", 6] == 20 and found["b", 1] == 300 and found["zero", 6] == 0 and found["new", 6] == 14


def test_trip_forecast_beats_the_mean(spark, small):
    """The mean absolute error on days held out is at most 0.85 times that of the mean of all daily totals."""
    found = {(r.base, r.service_date): r.predicted_trips for r in trips.daily_trips_forecast(spark, small).collect()}
    daily = load(spark, small, "trip_days") \
        .select("base", trips.lenient_date("day").alias("d"), "trips").where("trips is not null and d is not null") \
        .groupBy("base", "d").agg(F.sum("trips").alias("trips")).collect()
    known = [r.trips for r in daily if r.d < date(2026, 7, 1)]
    held_out = [r for r in daily if (r.base, r.d) in found]
    error = lambda predict: sum(abs(r.trips - predict(r)) for r in held_out) / len(held_out)
    assert held_out and min(found.values()) >= 0
    assert error(lambda r: found[r.base, r.d]) <= 0.85 * error(lambda r: sum(known) / len(known))
