"""Standings, trailing totals, falls and link distances, on given tables and on made-up rows with one hot key."""

import random

import pytest
from pyspark.sql import functions as F
from rivulet.operators.standings import standings
from rivulet.operators.windows import falls, trailing_totals
from rivulet.plans import cars, feeds, links, scores
from tests.oracle import assert_same, duck

CASES = [
    (cars.hard_braking_events, cars.HARD_BRAKING_EVENTS_SQL),
    (feeds.order_price_spikes, feeds.ORDER_PRICE_SPIKES_SQL),
    (links.page_click_depth, links.PAGE_CLICK_DEPTH_SQL),
    (scores.score_leaderboard_hourly, scores.SCORE_LEADERBOARD_HOURLY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, any_root, query, sql):
    assert_same(query(spark, any_root), duck(any_root, sql))


def _hot(dice: random.Random) -> str:
    return "hot" if dice.random() < 0.7 else dice.choice("ab")


def test_standings_match_a_table_of_every_member_and_period(spark):
    dice = random.Random(5)
    rows = [(dice.choice(["hot", *map(str, range(12))]), dice.choice([-3, 0, 1, 2, 9, 10, 40]), dice.randint(-5, 5)) for _ in range(150)]
    expected = []
    for period in {p for _, p, _ in rows}:
        def ranked(end):
            totals = {}
            for member, at, points in rows:
                if at < end:
                    totals[member] = totals.get(member, 0) + points
            return [(m, t) for m, t in sorted(totals.items(), key=lambda e: (-e[1], e[0]))]
        before = {m: place for place, (m, _) in enumerate(ranked(period), 1)}
        expected += [(period, place, m, t, before.get(m)) for place, (m, t) in enumerate(ranked(period + 1)[:3], 1)]
    found = standings(spark.createDataFrame(rows, "who string, week long, points long"), "who", "week", "points", places=3)
    assert found.columns == ["week", "rank", "who", "total", "rank_before"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_standings_of_an_empty_table(spark):
    assert standings(spark.createDataFrame([], "who string, week long, points long"), "who", "week", "points").collect() == []


def test_trailing_totals_match_every_pair_of_rows(spark):
    dice = random.Random(6)
    rows = [(_hot(dice), dice.randint(0, 60), dice.randint(-4, 4)) for _ in range(200)] + [("a", -(1 << 63), 7)]
    found = trailing_totals(spark.createDataFrame(rows, "k string, t long, v long"), ["k"], "t", 10, {"n": F.lit(1), "s": F.col("v")})
    expected = set()
    for key, time in {(k, t) for k, t, _ in rows}:
        recent = [v for k, t, v in rows if k == key and time - 10 <= t < time]
        expected.add((key, time, len(recent), sum(recent)))
    assert {tuple(r) for r in found.collect()} == expected


def test_falls_match_a_plain_walk(spark):
    dice = random.Random(7)
    rows = [(_hot(dice), dice.randint(0, 300), number, dice.randint(0, 9)) for number in range(300)]
    expected, last = [], {}
    for key, time, _, value in sorted(rows):
        run = last.get(key)
        if run and value < run[4] and time - run[2] <= 3:
            run[2], run[4], run[5] = time, value, run[5] + 1
        else:
            last[key] = run = [key, time, time, value, value, 1]
            expected.append(run)
    found = falls(spark.createDataFrame(rows, "k string, t long, n long, v long"), "k", ["t", "n"], "t", "v", 3)
    assert sorted(map(list, found.collect())) == sorted(expected)
