"""Settled bets, the bet sheet and title chances."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from matchform import queries
from matchform.operators import betting, market, title_race
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_value_bets_agree_with_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_matches_sql(queries.value_bet_backtest(spark, data_dir), data_dir, betting.VALUE_BET_RETURNS_SQL) > 5


def test_bet_sheet_takes_the_best_offer(spark):
    scores = spark.createDataFrame(
        [(1, 0.2, 0.3, 0.5), (2, 0.2, 0.3, 0.5)], "match_id long, prob_away double, prob_draw double, prob_home double"
    )
    # Offers made up for the test; nobody offers odds on match 2.
    closing = spark.createDataFrame(
        [(1, "b", 5.0, 3.0, 2.0), (1, "a", 5.0, 3.5, 1.9), (1, "c", 4.0, 3.5, 1.8), (3, "a", 2.0, 3.0, 4.0)],
        "match_id long, bookmaker string, odds_away double, odds_draw double, odds_home double",
    )
    rows = {r["outcome"]: r for r in betting.bet_sheet(scores, closing, market.market_consensus(closing)).collect()}
    found = {x: (r["match_id"], r["bookmaker"], r["odds"], r["bet"]) for x, r in rows.items()}
    # 0.2 * 5 and 0.5 * 2 return just the unit that was bet.
    assert found == {"away": (1, "a", 5.0, False), "draw": (1, "a", 3.5, True), "home": (1, "b", 2.0, False)}
    assert math.isclose(sum(r["market_probability"] for r in rows.values()), 1, abs_tol=1e-9)


def exact_chances(points: dict, matches: list) -> dict:
    """Title chances by going through every combination of results."""
    chances = defaultdict(float)
    for results in itertools.product(range(3), repeat=len(matches)):
        final, weight = dict(points), 1.0
        for (home, away, chance), x in zip(matches, results):
            weight *= chance[x]
            final[home] += (0, 1, 3)[x]
            final[away] += (3, 1, 0)[x]
        top = [t for t in final if final[t] == max(final.values())]
        for team in top:
            chances[team] += weight / len(top)
    return chances


FIXTURE = (
    "match_id long, competition_id long, season int, matchday int, kickoff timestamp_ntz, home_team string, away_team string, "
    "status string, home_goals long, away_goals long, venue string, updated_at timestamp_ntz"
)


def test_title_chances_are_near_the_exact_ones(spark):
    from datetime import datetime

    day = datetime(2025, 9, 1)

    def fixture(number, home, away, goals=None, competition=1, season=2025, status=None):
        status = status or ("played" if goals else "scheduled")
        return (number, competition, season, 1, day, home, away, status, *(goals or (None, None)), None, day)

    rows = [
        fixture(1, "A", "B", (2, 0)),
        fixture(2, "C", "D", (1, 1)),
        fixture(3, "B", "C", (0, 1)),
        fixture(4, "A", "D"),
        fixture(5, "B", "A"),
        fixture(6, "C", "A"),
        fixture(7, "D", "B"),
        fixture(8, "D", "C"),
        # None of these takes part: another kind of competition, no season, a finished season, a cancelled match.
        fixture(9, "A", "Z", competition=2),
        fixture(10, "A", "Z", season=None),
        fixture(11, "A", "Z", (1, 3), season=2024),
        fixture(12, "A", "Z", status="cancelled"),
    ]
    fixtures = spark.createDataFrame(rows + rows[:5], FIXTURE)
    competitions = spark.createDataFrame([(1, "league"), (2, "cup")], "competition_id long, kind string")
    forecasts = spark.createDataFrame(
        [("x", 4, 0.2, 0.2, 0.6), ("y", 4, 0.2, 0.4, 0.4), ("x", 5, 1.0, 0.0, 1.0), ("x", 6, None, 0.5, 0.5), ("x", 7, 0.0, 0.0, 0.0)],
        "forecaster string, match_id long, prob_away double, prob_draw double, prob_home double",
    )
    got = title_race.league_title_chances(fixtures, competitions, forecasts).collect()
    assert {(r["competition_id"], r["season"]) for r in got} == {(1, 2025)}

    # Of the four played league matches, one was won at home, one drawn and two won away.
    usual = (0.5, 0.25, 0.25)
    remaining = [
        ("A", "D", (0.2, 0.3, 0.5)), ("B", "A", (0.5, 0.0, 0.5)), ("C", "A", usual), ("D", "B", usual), ("D", "C", usual)
    ]
    points = {"A": 3, "B": 0, "C": 4, "D": 1}
    want = exact_chances(points, remaining)
    for r in got:
        to_come = sum(3 * p[2] + p[1] for h, _, p in remaining if h == r["team"])
        to_come += sum(3 * p[0] + p[1] for _, a, p in remaining if a == r["team"])
        assert r["points"] == points[r["team"]] and r["played"] == {"A": 1, "B": 2, "C": 2, "D": 1}[r["team"]]
        assert math.isclose(r["expected_points"], points[r["team"]] + to_come)
        assert abs(r["title_chance"] - want[r["team"]]) < 0.02
    assert len(got) == 4 and math.isclose(sum(r["title_chance"] for r in got), 1, abs_tol=1e-9)


def test_title_chances_of_stored_tables(spark, odd_dir):
    first, again = (
        {(r["competition_id"], r["season"], r["team"]): r for r in queries.league_title_chances(spark, odd_dir).collect()}
        for _ in range(2)
    )
    assert first == again
    sums = defaultdict(float)
    for (competition, season, _), r in first.items():
        sums[competition, season] += r["title_chance"]
    assert sums and all(math.isclose(s, 1, abs_tol=1e-6) for s in sums.values())
