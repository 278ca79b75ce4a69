"""Attack and defence ratings against a dense solution."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from matchform import queries
from matchform.plans.goal_model import goal_forecasts, score_chances


def dense_ratings(matches: list) -> tuple[np.ndarray, dict]:
    """Newton's method with the whole matrix of second derivatives."""
    names = sorted({t for m in matches for t in m[2:4]})
    at, n = {t: i for i, t in enumerate(names)}, len(names)
    newest = max(m[1] for m in matches)
    rows, goals, weights = [], [], []
    for _, date, home, away, home_goals, away_goals in matches:
        for scorer, other, scored, is_home in ((home, away, home_goals, 1), (away, home, away_goals, 0)):
            row = np.zeros(2 + 2 * n)
            row[:2] = 1, is_home
            row[2 + at[scorer]] += 1
            row[2 + n + at[other]] -= 1
            rows.append(row)
            goals.append(scored)
            weights.append(0.5 ** ((newest - date) / timedelta(days=365)))
    a, y, w = np.array(rows), np.array(goals), np.array(weights)
    prior, x = np.diag([0.0, 0.0] + [1.0] * 2 * n), np.zeros(2 + 2 * n)
    for _ in range(60):
        mean = w * np.exp(a @ x)
        x = x + np.linalg.solve((a.T * mean) @ a + prior, a.T @ (w * y - mean) - prior @ x)
    return x, at


MATCH = "match_id long, date timestamp_ntz, home_team string, away_team string, home_goals long, away_goals long"


def test_ratings_equal_the_dense_solution(spark):
    rng = random.Random(3)
    # Two leagues that never meet, and one club that also plays itself.
    leagues = [[f"A{i}" for i in range(6)], [f"B{i}" for i in range(4)]]
    rows = []
    for i in range(150):
        teams = rng.choice(leagues)
        home, away = rng.sample(teams, 2) if i % 20 else (teams[0], teams[0])
        rows.append((i, datetime(2024, 1, 1) + timedelta(hours=rng.randrange(9000)), home, away, rng.choice([0, 1, 1, 2, 5]), rng.choice([0, 0, 1, 3])))
    x, at = dense_ratings(rows)
    n = len(at)
    games = [(1, "A0", "A1"), (2, "B3", "A2"), (3, "new", "B0"), (4, "new", "newer")]
    fixtures = spark.createDataFrame(games, "match_id long, home_team string, away_team string")
    got = {r.match_id: r for r in goal_forecasts(spark.createDataFrame(rows, MATCH), fixtures).collect()}
    rating = lambda team, part: x[2 + part * n + at[team]] if team in at else 0.0
    for i, home, away in games:
        assert got[i].expected_home_goals == pytest.approx(math.exp(x[0] + x[1] + rating(home, 0) - rating(away, 1)), rel=1e-7)
        assert got[i].expected_away_goals == pytest.approx(math.exp(x[0] + rating(away, 0) - rating(home, 1)), rel=1e-7)


def test_chances_of_scores():
    chance = lambda k, mean: math.exp(-mean) * mean**k / math.factorial(k)
    for home, away in ((1.4, 1.1), (0.0, 2.0), (9.0, 0.01)):
        expected = [0.0] * 3
        for i in range(60):
            for j in range(60):
                expected[1 + (i > j) - (i < j)] += chance(i, home) * chance(j, away)
        assert score_chances(np.array([home]), np.array([away]))[0] == pytest.approx(expected, abs=1e-12)


def test_every_scheduled_match_has_a_forecast(spark, sf001):
    rows = queries.goal_model_forecasts(spark, sf001).collect()
    state = queries.latest_fixture_state(spark, sf001).filter("status = 'scheduled'").select("match_id").collect()
    assert sorted(r.match_id for r in rows) == sorted(r.match_id for r in state)
    assert all(math.isclose(r.prob_home + r.prob_draw + r.prob_away, 1, abs_tol=1e-9) for r in rows)
