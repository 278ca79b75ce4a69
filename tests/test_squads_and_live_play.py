"""Squad turnover, goal chances of shots, and forecasts during play."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pytest

from matchform import queries
from matchform.operators.squad_turnover import squad_turnover_form


def plain_turnover(matches: list, shots: list) -> dict:
    """The same by going through all earlier matches of every row."""
    season = lambda d: d.year if d.month >= 7 else d.year - 1
    shooters, rows = defaultdict(list), []
    for s in shots:
        if s.match_id is not None and s.player_id is not None and s.h_a in ("h", "a"):
            shooters[s.match_id, s.h_a == "h"].append((s.player_id, 0.0 if s.xG is None or math.isnan(s.xG) else s.xG))
    for m in matches:
        rows += [(m.home_team, season(m.date), (m.date, 0, m.match_id)), (m.away_team, season(m.date), (m.date, 1, m.match_id))]
    timeline = defaultdict(list)
    for team, year, at in sorted(rows):
        timeline[team, year].append(at)
    squad = {k: {p for _, away, m in v for p, _ in shooters[m, not away]} for k, v in timeline.items()}
    found = {}
    for team, year, at in rows:
        frame = [x for _, away, m in timeline[team, year] if (_, away, m) < at and m != at[2] for x in shooters[m, not away]]
        players, last = {p for p, _ in frame}, squad.get((team, year - 1))
        total = math.fsum(x for _, x in frame)
        new = None if last is None else players - last
        share = math.fsum(x for p, x in frame if p in new) / total if new is not None and total else None
        found[at[2], not at[1]] = (team, len(players), None if new is None else len(new), share)
    return found


def assert_turnover(got: list, expected: dict) -> None:
    assert len(got) == len(expected)
    for r in got:
        team, players, newcomers, share = expected[r.match_id, r.is_home]
        assert (r.team, r.players, r.newcomers) == (team, players, newcomers)
        assert r.newcomer_xg_share == (None if share is None else pytest.approx(share, abs=1e-8))


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_squad_turnover_equals_a_plain_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    matches = queries.match_table_of(spark, data_dir).collect()
    shots = queries.shot_events_of(spark, data_dir).select("match_id", "player_id", "h_a", "xG").collect()
    assert_turnover(queries.squad_turnover_form(spark, data_dir).collect(), plain_turnover(matches, shots))


MATCH = (
    "match_id long, date timestamp_ntz, home_team string, away_team string, home_goals long, away_goals long, shots_a long, "
    "shots_h long, shot_xg_sum_a double, shot_xg_sum_h double, shots_on_target_a long, shots_on_target_h long"
)


def test_a_team_that_meets_itself(spark):
    # Three matches at one time, the second one between two sides of the same club.
    days = [datetime(2023, 9, 1), *[datetime(2024, 9, 1)] * 3, datetime(2024, 9, 8)]
    teams = [("A", "B"), ("A", "C"), ("A", "A"), ("B", "A"), ("C", "A")]
    rows = [(i, d, *t, 0, 0, 0, 0, 0.0, 0.0, 0, 0) for i, (d, t) in enumerate(zip(days, teams))]
    shots = [(0, 7, "h", 0.1), (1, 7, "h", 0.2), (2, 8, "h", 0.3), (2, 9, "h", 0.1), (2, 10, "a", None), (3, 9, "a", 0.4), (0, 9, "x", 0.5)]
    matches = spark.createDataFrame(rows, MATCH)
    events = spark.createDataFrame(shots, "match_id long, player_id long, h_a string, xG double")
    expected = plain_turnover(matches.collect(), events.collect())
    assert expected[2, False][1] == 1 and expected[4, False][1:3] == (4, 3)
    for block_size in (1, 2, 100):
        assert_turnover(squad_turnover_form(matches, events, block_size).collect(), expected)
