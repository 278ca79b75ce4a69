"""Recalibration, key players, feature drift and season backtests against plain versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators import drift, key_players, recalibration

CLASSES = ["away", "draw", "home"]
CUT = datetime(2025, 7, 1)


def least_squares_curve(pairs):
    """Non-decreasing fit at each distinct p, by the max-min formula."""
    ps = sorted({p for p, _ in pairs})
    n = [sum(1 for q, _ in pairs if q == p) for p in ps]
    hits = [sum(h for q, h in pairs if q == p) for p in ps]
    size = len(ps)
    mean = lambda a, b: sum(hits[a : b + 1]) / sum(n[a : b + 1])
    return ps, [max(min(mean(a, b) for b in range(i, size)) for a in range(i + 1)) for i in range(size)]


@pytest.fixture(scope="module")
def made_up_forecasts():
    """Forecasts made up for the test: one learner, one constant forecaster, one without a past."""
    rng = np.random.default_rng(11)
    rows, number = [], 0
    for match in range(160):
        issued = CUT + timedelta(days=match - 120)
        for name in ("learner", "constant") + (("newcomer",) if match >= 120 else ()):
            number += 1
            p = rng.integers(0, 21, 3) / 20 if name == "learner" else np.array([0.25, 0.25, 0.5])
            rows.append((number, match, name, issued, *[float(x) for x in p], str(rng.choice(CLASSES, p=[0.3, 0.2, 0.5]))))
    rows.append((number + 1, 150, "learner", CUT, None, 0.5, 0.5, "home"))
    rows.append((number + 2, 150, "learner", CUT, -0.1, 1.3, 0.05, "home"))
    return rows


@pytest.mark.parametrize("block_size", [4, 32768])
def test_recalibration_equals_a_plain_fit(spark, made_up_forecasts, block_size):
    schema = "forecast_id long, match_id long, forecaster string, issued_at timestamp_ntz, prob_away double, prob_draw double, prob_home double, true_outcome string"
    scored = spark.createDataFrame(made_up_forecasts, schema)
    kickoffs = scored.select("match_id", F.col("issued_at").alias("date")).distinct()
    usable = scored.filter("prob_away is not null and prob_away + prob_draw + prob_home > 0")
    got = recalibration.recalibrated_forecasts(scored.drop("true_outcome"), usable, kickoffs, CUT, block_size).collect()

    curves = {}
    for name in ("learner", "constant"):
        past = [r for r in made_up_forecasts if r[2] == name and r[3] < CUT and sum(r[4:7]) > 0]
        for i, c in enumerate(CLASSES):
            curves[name, c] = least_squares_curve([(r[4 + i], int(r[7] == c)) for r in past])
    want = {}
    for r in made_up_forecasts:
        if r[3] >= CUT and r[2] != "newcomer" and None not in r[4:7] and sum(r[4:7]) > 0:
            values = [np.interp(r[4 + i], *curves[r[2], c]) for i, c in enumerate(CLASSES)]
            base = values if sum(values) > 0 else r[4:7]
            want[r[0]] = [v / sum(base) for v in base]
    assert {r["forecast_id"] for r in got} == set(want)
    for r in got:
        assert np.allclose([r["prob_away"], r["prob_draw"], r["prob_home"]], want[r["forecast_id"]], atol=1e-12)


def test_key_players_equal_a_plain_walk(spark, sf001):
    table = queries.match_table_of(spark, sf001)
    shots = queries.shot_events_of(spark, sf001)
    threat = defaultdict(lambda: defaultdict(float))
    for r in shots.filter("match_id is not null and player_id is not null and h_a in ('h', 'a')").collect():
        xg = r["xG"] if r["xG"] is not None and not math.isnan(r["xG"]) else 0.0
        threat[r["match_id"], r["h_a"] == "h"][r["player_id"]] += xg
    timelines = defaultdict(list)
    for r in table.collect():
        timelines[r["home_team"]].append((r["date"], 0, r["match_id"]))
        timelines[r["away_team"]].append((r["date"], 1, r["match_id"]))
    want = {}
    for window in (25, 3):
        for team, rows in timelines.items():
            rows.sort()
            sides = [(match, away == 0) for _, away, match in rows]
            for i, key in enumerate(sides):
                sums, last = defaultdict(float), {}
                for j in range(max(0, i - window), i):
                    for player, xg in threat.get(sides[j], {}).items():
                        sums[player] += xg
                        last[player] = j
                if not sums:
                    want[key] = (team, None, None, None)
                    continue
                top = min(sums, key=lambda p: (-round(sums[p], 8), p))
                total = sum(sums.values())
                want[key] = (team, top, round(sums[top], 8) / total if total else None, i - 1 - last[top])
        got = key_players.key_player_form(table, shots, window, block_size=40).collect()
        assert len(got) == len(want)
        for r in got:
            team, top, share, missed = want[r["match_id"], r["is_home"]]
            assert (r["team"], r["key_player_id"], r["matches_missed"]) == (team, top, missed)
            assert r["xg_share"] == share or math.isclose(r["xg_share"], share, rel_tol=1e-7)


@pytest.mark.parametrize("block_size", [5, 32768])
def test_drift_equals_a_plain_comparison(spark, block_size):
    rng = np.random.default_rng(2)
    rows = [(2015 + int(s), f, float(v)) for f in ("a", "b") for s, v in zip(rng.integers(0, 4, 200), rng.integers(0, 30, 200))]
    rows += [(2015 + s, "same", 0.1) for s in range(3) for _ in range(4)] + [(2019, "a", 7.5)]
    values = spark.createDataFrame(rows, "season int, feature string, value double")
    got = {(r["season"], r["feature"]): r for r in drift.feature_drift(values, block_size).collect()}
    assert set(got) == {(s, f) for s, f, _ in rows}
    for (season, feature), r in got.items():
        mine = np.array([v for s, f, v in rows if f == feature and s == season])
        pool = np.array([v for s, f, v in rows if f == feature and s < season])
        assert r["count"] == len(mine) and r["train_count"] == len(pool)
        assert math.isclose(r["q25"], np.quantile(mine, 0.25))
        if not len(pool):
            assert r["train_mean"] is r["train_stddev"] is r["ks"] is None
            continue
        ks = max(abs((mine <= v).mean() - (pool <= v).mean()) for v in np.concatenate([mine, pool]))
        assert math.isclose(r["ks"], ks, abs_tol=1e-12)
        assert math.isclose(r["train_mean"], pool.mean(), rel_tol=1e-9)
        assert math.isclose(r["train_stddev"], pool.std(ddof=1), rel_tol=1e-9, abs_tol=1e-12)
    empty = drift.feature_drift(values.limit(0), block_size)
    assert empty.count() == 0 and empty.columns[-4:] == ["train_count", "train_mean", "train_stddev", "ks"]
