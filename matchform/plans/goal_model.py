"""Ratings of every team's attack and defence, and the goals they lead us to expect.

Home goals are Poisson with mean ``exp(level + home + attack of the home team - defence of
the away team)``, away goals likewise without ``home``.  Matches are first summed up per
pair of teams, which loses nothing.  Newton steps then find the ratings: tasks add up what
their pairs say about each team, and only numbers per team, the size of the model, reach
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

HALF_LIFE_DAYS = 365
MICROSECONDS_A_DAY = 86_400_000_000
NEWTON_STEPS, SOLVER_STEPS = 30, 200
# Largest slope of the likelihood, per unit of weight, that counts as flat.
FLAT = 1e-9


def pair_sums(matches: DataFrame, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Weight and weighted goals per home and away team; a match loses half its weight each ``half_life`` days."""
    newest = F.lit(matches.agg(F.max("date")).first()[0]).cast("timestamp_ntz")
    age = F.timestamp_diff("MICROSECOND", F.col("date"), newest) / MICROSECONDS_A_DAY
    weighted = matches.withColumn("weight", F.pow(F.lit(0.5), age / half_life))
    return weighted.groupBy("home_team", "away_team").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("home_goals")).alias("home_goals"),
        F.sum(F.col("weight") * F.col("away_goals")).alias("away_goals"),
    )


class _Pairs:
    """Sums over all pairs.  A vector holds level, home, then all attacks and all defences."""

    def __init__(self, pairs: DataFrame, teams: int) -> None:
        self.pairs, self.teams = pairs, teams

    def _total(self, value) -> np.ndarray:
        """Adds up ``value(table, home, away)``: what each pair says of its home goals and its away goals."""
        teams = self.teams

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(2 + 2 * teams)
            for batch in batches:
                t = {c: batch[c].to_numpy() for c in batch.schema.names}
                home, away = t["home"], t["away"]
                of_home, of_away = value(t, home, away)
                sums[0] += of_home.sum() + of_away.sum()
                sums[1] += of_home.sum()
                sums[2 : 2 + teams] += np.bincount(home, of_home, teams) + np.bincount(away, of_away, teams)
                sums[2 + teams :] -= np.bincount(away, of_home, teams) + np.bincount(home, of_away, teams)
            yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

        parts = self.pairs.mapInArrow(add_up, "sums binary").collect()
        return sum((np.frombuffer(p[0]) for p in parts), np.zeros(2 + 2 * teams))

    def _means(self, x: np.ndarray):
        teams = self.teams

        def along(home: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            attack, defence = x[2 : 2 + teams], x[2 + teams :]
            return x[0] + x[1] + attack[home] - defence[away], x[0] + attack[away] - defence[home]

        return along

    def slope(self, x: np.ndarray) -> np.ndarray:
        along = self._means(x)

        def value(t, home, away):
            of_home, of_away = along(home, away)
            return t["home_goals"] - t["weight"] * np.exp(of_home), t["away_goals"] - t["weight"] * np.exp(of_away)

        return self._total(value) - _only_ratings(x)

    def bend(self, x: np.ndarray, step: np.ndarray) -> np.ndarray:
        """How much the slope falls along ``step``."""
        at, along = self._means(x), self._means(step)

        def value(t, home, away):
            means, steps = at(home, away), along(home, away)
            return tuple(t["weight"] * np.exp(m) * s for m, s in zip(means, steps))

        return self._total(value) + _only_ratings(step)


def _only_ratings(x: np.ndarray) -> np.ndarray:
    return np.concatenate(([0.0, 0.0], x[2:]))


def _newton_step(pairs: _Pairs, x: np.ndarray, slope: np.ndarray, scale: np.ndarray, precision: float) -> np.ndarray:
    """Solves bend(step) = slope by conjugate gradients, each number scaled by its goals."""
    step, left = np.zeros_like(x), slope.copy()
    scaled = left / scale
    direction, size = scaled, left @ scaled
    goal = size * precision**2
    for _ in range(SOLVER_STEPS):
        if size <= goal or size == 0:
            break
        bent = pairs.bend(x, direction)
        length = size / (direction @ bent)
        step, left = step + length * direction, left - length * bent
        scaled = left / scale
        size, before = left @ scaled, size
        direction = scaled + size / before * direction
    return step


def fit_ratings(matches: DataFrame) -> tuple[float, float, DataFrame]:
    """``level``, ``home`` and the table of every team's ``attack`` and ``defence``.

    They maximise the weighted likelihood of all scores less half the sum of squared
    ratings.  Without a match, level and home are 0.
    """
    spark = matches.sparkSession
    schema = "team string, attack double, defence double"
    sums = materialize(pair_sums(matches), "team-pairs")
    both = sums.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    names = sorted(r.team for r in both.collect())
    if not names:
        return 0.0, 0.0, spark.createDataFrame([], schema)
    number = spark.createDataFrame(list(enumerate(names)), "number long, team string")
    numbered = sums.join(number.toDF("home", "home_team"), "home_team").join(number.toDF("away", "away_team"), "away_team")
    numbered = numbered.select("home", "away", "weight", "home_goals", "away_goals")
    pairs = _Pairs(materialize(numbered, "numbered-pairs"), len(names))

    weight, home_goals, away_goals = sums.agg(F.sum("weight"), F.sum("home_goals"), F.sum("away_goals")).first()
    x = np.zeros(2 + 2 * len(names))
    # A side that never scored has no likeliest level; a very low one stands for it.
    x[0] = np.log(max(away_goals / weight, 1e-9))
    x[1] = np.log(max(home_goals / weight, 1e-9)) - x[0]
    for _ in range(NEWTON_STEPS):
        slope = pairs.slope(x)
        steepness = np.abs(slope).max() / max(weight, 1.0)
        if steepness < FLAT:
            break
        scale = np.abs(pairs._total(_scales(pairs._means(x)))) + _only_ratings(np.ones_like(x)) + 1e-12
        step = _newton_step(pairs, x, slope, scale, min(0.01, max(steepness, 1e-6)))
        # Longer steps could overshoot, as means grow exponentially.
        x = x + step / max(1.0, np.abs(step).max())
    attack, defence = x[2 : 2 + len(names)].tolist(), x[2 + len(names) :].tolist()
    return float(x[0]), float(x[1]), materialize(spark.createDataFrame(list(zip(names, attack, defence)), schema), "team-ratings")


def _scales(along):
    return lambda t, home, away: tuple(t["weight"] * np.exp(m) for m in along(home, away))


def score_chances(home_mean: np.ndarray, away_mean: np.ndarray) -> np.ndarray:
    """Chances that the away side scores more, both as many, and the home side more."""
    found = np.empty((len(home_mean), 3))
    for i, means in enumerate(zip(home_mean, away_mean)):
        most = max(means)
        goals = np.arange(int(most + 12 * np.sqrt(most)) + 40)
        log_factorial = np.concatenate(([0.0], np.cumsum(np.log(goals[1:]))))
        home, away = (np.exp(goals * np.log(max(m, 1e-300)) - m - log_factorial) for m in means)
        fewer = lambda p: np.concatenate(([0.0], np.cumsum(p)[:-1]))
        found[i] = away @ fewer(home), home @ away, home @ fewer(away)
    return found / found.sum(axis=1, keepdims=True)


def goal_forecasts(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Expected goals and outcome chances of each fixture, from the scores of all past matches.

    A team without a past match has attack and defence 0.
    """
    level, home, ratings = fit_ratings(matches)

    def rated(side: str) -> DataFrame:
        return ratings.toDF(f"{side}_team", f"{side}_attack", f"{side}_defence")

    sides = fixtures.select("match_id", "home_team", "away_team").join(rated("home"), "home_team", "left")
    sides = sides.join(rated("away"), "away_team", "left").na.fill(0.0)

    @F.pandas_udf("away double, draw double, home double")
    def chances(home_mean: pd.Series, away_mean: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(score_chances(home_mean.to_numpy(), away_mean.to_numpy()), columns=["away", "draw", "home"])

    expected = sides.select(
        "match_id",
        "home_team",
        "away_team",
        F.exp(F.lit(level + home) + F.col("home_attack") - F.col("away_defence")).alias("expected_home_goals"),
        F.exp(F.lit(level) + F.col("away_attack") - F.col("home_defence")).alias("expected_away_goals"),
    )
    chance = chances.asNondeterministic()("expected_home_goals", "expected_away_goals").alias("chance")
    return expected.select("*", chance).select(
        *expected.columns, *[F.col(f"chance.{c}").alias(f"prob_{c}") for c in ("away", "draw", "home")]
    )
