"""Final tables of leagues still being played: expected points and title chances.

A team's final points depend on its rivals' through the matches they play each other,
so the remaining matches of a league season are played out many times and the titles
counted.  Runs are cut into blocks that Spark spreads over tasks.  A task reads its
league season's matches as a stream and holds one row of points per team, so its memory
does not grow with the number of matches.  Draws depend only on the match and the block:
reruns agree, whatever the order of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES, match_outcome, match_points
from matchform.operators.fixtures import latest_fixture_state
from matchform.session import materialize

LEAGUE_SEASON = ["competition_id", "season"]

# 12,000 runs: a chance's standard error is at most 0.005.
BLOCKS = 12
RUNS_PER_BLOCK = 1000


def league_matches(fixtures: DataFrame, competitions: DataFrame) -> DataFrame:
    """Played matches with a score and scheduled ones, of all league seasons."""
    leagues = competitions.filter("kind = 'league'").select("competition_id").distinct()
    settled = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return (
        latest_fixture_state(fixtures)
        .filter(F.col("season").isNotNull())
        .filter(((F.col("status") == "played") & settled) | (F.col("status") == "scheduled"))
        .join(leagues, "competition_id", "left_semi")
        .select("match_id", *LEAGUE_SEASON, "home_team", "away_team", "status", "home_goals", "away_goals")
    )


def mean_forecasts(forecasts: DataFrame) -> DataFrame:
    """Per match, the forecasters' mean chances, each forecast scaled to a sum of 1."""
    total = sum(F.col(f"prob_{c}") for c in OUTCOMES)
    return (
        forecasts.withColumn("_total", total)
        .filter("_total <> 0 and not isnan(_total)")
        .groupBy("match_id")
        .agg(*[F.avg(F.col(f"prob_{c}") / F.col("_total")).alias(f"prob_{c}") for c in OUTCOMES])
    )


def _outcome_shares(played: DataFrame) -> DataFrame:
    """One row: the shares of the three outcomes, or a third each without any match."""
    outcome = match_outcome("home_goals", "away_goals")
    return played.agg(
        F.struct(*[F.coalesce(F.avg((outcome == c).cast("double")), F.lit(1 / 3)).alias(c) for c in OUTCOMES]).alias("shares")
    )


def _points_so_far(matches: DataFrame) -> DataFrame:
    """One row per team of a league season, with played matches, points and what it can expect to add."""

    def side(team: str, own: str, other: str, win: str) -> Column:
        return F.struct(
            F.col(team).alias("team"),
            F.when(F.col("status") == "played", match_points(own, other)).alias("points"),
            F.when(F.col("status") == "scheduled", 3 * F.col(f"prob_{win}") + F.col("prob_draw")).alias("expected"),
        )

    sides = F.array(
        side("home_team", "home_goals", "away_goals", "home"), side("away_team", "away_goals", "home_goals", "away")
    )
    return (
        matches.select(*LEAGUE_SEASON, F.inline(sides))
        .groupBy(*LEAGUE_SEASON, "team")
        .agg(
            F.count("points").alias("played"),
            F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
            F.coalesce(F.sum("expected"), F.lit(0.0)).alias("to_come"),
        )
    )


def _count_titles(key: tuple, parts: Iterator[pd.DataFrame], runs: int) -> Iterator[pd.DataFrame]:
    """Plays out one block of runs; rows without an away team carry a team's points so far."""
    tables: dict[str, np.ndarray] = {}

    def add(team: str, points: np.ndarray | int) -> None:
        if team not in tables:
            tables[team] = np.zeros(runs, dtype=np.int32)
        tables[team] += points

    for part in parts:
        for row in part.itertuples(index=False):
            if row.away_team is None:
                add(row.home_team, int(row.points))
                continue
            draw = np.random.default_rng(row.seed & (2**63 - 1)).random(runs)
            home = draw < row.prob_home
            away = draw >= row.prob_home + row.prob_draw
            level = ~home & ~away
            add(row.home_team, 3 * home + level)
            add(row.away_team, 3 * away + level)

    top = np.full(runs, -1, dtype=np.int32)
    for points in tables.values():
        np.maximum(top, points, out=top)
    winners = sum((points == top).astype(np.int32) for points in tables.values())
    titles = [float(((points == top) / winners).sum()) for points in tables.values()]
    yield pd.DataFrame({"competition_id": key[0], "season": key[1], "team": list(tables), "titles": titles})


def league_title_chances(
    fixtures: DataFrame,
    competitions: DataFrame,
    forecasts: DataFrame,
    blocks: int = BLOCKS,
    runs_per_block: int = RUNS_PER_BLOCK,
) -> DataFrame:
    """Expected final points and chance of the title, per team of every league season with matches to come.

    ``forecasts`` holds one row per forecaster and match.  A match nobody forecast gets the
    shares of home wins, draws and away wins among all played league matches.  Teams level
    at the top share the title.
    """
    matches = materialize(league_matches(fixtures, competitions), "league-matches")
    played, to_come = matches.filter("status = 'played'"), matches.filter("status = 'scheduled'")
    open_seasons = to_come.select(*LEAGUE_SEASON).distinct()
    usual = _outcome_shares(played).first()["shares"]
    chances = to_come.join(mean_forecasts(forecasts), "match_id", "left").fillna(
        {f"prob_{c}": usual[c] for c in OUTCOMES}
    )
    no_chance = [F.lit(None).cast("double").alias(f"prob_{c}") for c in OUTCOMES]
    current = played.join(open_seasons, LEAGUE_SEASON, "left_semi").select("*", *no_chance)
    table = materialize(_points_so_far(current.unionByName(chances)), "league-tables")

    # One copy of a league season's table and remaining matches for every block of runs.
    entries = table.select(*LEAGUE_SEASON, F.col("team").alias("home_team"), "points").unionByName(
        chances.select(*LEAGUE_SEASON, "match_id", "home_team", "away_team", "prob_home", "prob_draw"),
        allowMissingColumns=True,
    )
    copies = entries.withColumn("block", F.explode(F.sequence(F.lit(1), F.lit(blocks)))).withColumn(
        "seed", F.xxhash64("match_id", "block")
    )

    def count_titles(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _count_titles(key, parts, runs_per_block)

    titles = (
        copies.groupBy(*LEAGUE_SEASON, "block")
        .applyInPandas(count_titles, "competition_id long, season int, team string, titles double")
        .groupBy(*LEAGUE_SEASON, "team")
        .agg((F.sum("titles") / (blocks * runs_per_block)).alias("title_chance"))
    )
    return table.join(titles, [*LEAGUE_SEASON, "team"]).select(
        *LEAGUE_SEASON,
        "team",
        "played",
        "points",
        (F.col("points") + F.col("to_come")).alias("expected_points"),
        "title_chance",
    )
