"""Scalar column expressions of the football domain.

All of them are built from Spark's native expressions, so they take part in
whole-stage code generation and need no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class labels in alphabetical order; this is also the order of the model's
# probability columns and the tie-break order of a pick.
OUTCOMES = ["away", "draw", "home"]

# Shot results that count as on target.
ON_TARGET_RESULTS = ["Goal", "SavedShot", "ShotOnPost"]

# Rest assumed before a team's first known match.
FIRST_MATCH_REST_DAYS = 7


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_points(goals_for: Column | str, goals_against: Column | str) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, F.lit(3)).when(gf == ga, F.lit(1)).otherwise(F.lit(0))


def match_outcome(home_goals: Column | str, away_goals: Column | str) -> Column:
    """Result label of a match from its score: home, draw or away."""
    hg, ag = _col(home_goals), _col(away_goals)
    return F.when(hg > ag, F.lit("home")).when(hg == ag, F.lit("draw")).otherwise(F.lit("away"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Complete 24-hour periods from ``start`` to ``end`` (23 h 59 min is 0 days)."""
    return F.timestamp_diff("DAY", _col(start), _col(end)).cast("bigint")


def day_code(ts: Column | str) -> Column:
    """Day of the week, Monday 0 to Sunday 6."""
    return F.weekday(_col(ts)).cast("int")


def kickoff_hour(ts: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def season_of(ts: Column | str) -> Column:
    """Season of a kick-off: seasons run July to June and are named by their first year."""
    t = _col(ts)
    return F.when(F.month(t) >= 7, F.year(t)).otherwise(F.year(t) - 1).cast("int")
