"""Matches with both teams' form attached, and the pre-match feature table.

The home team's form of a match is its form row with ``is_home`` true and
the away team's the row with ``is_home`` false.  Instead of joining the
form rows back to the match table twice, all four scoped rows of a match
(two teams, two scopes) are folded by one aggregate keyed by the match, so
the match plan is never recomputed and the fold needs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import day_code, kickoff_hour, match_outcome
from matchform.operators.form import (
    DEFAULT_WINDOW,
    MATCH_PAYLOAD,
    SCOPE_ALL,
    form_rows,
)
from matchform.operators.ordinal import DEFAULT_BLOCK_SIZE

SIDE_NAMES = {"home": True, "away": False}

# Renaming of a team's form columns when attached to a match.
FORM_AS_MATCH_COLUMNS = [
    ("roll_shots", "roll_shots"),
    ("roll_xg", "roll_xg"),
    ("roll_sot", "roll_sot"),
    ("roll_points", "roll_points"),
    ("roll_goals_against", "roll_goals_conceded"),
    ("roll_goals_for", "roll_goals_scored"),
    ("rest_days", "rest_days"),
]
VENUE_AS_MATCH_COLUMNS = [
    ("roll_points", "venue_points", "roll_points"),
    ("roll_goals_for", "venue_goals_scored", "roll_goals_scored"),
    ("roll_goals_against", "venue_goals_conceded", "roll_goals_conceded"),
]

# The seven means of a side that the model reads, in feature-table order.
SIDE_FEATURES = [
    "roll_xg",
    "roll_points",
    "roll_goals_conceded",
    "roll_goals_scored",
    "venue_points",
    "venue_goals_scored",
    "venue_goals_conceded",
]

FEATURE_COLUMNS = [
    "home_team",
    "away_team",
    *[f"home_{c}" for c in SIDE_FEATURES],
    *[f"away_{c}" for c in SIDE_FEATURES],
    "outcome",
    "rest_days_diff",
    "day_code",
    "hour",
]

# Numeric model inputs of a feature row, in column order.
NUMERIC_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("home_team", "away_team", "outcome")]


def _side_value(side: str, all_scope: bool, col: str) -> Column:
    cond = F.col("is_home") == F.lit(SIDE_NAMES[side])
    cond = cond & ((F.col("scope") == SCOPE_ALL) if all_scope else (F.col("scope") != SCOPE_ALL))
    return F.max(F.when(cond, F.col(col)))


def fold_match_form(rows: DataFrame) -> DataFrame:
    """One row per match from its scoped form rows, with home_/away_ form columns."""
    aggs = []
    for side in SIDE_NAMES:
        aggs += [_side_value(side, True, src).alias(f"{side}_{dst}") for src, dst in FORM_AS_MATCH_COLUMNS]
        aggs += [_side_value(side, False, src).alias(f"_{side}_{dst}") for src, dst, _ in VENUE_AS_MATCH_COLUMNS]
        for stat, name in (("shots", "shots"), ("xg", "shot_xg_sum"), ("sot", "shots_on_target")):
            aggs.append(_side_value(side, True, stat).alias(f"_{side}_{name}"))
    folded = rows.groupBy("match_id", "date", *MATCH_PAYLOAD).agg(*aggs)
    for side in SIDE_NAMES:
        for _, dst, general in VENUE_AS_MATCH_COLUMNS:
            folded = folded.withColumn(f"{side}_{dst}", F.coalesce(F.col(f"_{side}_{dst}"), F.col(f"{side}_{general}")))
    return folded


def match_form_joined(
    matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Every match with both teams' form under home_/away_ names, before the cold-start filter."""
    folded = fold_match_form(form_rows(matches, window, block_size, payload=True))
    side_cols = []
    for side in SIDE_NAMES:
        side_cols += [
            f"{side}_roll_shots",
            f"{side}_roll_xg",
            f"{side}_roll_sot",
            f"{side}_roll_points",
            f"{side}_roll_goals_conceded",
            f"{side}_roll_goals_scored",
            f"{side}_rest_days",
            f"{side}_venue_points",
            f"{side}_venue_goals_scored",
            f"{side}_venue_goals_conceded",
        ]
    return folded.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        F.col("_away_shots").alias("shots_a"),
        F.col("_home_shots").alias("shots_h"),
        F.col("_away_shot_xg_sum").alias("shot_xg_sum_a"),
        F.col("_home_shot_xg_sum").alias("shot_xg_sum_h"),
        F.col("_away_shots_on_target").alias("shots_on_target_a"),
        F.col("_home_shots_on_target").alias("shots_on_target_h"),
        *side_cols,
    )


def has_history(side: str) -> Column:
    return F.col(f"{side}_roll_xg").isNotNull()


def features_from_joined(joined: DataFrame) -> DataFrame:
    """The feature rows (keyed by match_id) of a match-with-form table."""
    qualified = joined.where(has_history("home") & has_history("away"))
    return qualified.select(
        "match_id",
        "home_team",
        "away_team",
        *[f"home_{c}" for c in SIDE_FEATURES],
        *[f"away_{c}" for c in SIDE_FEATURES],
        match_outcome("home_goals", "away_goals").alias("outcome"),
        (F.col("home_rest_days") - F.col("away_rest_days")).cast("bigint").alias("rest_days_diff"),
        day_code("date").alias("day_code"),
        kickoff_hour("date").alias("hour"),
    )


def match_features(
    matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """One row of pre-match features and the result label per match, keyed by match_id.

    Matches in which either team has no earlier match are left out, but
    still count in later histories.
    """
    return features_from_joined(match_form_joined(matches, window, block_size))


def cold_start_matches(
    matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Matches left out of the feature table because a team had no earlier match."""
    joined = match_form_joined(matches, window, block_size)
    return joined.where(~(has_history("home") & has_history("away"))).select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        has_history("home").alias("home_has_history"),
        has_history("away").alias("away_has_history"),
    )


# Reference SQL (DuckDB dialect): the match table joined twice to team form.
def match_form_joined_ctes(window: int = DEFAULT_WINDOW) -> str:
    from matchform.operators.form import team_form_ctes

    def side(s: str, flag: str) -> str:
        return f"""
         {s}.roll_shots AS {s}_roll_shots, {s}.roll_xg AS {s}_roll_xg, {s}.roll_sot AS {s}_roll_sot,
         {s}.roll_points AS {s}_roll_points, {s}.roll_goals_against AS {s}_roll_goals_conceded,
         {s}.roll_goals_for AS {s}_roll_goals_scored, {s}.rest_days AS {s}_rest_days,
         coalesce({s}.roll_venue_points, {s}.roll_points) AS {s}_venue_points,
         coalesce({s}.roll_venue_goals_for, {s}.roll_goals_for) AS {s}_venue_goals_scored,
         coalesce({s}.roll_venue_goals_against, {s}.roll_goals_against) AS {s}_venue_goals_conceded"""

    return (
        team_form_ctes(window)
        + f""",
match_form_joined AS (
  SELECT m.*,{side('home', 'TRUE')},{side('away', 'FALSE')}
  FROM match_table m
  LEFT JOIN team_form home ON home.match_id = m.match_id AND home.is_home
  LEFT JOIN team_form away ON away.match_id = m.match_id AND NOT away.is_home
),
match_features AS (
  SELECT match_id, home_team, away_team,
         home_roll_xg, home_roll_points, home_roll_goals_conceded, home_roll_goals_scored,
         home_venue_points, home_venue_goals_scored, home_venue_goals_conceded,
         away_roll_xg, away_roll_points, away_roll_goals_conceded, away_roll_goals_scored,
         away_venue_points, away_venue_goals_scored, away_venue_goals_conceded,
         CASE WHEN home_goals > away_goals THEN 'home' WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END AS outcome,
         home_rest_days - away_rest_days AS rest_days_diff,
         CAST(isodow(date) - 1 AS INTEGER) AS day_code,
         CAST(hour(date) AS INTEGER) AS hour
  FROM match_form_joined
  WHERE home_roll_xg IS NOT NULL AND away_roll_xg IS NOT NULL
)"""
    )


MATCH_FORM_JOINED_SQL = "WITH" + match_form_joined_ctes() + "\nSELECT * FROM match_form_joined"

MATCH_FEATURES_SQL = "WITH" + match_form_joined_ctes() + "\nSELECT * FROM match_features"

COLD_START_MATCHES_SQL = (
    "WITH"
    + match_form_joined_ctes()
    + """
SELECT match_id, date, home_team, away_team,
       home_roll_xg IS NOT NULL AS home_has_history, away_roll_xg IS NOT NULL AS away_has_history
FROM match_form_joined
WHERE home_roll_xg IS NULL OR away_roll_xg IS NULL
"""
)

FEATURE_JOB_SQL = "WITH" + match_form_joined_ctes() + "\nSELECT * EXCLUDE (match_id) FROM match_features"
