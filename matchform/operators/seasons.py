"""Season-level tables from the shot feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import match_points, season_of


def team_season_table(matches: DataFrame) -> DataFrame:
    """Per (season, team): played, won, drawn, lost, points, goals and xG for and against.

    Both views of a match come from one ``inline``; the aggregate combines
    map-side, so a team with a huge history is summed in parallel.
    """

    def view(team: str, gf: str, ga: str, xf: str, xa: str):
        return F.struct(
            F.col(team).alias("team"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            F.col(xf).alias("xg_for"),
            F.col(xa).alias("xg_against"),
        )

    rows = matches.select(
        season_of("date").alias("season"),
        F.inline(
            F.array(
                view("home_team", "home_goals", "away_goals", "shot_xg_sum_h", "shot_xg_sum_a"),
                view("away_team", "away_goals", "home_goals", "shot_xg_sum_a", "shot_xg_sum_h"),
            )
        ),
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(gf > ga, 1)).alias("won"),
        F.count(F.when(gf == ga, 1)).alias("drawn"),
        F.count(F.when(gf < ga, 1)).alias("lost"),
        F.sum(match_points(gf, ga)).cast("bigint").alias("points"),
        F.sum(gf).cast("bigint").alias("goals_for"),
        F.sum(ga).cast("bigint").alias("goals_against"),
        F.sum("xg_for").alias("xg_for"),
        F.sum("xg_against").alias("xg_against"),
    )


def outcome_distribution(matches: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per season, and the home share."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    per = matches.groupBy(season_of("date").alias("season")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(hg > ag, 1)).alias("home_wins"),
        F.count(F.when(hg == ag, 1)).alias("draws"),
        F.count(F.when(hg < ag, 1)).alias("away_wins"),
    )
    return per.withColumn("home_share", F.col("home_wins") / F.col("matches"))


def _season_sql(col: str) -> str:
    return f"CAST(CASE WHEN month({col}) >= 7 THEN year({col}) ELSE year({col}) - 1 END AS INTEGER)"


def team_season_table_sql() -> str:
    from matchform.operators.matches import MATCH_TABLE_CTES

    return (
        "WITH"
        + MATCH_TABLE_CTES
        + f""",
rows AS (
  SELECT {_season_sql('date')} AS season, home_team AS team, home_goals AS gf, away_goals AS ga,
         shot_xg_sum_h AS xf, shot_xg_sum_a AS xa FROM match_table
  UNION ALL
  SELECT {_season_sql('date')}, away_team, away_goals, home_goals, shot_xg_sum_a, shot_xg_sum_h FROM match_table
)
SELECT season, team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
       count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
       CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       sum(xf) AS xg_for, sum(xa) AS xg_against
FROM rows GROUP BY season, team
"""
    )


def outcome_distribution_sql() -> str:
    from matchform.operators.matches import MATCH_TABLE_CTES

    return (
        "WITH"
        + MATCH_TABLE_CTES
        + f"""
SELECT {_season_sql('date')} AS season, count(*) AS matches,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       (count(*) FILTER (WHERE home_goals > away_goals)) / count(*) AS home_share
FROM match_table GROUP BY 1
"""
    )


TEAM_SEASON_TABLE_SQL = team_season_table_sql()
OUTCOME_DISTRIBUTION_SQL = outcome_distribution_sql()
