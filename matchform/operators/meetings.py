"""Previous meetings of the two teams of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.matches import MATCH_TABLE_CTES

TOTALS = ["meetings", "first_wins", "second_wins", "draws", "first_goals", "second_goals"]


def head_to_head_form(matches: DataFrame) -> DataFrame:
    """Results and goals of all earlier meetings of a match's teams, seen from this match's sides.

    ``matches`` is the match table.  Matches of the same kick-off do not count.
    Without an earlier meeting the counts are 0 and ``last_meeting`` is NULL.
    Meetings are first added up per pair and kick-off, so the running totals
    see one row for each.
    """
    as_listed = F.col("home_team") <= F.col("away_team")
    home, away = F.col("home_goals"), F.col("away_goals")
    sided = matches.select(
        "match_id", "home_team", "away_team", "date",
        as_listed.alias("as_listed"),
        F.least("home_team", "away_team").alias("first"),
        F.greatest("home_team", "away_team").alias("second"),
        F.when(as_listed, home).otherwise(away).alias("first_scored"),
        F.when(as_listed, away).otherwise(home).alias("second_scored"),
    )
    pair = ["first", "second"]
    by_date = sided.groupBy(*pair, "date").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if(F.col("first_scored") > F.col("second_scored")).alias("first_wins"),
        F.count_if(F.col("first_scored") < F.col("second_scored")).alias("second_wins"),
        F.count_if(F.col("first_scored") == F.col("second_scored")).alias("draws"),
        F.sum("first_scored").alias("first_goals"),
        F.sum("second_scored").alias("second_goals"),
    )
    earlier = Window.partitionBy(*pair).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = by_date.select(
        *pair, "date",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("bigint").alias(c) for c in TOTALS],
        F.max("date").over(earlier).alias("last_meeting"),
    )

    def own(ours: str, theirs: str, name: str):
        return F.when(F.col("as_listed"), F.col(ours)).otherwise(F.col(theirs)).alias(name)

    return sided.join(before, [*pair, "date"]).select(
        "match_id", "home_team", "away_team", "meetings",
        own("first_wins", "second_wins", "home_wins"),
        "draws",
        own("second_wins", "first_wins", "away_wins"),
        own("first_goals", "second_goals", "home_goals"),
        own("second_goals", "first_goals", "away_goals"),
        "last_meeting",
    )


# Reference SQL (DuckDB dialect).
HEAD_TO_HEAD_FORM_SQL = f"""
WITH {MATCH_TABLE_CTES},
m AS (SELECT match_id, date, home_team, away_team, home_goals, away_goals FROM match_table),
seen AS (
  SELECT match_id, date, home_team AS us, away_team AS them, home_goals AS ours, away_goals AS theirs FROM m
  UNION ALL
  SELECT match_id, date, away_team, home_team, away_goals, home_goals FROM m WHERE home_team <> away_team
)
SELECT m.match_id, m.home_team, m.away_team, count(s.match_id) AS meetings,
       count(*) FILTER (WHERE s.ours > s.theirs) AS home_wins, count(*) FILTER (WHERE s.ours = s.theirs) AS draws,
       count(*) FILTER (WHERE s.ours < s.theirs) AS away_wins,
       CAST(coalesce(sum(s.ours), 0) AS BIGINT) AS home_goals, CAST(coalesce(sum(s.theirs), 0) AS BIGINT) AS away_goals,
       max(s.date) AS last_meeting
FROM m LEFT JOIN seen s ON s.us = m.home_team AND s.them = m.away_team AND s.date < m.date
GROUP BY m.match_id, m.home_team, m.away_team
"""
