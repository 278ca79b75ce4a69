"""Betting-market views: margin-free probabilities, closing odds, consensus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.fixtures import kickoffs

ODDS_COLUMNS = ["odds_home", "odds_draw", "odds_away"]


def valid_odds() -> Column:
    """Three decimal odds present and above 1 (0 and other values are invalid)."""
    return F.col("odds_home").isNotNull() & F.col("odds_draw").isNotNull() & F.col("odds_away").isNotNull() & (
        F.col("odds_home") > 1
    ) & (F.col("odds_draw") > 1) & (F.col("odds_away") > 1)


def _implied_columns() -> list[Column]:
    r_home, r_draw, r_away = (F.lit(1.0) / F.col(c) for c in ODDS_COLUMNS)
    total = r_home + r_draw + r_away
    return [
        (r_home / total).alias("p_home"),
        (r_draw / total).alias("p_draw"),
        (r_away / total).alias("p_away"),
        (total - F.lit(1.0)).alias("overround"),
    ]


def implied_probabilities(odds: DataFrame) -> DataFrame:
    """Each valid snapshot as outcome probabilities with the margin removed, plus the margin."""
    return odds.where(valid_odds()).select("odds_id", "match_id", "bookmaker", "captured_at", *_implied_columns())


def latest_snapshot(odds: DataFrame) -> DataFrame:
    """Per (match_id, bookmaker), the snapshot with the greatest captured_at, ties to the greatest odds_id."""
    latest = odds.groupBy("match_id", "bookmaker").agg(
        F.max(F.struct("captured_at", "odds_id", *ODDS_COLUMNS)).alias("_v")
    )
    return latest.select(
        "match_id",
        "bookmaker",
        F.col("_v.odds_id").alias("odds_id"),
        F.col("_v.captured_at").alias("captured_at"),
        *[F.col(f"_v.{c}").alias(c) for c in ODDS_COLUMNS],
    )


def closing_odds(odds: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each bookmaker's last valid snapshot captured no later than the match's kick-off."""
    ko = kickoffs(fixtures).select("match_id", "kickoff")
    pre = odds.where(valid_odds()).join(ko, "match_id").where(F.col("captured_at") <= F.col("kickoff"))
    return latest_snapshot(pre.drop("kickoff"))


def market_consensus(closing: DataFrame) -> DataFrame:
    """Margin-free closing probabilities averaged over a match's bookmakers."""
    implied = closing.select("match_id", "bookmaker", *_implied_columns())
    return implied.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_bookmakers"),
        F.avg("p_away").alias("prob_away"),
        F.avg("p_draw").alias("prob_draw"),
        F.avg("p_home").alias("prob_home"),
    )


# Reference SQL (DuckDB dialect).
IMPLIED_PROBABILITIES_SQL = """
SELECT odds_id, match_id, bookmaker, captured_at,
       (1 / odds_home) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_home,
       (1 / odds_draw) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_draw,
       (1 / odds_away) / (1 / odds_home + 1 / odds_draw + 1 / odds_away) AS p_away,
       (1 / odds_home + 1 / odds_draw + 1 / odds_away) - 1 AS overround
FROM bookmaker_odds
WHERE odds_home > 1 AND odds_draw > 1 AND odds_away > 1
"""


def closing_odds_ctes() -> str:
    from matchform.operators.fixtures import LATEST_FIXTURE_CTE

    return (
        LATEST_FIXTURE_CTE
        + """,
closing_odds AS (
  SELECT match_id, bookmaker, odds_id, captured_at, odds_home, odds_draw, odds_away FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.match_id, o.bookmaker ORDER BY o.captured_at DESC, o.odds_id DESC) AS rn
    FROM bookmaker_odds o JOIN latest_fixture f ON f.match_id = o.match_id
    WHERE o.odds_home > 1 AND o.odds_draw > 1 AND o.odds_away > 1 AND o.captured_at <= f.kickoff)
  WHERE rn = 1
),
market_consensus AS (
  SELECT match_id, count(*) AS n_bookmakers,
         avg((1 / odds_away) / (1 / odds_home + 1 / odds_draw + 1 / odds_away)) AS prob_away,
         avg((1 / odds_draw) / (1 / odds_home + 1 / odds_draw + 1 / odds_away)) AS prob_draw,
         avg((1 / odds_home) / (1 / odds_home + 1 / odds_draw + 1 / odds_away)) AS prob_home
  FROM closing_odds GROUP BY match_id
)"""
    )


CLOSING_ODDS_SQL = "WITH" + closing_odds_ctes() + "\nSELECT * FROM closing_odds"
MARKET_CONSENSUS_SQL = "WITH" + closing_odds_ctes() + "\nSELECT * FROM market_consensus"

LATEST_ODDS_SQL = """
SELECT match_id, bookmaker, odds_id, captured_at, odds_home, odds_draw, odds_away FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, bookmaker ORDER BY captured_at DESC, odds_id DESC) AS rn
  FROM bookmaker_odds)
WHERE rn = 1
"""
