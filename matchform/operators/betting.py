"""Bets at the best closing odds: which ones looked profitable, and what they paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES


def best_odds(closing: DataFrame) -> DataFrame:
    """Per match and outcome, the greatest closing odds and who offers them (the first name by code point, if several)."""
    offers = [
        # The greatest odds are the smallest negative ones, so one minimum also settles ties by name.
        F.min(F.struct((-F.col(f"odds_{c}")).alias("minus_odds"), "bookmaker")).alias(c)
        for c in OUTCOMES
    ]
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("outcome"), (-F.col(c)["minus_odds"]).alias("odds"), F.col(c)["bookmaker"].alias("bookmaker"))
            for c in OUTCOMES
        ]
    )
    return closing.groupBy("match_id").agg(*offers).select("match_id", F.inline(rows))


def looks_profitable(probability: Column, odds: Column) -> Column:
    """True if a unit bet returns more than a unit on average; null without a probability."""
    return F.round(probability * odds, 6) > 1


def by_outcome(probabilities: DataFrame, keys: list[str], name: str) -> DataFrame:
    """One row per outcome instead of three probability columns."""
    rows = F.array(*[F.struct(F.lit(c).alias("outcome"), F.col(f"prob_{c}").alias(name)) for c in OUTCOMES])
    return probabilities.select(*keys, F.inline(rows))


def value_bets(forecasts: DataFrame, closing: DataFrame, results: DataFrame, seasons: DataFrame) -> DataFrame:
    """Every unit bet that looked profitable to a forecaster, settled.

    ``forecasts`` has one row per forecaster and match, ``results`` the ``outcome`` and
    ``seasons`` the ``season`` of a match.  ``payment`` is the odds of a won bet, else 0.
    """
    settled = results.select("match_id", F.col("outcome").alias("result")).join(
        seasons.select("match_id", "season"), "match_id"
    )
    won = F.col("outcome") == F.col("result")
    return (
        by_outcome(forecasts, ["forecaster", "match_id"], "probability")
        .join(best_odds(closing), ["match_id", "outcome"])
        .filter(looks_profitable(F.col("probability"), F.col("odds")))
        .join(settled, "match_id")
        .select(
            "forecaster",
            "season",
            "match_id",
            "outcome",
            "bookmaker",
            "odds",
            F.when(won, F.col("odds")).otherwise(0.0).alias("payment"),
        )
    )


def betting_returns(bets: DataFrame) -> DataFrame:
    """Bets, wins and payments of each forecaster and season."""
    return (
        bets.groupBy("forecaster", "season")
        .agg(
            F.count(F.lit(1)).alias("n_bets"),
            F.count_if(F.col("payment") > 0).alias("n_won"),
            F.sum("payment").alias("paid_out"),
        )
        .withColumn("return_per_unit", F.col("paid_out") / F.col("n_bets"))
    )


def bet_sheet(scores: DataFrame, closing: DataFrame, consensus: DataFrame) -> DataFrame:
    """Three rows per scored match with odds: our chance, the market's, the best offer and whether to take it."""
    expected = F.col("probability") * F.col("odds")
    return (
        by_outcome(scores, ["match_id"], "probability")
        .join(by_outcome(consensus, ["match_id"], "market_probability"), ["match_id", "outcome"])
        .join(best_odds(closing), ["match_id", "outcome"])
        .select(
            "match_id",
            "outcome",
            "probability",
            "market_probability",
            "bookmaker",
            "odds",
            expected.alias("expected_return"),
            looks_profitable(F.col("probability"), F.col("odds")).alias("bet"),
        )
    )


def _value_bet_returns_sql() -> str:
    from matchform.operators.market import closing_odds_ctes
    from matchform.operators.matches import MATCH_TABLE_CTES

    bets = "\n  UNION ALL ".join(
        f"""SELECT forecaster, match_id, '{c}' AS x, prob_{c} AS p, best_{c} AS odds
  FROM latest_forecast JOIN best USING (match_id)"""
        for c in OUTCOMES
    )
    return f"""WITH{closing_odds_ctes()},{MATCH_TABLE_CTES},
latest_forecast AS (
  SELECT f.* FROM match_forecasts f JOIN latest_fixture k ON k.match_id = f.match_id
  WHERE f.issued_at <= k.kickoff
  QUALIFY row_number() OVER (PARTITION BY f.forecaster, f.match_id ORDER BY f.issued_at DESC, f.forecast_id DESC) = 1
),
best AS (
  SELECT match_id, max(odds_away) AS best_away, max(odds_draw) AS best_draw, max(odds_home) AS best_home
  FROM closing_odds GROUP BY match_id
),
bets AS (
  {bets}
),
settled AS (
  SELECT forecaster, CAST(year(date) - CASE WHEN month(date) >= 7 THEN 0 ELSE 1 END AS INTEGER) AS season,
         CASE WHEN x = CASE WHEN home_goals > away_goals THEN 'home' WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END
              THEN odds ELSE 0 END AS payment
  FROM bets JOIN match_table USING (match_id) WHERE round(p * odds, 6) > 1
)
SELECT forecaster, season, count(*) AS n_bets, count(*) FILTER (WHERE payment > 0) AS n_won,
       sum(payment) AS paid_out, sum(payment) / count(*) AS return_per_unit
FROM settled GROUP BY forecaster, season
"""


# Reference SQL (DuckDB dialect).
VALUE_BET_RETURNS_SQL = _value_bet_returns_sql()
