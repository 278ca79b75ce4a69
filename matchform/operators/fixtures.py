"""Fixture feed: the latest published version of each match, and checks of
the shot feed against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.matches import MATCH_TABLE_CTES
from matchform.session import in_bounded_tasks

FIXTURE_COLUMNS = [
    "match_id",
    "competition_id",
    "season",
    "matchday",
    "kickoff",
    "home_team",
    "away_team",
    "status",
    "home_goals",
    "away_goals",
    "venue",
    "updated_at",
]


def upsert_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges fixture rows into a state keyed by match_id; the newest version wins.

    The winner is the greatest ``struct(updated_at, <other columns>)``, a
    total order over row content, so repeated rows, replays of old versions
    and any batching or arrival order give the same final state.
    """
    rows = batch.select(*FIXTURE_COLUMNS)
    if state is not None:
        rows = state.select(*FIXTURE_COLUMNS).unionByName(rows)
    others = [c for c in FIXTURE_COLUMNS if c not in ("match_id", "updated_at")]
    latest = rows.groupBy("match_id").agg(F.max(F.struct("updated_at", *others)).alias("_v"))
    return latest.select("match_id", *[F.col(f"_v.{c}").alias(c) for c in FIXTURE_COLUMNS if c != "match_id"]).select(
        *FIXTURE_COLUMNS
    )


def latest_fixture_state(fixtures: DataFrame) -> DataFrame:
    """One row per match: its latest published version."""
    return upsert_latest(None, in_bounded_tasks(fixtures, "match_id"))


def kickoffs(fixtures: DataFrame) -> DataFrame:
    """Kick-off of each match as of its latest fixture version."""
    return latest_fixture_state(fixtures).select("match_id", "kickoff", "status")


def played(fixtures: DataFrame) -> DataFrame:
    return latest_fixture_state(fixtures).where(F.col("status") == "played")


def shot_coverage_gaps(fixtures: DataFrame, shots: DataFrame) -> DataFrame:
    """Played matches without shot rows, and shot match ids the fixture feed lacks."""
    shot_ids = shots.where(F.col("match_id").isNotNull()).select("match_id").distinct()
    fixture_ids = fixtures.select("match_id").distinct()
    no_shots = played(fixtures).select("match_id").join(shot_ids, "match_id", "left_anti")
    no_fixture = shot_ids.join(fixture_ids, "match_id", "left_anti")
    return no_shots.withColumn("gap", F.lit("no_shots")).unionByName(no_fixture.withColumn("gap", F.lit("no_fixture")))


def fixture_score_mismatches(fixtures: DataFrame, attributes: DataFrame) -> DataFrame:
    """Played matches whose official score differs from the shot feed's (a null official score differs)."""
    fx = played(fixtures).select(
        "match_id", F.col("home_goals").alias("fixture_home_goals"), F.col("away_goals").alias("fixture_away_goals")
    )
    feed = attributes.select(
        "match_id", F.col("home_goals").alias("feed_home_goals"), F.col("away_goals").alias("feed_away_goals")
    )
    same = F.col("fixture_home_goals").eqNullSafe(F.col("feed_home_goals")) & F.col("fixture_away_goals").eqNullSafe(
        F.col("feed_away_goals")
    )
    return fx.join(feed, "match_id").where(~same)


def competition_outcome_rates(fixtures: DataFrame, competitions: DataFrame) -> DataFrame:
    """Results and goals per competition from the official scores of played matches.

    The competition list is a fixed reference table (tens of rows), so it is
    broadcast.
    """
    done = played(fixtures).where(
        F.col("competition_id").isNotNull() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    per_comp = done.groupBy("competition_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("home_goals") > F.col("away_goals"), 1)).alias("home_wins"),
        F.count(F.when(F.col("home_goals") == F.col("away_goals"), 1)).alias("draws"),
        F.count(F.when(F.col("home_goals") < F.col("away_goals"), 1)).alias("away_wins"),
        F.sum(F.col("home_goals") + F.col("away_goals")).cast("bigint").alias("goals"),
    )
    comps = F.broadcast(competitions.select("competition_id", "code", "kind"))
    return per_comp.join(comps, "competition_id").select(
        "competition_id", "code", "kind", "matches", "home_wins", "draws", "away_wins", "goals"
    )


# Reference SQL (DuckDB dialect).
LATEST_FIXTURE_CTE = """
latest_fixture AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY match_id
      ORDER BY updated_at DESC, competition_id DESC NULLS LAST, season DESC NULLS LAST,
               matchday DESC NULLS LAST, kickoff DESC NULLS LAST, home_team DESC NULLS LAST,
               away_team DESC NULLS LAST, status DESC NULLS LAST, home_goals DESC NULLS LAST,
               away_goals DESC NULLS LAST, venue DESC NULLS LAST) AS rn
    FROM fixtures)
  WHERE rn = 1
)"""

LATEST_FIXTURE_STATE_SQL = "WITH" + LATEST_FIXTURE_CTE + "\nSELECT * FROM latest_fixture"

FIXTURE_SCORE_MISMATCHES_SQL = (
    "WITH"
    + LATEST_FIXTURE_CTE
    + ","
    + MATCH_TABLE_CTES
    + """
SELECT f.match_id, f.home_goals AS fixture_home_goals, f.away_goals AS fixture_away_goals,
       m.home_goals AS feed_home_goals, m.away_goals AS feed_away_goals
FROM latest_fixture f JOIN match_table m ON m.match_id = f.match_id
WHERE f.status = 'played'
  AND NOT (f.home_goals IS NOT DISTINCT FROM m.home_goals AND f.away_goals IS NOT DISTINCT FROM m.away_goals)
"""
)

SHOT_COVERAGE_GAPS_SQL = (
    "WITH"
    + LATEST_FIXTURE_CTE
    + """
SELECT match_id, 'no_shots' AS gap FROM latest_fixture
WHERE status = 'played' AND match_id NOT IN (SELECT match_id FROM shot_events WHERE match_id IS NOT NULL)
UNION ALL
SELECT DISTINCT match_id, 'no_fixture' AS gap FROM shot_events
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM fixtures)
"""
)

COMPETITION_OUTCOME_RATES_SQL = (
    "WITH"
    + LATEST_FIXTURE_CTE
    + """
SELECT f.competition_id, c.code, c.kind, count(*) AS matches,
       count(*) FILTER (WHERE home_goals > away_goals) AS home_wins,
       count(*) FILTER (WHERE home_goals = away_goals) AS draws,
       count(*) FILTER (WHERE home_goals < away_goals) AS away_wins,
       CAST(sum(home_goals + away_goals) AS BIGINT) AS goals
FROM latest_fixture f JOIN competitions c ON c.competition_id = f.competition_id
WHERE status = 'played' AND home_goals IS NOT NULL AND away_goals IS NOT NULL
GROUP BY f.competition_id, c.code, c.kind
"""
)
