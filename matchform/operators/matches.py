"""Shot rows to matches.

The shot feed repeats a match's attributes on each shot, so the match table
is an aggregate keyed by ``match_id``.  It is computed in two steps:

1. a hash aggregate keyed by the match id *and* the attribute values seen
   with it, which folds the shot rows into per-side statistics with
   map-side combining (a match usually has a single attribute version, so
   this leaves one or two rows per match);
2. a small aggregate keyed by ``match_id`` that sums the statistics and
   chooses each attribute: the value on the earliest-dated row, undated rows
   last, the smallest value on ties.

Only step 2 needs an ordered (sort-based) aggregate, and it runs on the
folded rows, not on the shots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import ON_TARGET_RESULTS, match_outcome, match_points

SIDES = ("h", "a")
ATTRIBUTE_COLUMNS = ["date", "home_team", "away_team", "home_goals", "away_goals"]
MATCH_TABLE_COLUMNS = [
    "match_id",
    "date",
    "home_team",
    "away_team",
    "home_goals",
    "away_goals",
    "shots_a",
    "shots_h",
    "shot_xg_sum_a",
    "shot_xg_sum_h",
    "shots_on_target_a",
    "shots_on_target_h",
]


def shooting_side(h_a: Column) -> Column:
    """'h' or 'a' for a valid side; anything else (case differs, NULL) belongs to no side."""
    return F.when(h_a == "h", F.lit("h")).when(h_a == "a", F.lit("a"))


def on_target(result: Column) -> Column:
    return result.isin(ON_TARGET_RESULTS)


def match_side_stats(shots: DataFrame) -> DataFrame:
    """Shot count, expected-goal sum and shots on target per (match_id, h_a).

    Null ``result`` is not a shot but its ``xG`` still adds; a side without
    any ``xG`` sums to 0.0.  Rows without a match id or a valid side are
    left out.
    """
    side = shooting_side(F.col("h_a"))
    return (
        shots.where(F.col("match_id").isNotNull() & side.isNotNull())
        .groupBy("match_id", "h_a")
        .agg(
            F.count("result").alias("shots"),
            F.coalesce(F.sum("xG"), F.lit(0.0)).alias("shot_xg_sum"),
            F.count(F.when(on_target(F.col("result")), F.lit(1))).alias("shots_on_target"),
        )
    )


def _fold_versions(shots: DataFrame) -> DataFrame:
    """Step 1: per (match, attribute version) partial statistics of both sides."""
    side = shooting_side(F.col("h_a"))
    stats = []
    for s in SIDES:
        mine = side == s
        stats += [
            F.count(F.when(mine, F.col("result"))).alias(f"shots_{s}"),
            F.sum(F.when(mine, F.col("xG"))).alias(f"shot_xg_sum_{s}"),
            F.count(F.when(mine & on_target(F.col("result")), F.lit(1))).alias(f"shots_on_target_{s}"),
        ]
    return shots.where(F.col("match_id").isNotNull()).groupBy("match_id", *ATTRIBUTE_COLUMNS).agg(*stats)


def _earliest_value(name: str) -> Column:
    """Value of ``name`` on the earliest-dated row having one; undated rows last, ties to the smallest."""
    value = F.col(name)
    key = F.struct(F.col("date").isNull().alias("undated"), F.col("date").alias("at"), value.alias("v"))
    return F.min(F.when(value.isNotNull(), key)).getField("v")


def _required(col: Column, what: str) -> Column:
    message = F.concat(F.lit(f"match "), F.col("match_id").cast("string"), F.lit(f" has no {what} on any shot row"))
    return F.when(col.isNull(), F.raise_error(message)).otherwise(col)


def match_table(shots: DataFrame, strict: bool = True) -> DataFrame:
    """One row per match: attributes plus both sides' statistics side by side.

    Missing statistics and scores are 0.  With ``strict`` a match whose rows
    all lack the kick-off or a team name fails the job.
    """
    return match_table_from_versions(_fold_versions(shots), strict)


def match_table_from_versions(folded: DataFrame, strict: bool = True) -> DataFrame:
    """Step 2 of :func:`match_table`: folds per-version partial statistics into matches."""
    agg = folded.groupBy("match_id").agg(
        F.min("date").alias("date"),
        _earliest_value("home_team").alias("home_team"),
        _earliest_value("away_team").alias("away_team"),
        _earliest_value("home_goals").alias("home_goals"),
        _earliest_value("away_goals").alias("away_goals"),
        *[F.sum(f"shots_{s}").alias(f"shots_{s}") for s in SIDES],
        *[F.sum(f"shot_xg_sum_{s}").alias(f"shot_xg_sum_{s}") for s in SIDES],
        *[F.sum(f"shots_on_target_{s}").alias(f"shots_on_target_{s}") for s in SIDES],
    )
    if strict:
        # A filter, so that the check also runs where a query drops the columns.
        needed = {"date": "kick-off", "home_team": "home team", "away_team": "away team"}
        agg = agg.where(F.forall(F.array(*[_required(F.col(c), what).isNotNull() for c, what in needed.items()]), lambda x: x))
    return agg.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        F.coalesce("home_goals", F.lit(0)).cast("bigint").alias("home_goals"),
        F.coalesce("away_goals", F.lit(0)).cast("bigint").alias("away_goals"),
        F.coalesce("shots_a", F.lit(0)).cast("bigint").alias("shots_a"),
        F.coalesce("shots_h", F.lit(0)).cast("bigint").alias("shots_h"),
        F.coalesce("shot_xg_sum_a", F.lit(0.0)).alias("shot_xg_sum_a"),
        F.coalesce("shot_xg_sum_h", F.lit(0.0)).alias("shot_xg_sum_h"),
        F.coalesce("shots_on_target_a", F.lit(0)).cast("bigint").alias("shots_on_target_a"),
        F.coalesce("shots_on_target_h", F.lit(0)).cast("bigint").alias("shots_on_target_h"),
    )


def match_attributes(shots: DataFrame, strict: bool = True) -> DataFrame:
    """One row per match with its kick-off, teams and final score (missing goals 0)."""
    return match_table(shots, strict).select("match_id", *ATTRIBUTE_COLUMNS)


def match_results(matches: DataFrame) -> DataFrame:
    """Outcome label and league points of both teams, from a match table's score."""
    hg, ag = F.col("home_goals"), F.col("away_goals")
    return matches.select(
        "match_id",
        "home_goals",
        "away_goals",
        match_outcome(hg, ag).alias("outcome"),
        match_points(hg, ag).cast("int").alias("home_points"),
        match_points(ag, hg).cast("int").alias("away_points"),
    )


# Reference SQL (DuckDB dialect) over the raw ``shot_events`` table, used by
# the tests to check the Spark plans above.  Each attribute is picked by a
# row_number over (undated last, date, value).
CLEAN_SHOTS_SQL = """
clean_shots AS (
  SELECT match_id, date, home_team, away_team, home_goals, away_goals, h_a, result,
         CASE WHEN isnan(xG) THEN NULL ELSE xG END AS xG
  FROM shot_events
)"""

MATCH_SIDE_STATS_SQL = (
    "WITH"
    + CLEAN_SHOTS_SQL
    + """
SELECT match_id, h_a, count(result) AS shots,
       coalesce(sum(xG), 0.0) AS shot_xg_sum,
       count(*) FILTER (WHERE result IN ('Goal', 'SavedShot', 'ShotOnPost')) AS shots_on_target
FROM clean_shots
WHERE match_id IS NOT NULL AND h_a IN ('h', 'a')
GROUP BY match_id, h_a
"""
)


def _pick_sql(col: str) -> str:
    return f"""
pick_{col} AS (
  SELECT match_id, {col} FROM (
    SELECT match_id, {col},
           row_number() OVER (PARTITION BY match_id ORDER BY date IS NULL, date, {col}) AS rn
    FROM clean_shots WHERE match_id IS NOT NULL AND {col} IS NOT NULL)
  WHERE rn = 1
)"""


MATCH_TABLE_CTES = (
    CLEAN_SHOTS_SQL
    + ","
    + ",".join(_pick_sql(c) for c in ["home_team", "away_team", "home_goals", "away_goals"])
    + """,
side_stats AS (
  SELECT match_id, h_a, count(result) AS shots, coalesce(sum(xG), 0.0) AS xg,
         count(*) FILTER (WHERE result IN ('Goal', 'SavedShot', 'ShotOnPost')) AS sot
  FROM clean_shots WHERE match_id IS NOT NULL AND h_a IN ('h', 'a')
  GROUP BY match_id, h_a
),
match_ids AS (
  SELECT match_id, min(date) AS date FROM clean_shots WHERE match_id IS NOT NULL GROUP BY match_id
),
match_table AS (
  SELECT m.match_id, m.date, pht.home_team, pat.away_team,
         coalesce(phg.home_goals, 0) AS home_goals, coalesce(pag.away_goals, 0) AS away_goals,
         coalesce(sa.shots, 0) AS shots_a, coalesce(sh.shots, 0) AS shots_h,
         coalesce(sa.xg, 0.0) AS shot_xg_sum_a, coalesce(sh.xg, 0.0) AS shot_xg_sum_h,
         coalesce(sa.sot, 0) AS shots_on_target_a, coalesce(sh.sot, 0) AS shots_on_target_h
  FROM match_ids m
  LEFT JOIN pick_home_team pht USING (match_id)
  LEFT JOIN pick_away_team pat USING (match_id)
  LEFT JOIN pick_home_goals phg USING (match_id)
  LEFT JOIN pick_away_goals pag USING (match_id)
  LEFT JOIN side_stats sh ON sh.match_id = m.match_id AND sh.h_a = 'h'
  LEFT JOIN side_stats sa ON sa.match_id = m.match_id AND sa.h_a = 'a'
)"""
)

MATCH_TABLE_SQL = "WITH" + MATCH_TABLE_CTES + "\nSELECT * FROM match_table"

MATCH_ATTRIBUTES_SQL = (
    "WITH" + MATCH_TABLE_CTES + "\nSELECT match_id, date, home_team, away_team, home_goals, away_goals FROM match_table"
)

MATCH_RESULTS_SQL = (
    "WITH"
    + MATCH_TABLE_CTES
    + """
SELECT match_id, home_goals, away_goals,
       CASE WHEN home_goals > away_goals THEN 'home' WHEN home_goals = away_goals THEN 'draw' ELSE 'away' END AS outcome,
       CAST(CASE WHEN home_goals > away_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS INTEGER) AS home_points,
       CAST(CASE WHEN away_goals > home_goals THEN 3 WHEN home_goals = away_goals THEN 1 ELSE 0 END AS INTEGER) AS away_points
FROM match_table
"""
)
