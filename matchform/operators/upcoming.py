"""Pre-match features for fixtures that are still to be played.

Each scheduled fixture is placed at its kick-off into its teams' timelines
of played matches (order: kick-off, home before away, match id), but other
scheduled fixtures are not: its form is the form after the played matches
before it.  This is done without any per-fixture lookup:

* every row gets a *rank* ``rk`` on the played timeline: a played row its
  position among played rows; a fixture the number of played rows before it
  plus one (the position it would take);
* the trailing frame of a rank is then the range ``[rk - window, rk - 1]``
  of played rows, and fixture rows carry no values, so a range window over
  ``rk`` reads only played rows;
* the ranks come from two skew-safe position passes (rows per
  (team, scope, kind), and all rows per (team, scope)), and the window runs
  in blocks with a halo of played rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import FIRST_MATCH_REST_DAYS, day_code, elapsed_days, kickoff_hour
from matchform.operators.features import SIDE_FEATURES, fold_match_form
from matchform.operators.fixtures import latest_fixture_state
from matchform.operators.form import DEFAULT_WINDOW, ROLL_VALUES, panel_rows, scoped, timeline_order
from matchform.operators.ordinal import DEFAULT_BLOCK_SIZE, block_halo, trailing_window, with_positions

UPCOMING_STATUS = "scheduled"


def upcoming_fixtures(fixtures: DataFrame) -> DataFrame:
    """Latest fixture versions whose status is still scheduled."""
    latest = latest_fixture_state(fixtures)
    return latest.where(F.col("status") == UPCOMING_STATUS).select(
        "match_id", F.col("kickoff").alias("date"), "home_team", "away_team"
    )


def _fixture_panel(upcoming: DataFrame) -> DataFrame:
    """Two value-less panel rows per fixture, shaped like played panel rows."""
    none_long = F.lit(None).cast("bigint")
    none_double = F.lit(None).cast("double")

    def view(is_home: bool, team: str):
        return F.struct(
            F.lit(is_home).alias("is_home"),
            F.col(team).alias("team"),
            none_long.alias("shots"),
            none_double.alias("xg"),
            none_long.alias("sot"),
            none_long.alias("goals_for"),
            none_long.alias("goals_against"),
        )

    rows = upcoming.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        F.lit(None).cast("bigint").alias("home_goals"),
        F.lit(None).cast("bigint").alias("away_goals"),
        F.inline(F.array(view(True, "home_team"), view(False, "away_team"))),
    )
    return rows.withColumn("points", F.lit(None).cast("int"))


def upcoming_fixture_features(
    matches: DataFrame,
    fixtures: DataFrame,
    window: int = DEFAULT_WINDOW,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Form features of each scheduled fixture from the played matches before it."""
    upcoming = upcoming_fixtures(fixtures)
    fixture_panel = _fixture_panel(upcoming)
    # Only the history of teams with a fixture is sorted and stored.
    history = panel_rows(matches, payload=True).join(fixture_panel.select("team").distinct(), "team", "left_semi")
    played = scoped(history).withColumn("_fixture", F.lit(False))
    future = scoped(fixture_panel).withColumn("_fixture", F.lit(True))
    rows = played.unionByName(future)

    by_kind = with_positions(
        rows, ["team", "scope", "_fixture"], timeline_order(), name="_own", size_name="_own_n", label="upcoming-kind"
    )
    # A fixture comes before the played rows of its own match, whose result it must not know.
    fixtures_first = [*timeline_order(), ~F.col("_fixture")]
    both = with_positions(
        by_kind, ["team", "scope"], fixtures_first, name="_all", size_name="_all_n", label="upcoming-all"
    )
    # Played rows: rank among played rows.  Fixtures: played rows before it, plus one.
    rk = F.when(F.col("_fixture"), F.col("_all") - F.col("_own") + F.lit(1)).otherwise(F.col("_own"))
    # Ranks of a group run up to (played rows + 1).
    played_n = F.when(F.col("_fixture"), F.col("_all_n") - F.col("_own_n")).otherwise(F.col("_own_n"))
    ranked = both.withColumn("_rk", rk).withColumn("_rank_limit", played_n + F.lit(1))

    expanded = block_halo(ranked, "_rk", "_rank_limit", window, block_size)
    # Halo copies of fixture rows are never read; drop them early.
    expanded = expanded.where(~(F.col("_fixture") & (F.col("_mf_halo") == 1)))
    ordered = trailing_window(["team", "scope"], "_rk")
    frame = ordered.rangeBetween(-window, -1)
    previous = F.max(F.when(~F.col("_fixture"), F.col("date"))).over(ordered.rangeBetween(-1, -1))
    rest = F.coalesce(elapsed_days(previous, F.col("date")), F.lit(FIRST_MATCH_REST_DAYS).cast("bigint"))
    rolled = expanded.select(
        "*", rest.alias("rest_days"), *[F.avg(c).over(frame).alias(f"roll_{c}") for c in ROLL_VALUES]
    )
    fixture_rows = rolled.where(F.col("_fixture") & (F.col("_mf_halo") == 0))
    folded = fold_match_form(fixture_rows)
    qualified = folded.where(F.col("home_roll_xg").isNotNull() & F.col("away_roll_xg").isNotNull())
    return qualified.select(
        "match_id",
        F.col("date").alias("kickoff"),
        "home_team",
        "away_team",
        *[f"home_{c}" for c in SIDE_FEATURES],
        *[f"away_{c}" for c in SIDE_FEATURES],
        (F.col("home_rest_days") - F.col("away_rest_days")).cast("bigint").alias("rest_days_diff"),
        day_code("date").alias("day_code"),
        kickoff_hour("date").alias("hour"),
    )



def upcoming_fixture_features_sql(window: int = DEFAULT_WINDOW) -> str:
    """Reference SQL (DuckDB): played ranks counted with running sums over all rows."""
    from matchform.operators.fixtures import LATEST_FIXTURE_CTE
    from matchform.operators.form import team_form_ctes

    w = int(window)
    return (
        "WITH"
        + team_form_ctes(window)
        + ","
        + LATEST_FIXTURE_CTE
        + f""",
fixture_rows AS (
  SELECT match_id, kickoff AS date, home_team AS team, TRUE AS is_home FROM latest_fixture WHERE status = 'scheduled'
  UNION ALL
  SELECT match_id, kickoff AS date, away_team AS team, FALSE AS is_home FROM latest_fixture WHERE status = 'scheduled'
),
all_rows AS (
  SELECT match_id, date, team, is_home, shots, xg, sot, points, goals_for, goals_against, FALSE AS fixture FROM panel_points
  UNION ALL
  SELECT match_id, date, team, is_home, NULL, NULL, NULL, NULL, NULL, NULL, TRUE FROM fixture_rows
),
ranked AS (
  SELECT *,
    sum(CASE WHEN fixture THEN 0 ELSE 1 END) OVER (PARTITION BY team ORDER BY date, is_home DESC, match_id, fixture
        ROWS UNBOUNDED PRECEDING) + CASE WHEN fixture THEN 1 ELSE 0 END AS rk,
    sum(CASE WHEN fixture THEN 0 ELSE 1 END) OVER (PARTITION BY team, is_home ORDER BY date, match_id, fixture
        ROWS UNBOUNDED PRECEDING) + CASE WHEN fixture THEN 1 ELSE 0 END AS vrk,
    CASE WHEN fixture THEN NULL ELSE date END AS played_date
  FROM all_rows
),
form AS (
  SELECT match_id, team, is_home, fixture, date,
    coalesce(date_sub('day', max(played_date) OVER (PARTITION BY team ORDER BY rk RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), date), 7) AS rest_days,
    avg(xg) OVER t AS roll_xg, avg(points) OVER t AS roll_points, avg(goals_against) OVER t AS roll_goals_against,
    avg(goals_for) OVER t AS roll_goals_for,
    avg(points) OVER v AS venue_points, avg(goals_for) OVER v AS venue_goals_for, avg(goals_against) OVER v AS venue_goals_against
  FROM ranked
  WINDOW t AS (PARTITION BY team ORDER BY rk RANGE BETWEEN {w} PRECEDING AND 1 PRECEDING),
         v AS (PARTITION BY team, is_home ORDER BY vrk RANGE BETWEEN {w} PRECEDING AND 1 PRECEDING)
),
sides AS (SELECT * FROM form WHERE fixture)
SELECT h.match_id, h.date AS kickoff, h.team AS home_team, a.team AS away_team,
       h.roll_xg AS home_roll_xg, h.roll_points AS home_roll_points, h.roll_goals_against AS home_roll_goals_conceded,
       h.roll_goals_for AS home_roll_goals_scored, coalesce(h.venue_points, h.roll_points) AS home_venue_points,
       coalesce(h.venue_goals_for, h.roll_goals_for) AS home_venue_goals_scored,
       coalesce(h.venue_goals_against, h.roll_goals_against) AS home_venue_goals_conceded,
       a.roll_xg AS away_roll_xg, a.roll_points AS away_roll_points, a.roll_goals_against AS away_roll_goals_conceded,
       a.roll_goals_for AS away_roll_goals_scored, coalesce(a.venue_points, a.roll_points) AS away_venue_points,
       coalesce(a.venue_goals_for, a.roll_goals_for) AS away_venue_goals_scored,
       coalesce(a.venue_goals_against, a.roll_goals_against) AS away_venue_goals_conceded,
       h.rest_days - a.rest_days AS rest_days_diff,
       CAST(isodow(h.date) - 1 AS INTEGER) AS day_code, CAST(hour(h.date) AS INTEGER) AS hour
FROM sides h JOIN sides a ON a.match_id = h.match_id AND h.is_home AND NOT a.is_home
WHERE h.roll_xg IS NOT NULL AND a.roll_xg IS NOT NULL
"""
    )


UPCOMING_FIXTURE_FEATURES_SQL = upcoming_fixture_features_sql()
