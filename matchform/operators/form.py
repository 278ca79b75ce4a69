"""Team timelines and pre-match form.

Each match is seen twice, once from each team (the *panel*).  A team's
timeline orders its rows by kick-off, then home before away, then match id.
Form going into a match is computed over earlier rows only:

* rest days since the previous match at any venue (7 before the first);
* trailing means over the previous ``window`` matches at any venue;
* trailing means over the previous ``window`` matches at the same venue
  type (home or away), which is a separate timeline per (team, venue).

Both timelines are laid out in one pass: every panel row is emitted once in
scope ``all`` and once in scope ``home`` or ``away``; positions and windows
then run per (team, scope) with the skew-safe operators of
:mod:`matchform.operators.ordinal`.  Rest days and each kind of mean can also be had
alone; then only that timeline and its columns are sorted and stored.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from matchform.functions.football import FIRST_MATCH_REST_DAYS, elapsed_days, match_points
from matchform.operators.ordinal import (
    DEFAULT_BLOCK_SIZE,
    block_halo,
    trailing_window,
    with_positions,
)

DEFAULT_WINDOW = 25

PANEL_VALUES = ["shots", "xg", "sot", "goals_for", "goals_against", "points"]
ROLL_VALUES = ["shots", "xg", "sot", "points", "goals_against", "goals_for"]
VENUE_VALUES = ["points", "goals_for", "goals_against"]

# Payload carried on panel rows so that a match can be folded back together.
MATCH_PAYLOAD = ["home_team", "away_team", "home_goals", "away_goals"]

SCOPE_ALL = "all"

TEAM_FORM_COLUMNS = [
    "match_id",
    "team",
    "is_home",
    "rest_days",
    *[f"roll_{c}" for c in ROLL_VALUES],
    *[f"roll_venue_{c}" for c in VENUE_VALUES],
]


def timeline_order() -> list[Column]:
    """Timeline order inside a team: kick-off, home before away, match id."""
    return [F.col("date"), F.col("is_home").desc(), F.col("match_id")]


def panel_rows(matches: DataFrame, payload: bool = False) -> DataFrame:
    """Two rows per match table row: the home view and the away view.

    Both views come out of one ``inline`` over the match row, so the match
    plan is computed once.  Goals swap for the away view.
    """

    def view(is_home: bool, s: str, team: str, gf: str, ga: str) -> Column:
        return F.struct(
            F.lit(is_home).alias("is_home"),
            F.col(team).alias("team"),
            F.col(f"shots_{s}").alias("shots"),
            F.col(f"shot_xg_sum_{s}").alias("xg"),
            F.col(f"shots_on_target_{s}").alias("sot"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
        )

    keep = ["match_id", "date"] + (MATCH_PAYLOAD if payload else [])
    views = F.array(
        view(True, "h", "home_team", "home_goals", "away_goals"),
        view(False, "a", "away_team", "away_goals", "home_goals"),
    )
    return matches.select(*keep, F.inline(views)).withColumn(
        "points", match_points("goals_for", "goals_against").cast("int")
    )


def team_match_panel(matches: DataFrame) -> DataFrame:
    """The panel with each row's 1-based ``match_number`` on its team's timeline."""
    panel = panel_rows(matches)
    numbered = with_positions(panel, ["team"], timeline_order(), name="match_number", label="panel")
    return numbered.select(
        "match_id", "date", "team", "is_home", *PANEL_VALUES, F.col("match_number").cast("bigint").alias("match_number")
    )


def _sides(matches: DataFrame) -> DataFrame:
    """Each match once per team; ``at`` compares like timelines do, missing kick-offs first."""
    views = F.array(
        *[F.struct(F.col(t).alias("team"), F.lit(t == "home_team").alias("is_home")) for t in ("home_team", "away_team")]
    )
    return matches.select("match_id", "date", F.struct("date").alias("at"), F.inline(views))


def _spans(sides: DataFrame) -> DataFrame:
    return sides.groupBy("team").agg(F.min("at").alias("since"), F.max("at").alias("until"))


def rows_that_can_change(matches: DataFrame, versions: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Timeline rows (``match_id``, ``team``) whose form can differ after some matches changed.

    ``versions`` holds the changed matches as they were and as they are.  Form looks
    back ``window`` matches, so a team's rows before its earliest changed kick-off stay,
    and so do those more than ``window`` matches of their venue type after its latest.
    """
    rows = _sides(matches).join(_spans(_sides(versions)), "team").where(F.col("at") >= F.col("since"))
    later = F.col("at") > F.col("until")
    following = with_positions(
        rows.where(later).select("match_id", "date", "team", "is_home"),
        ["team", "is_home"],
        timeline_order(),
        label="following",
    ).where(F.col("position") <= window)
    return rows.where(~later).select("match_id", "team").union(following.select("match_id", "team")).distinct()


def matches_behind(matches: DataFrame, rows: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """The matches that the form of some timeline rows (``match_id``, ``team``) is made of, and their own.

    These are, per team, the matches from its first to its last such row and the
    ``window`` ones of each venue type before.
    """
    sides = _sides(matches)
    spans = _spans(sides.join(rows, ["match_id", "team"], "left_semi"))
    reached = sides.join(spans, "team").where(F.col("at") <= F.col("until"))
    earlier = F.col("at") < F.col("since")
    latest_first = [F.col("date").desc(), F.col("match_id").desc()]
    recent = with_positions(
        reached.where(earlier).select("match_id", "date", "team", "is_home"),
        ["team", "is_home"],
        latest_first,
        label="preceding",
    ).where(F.col("position") <= window)
    needed = reached.where(~earlier).select("match_id").union(recent.select("match_id")).distinct()
    return matches.join(needed, "match_id", "left_semi")


def scoped(panel: DataFrame) -> DataFrame:
    """Each panel row in scope ``all`` and in its venue scope ``home``/``away``."""
    venue = F.when(F.col("is_home"), F.lit("home")).otherwise(F.lit("away"))
    return panel.withColumn("scope", F.explode(F.array(F.lit(SCOPE_ALL), venue)))


def _rest_days(ordered: WindowSpec) -> Column:
    previous = F.lag("date", 1).over(ordered)
    return F.coalesce(elapsed_days(previous, F.col("date")), F.lit(FIRST_MATCH_REST_DAYS).cast("bigint"))


def _one_timeline(
    matches: DataFrame, group: list[str], values: list[str], window: int, block_size: int
) -> tuple[DataFrame, WindowSpec]:
    """Panel rows with only ``values``, in blocks, and the window that orders each group's block."""
    panel = panel_rows(matches).select("match_id", "date", "team", "is_home", *values)
    placed = with_positions(panel, group, timeline_order(), name="position", size_name="_group_size", label="timeline")
    return block_halo(placed, "position", "_group_size", window, block_size), trailing_window(group, "position")


def rest_days(matches: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Whole days since each team's previous match at any venue; 7 before its first."""
    rows, ordered = _one_timeline(matches, ["team"], [], 1, block_size)
    rested = rows.withColumn("rest_days", _rest_days(ordered))
    return rested.where(F.col("_mf_halo") == 0).select("match_id", "team", "is_home", "rest_days")


def rolling_form(matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Means over each team's previous ``window`` matches at any venue."""
    return _rolled(matches, ["team"], ROLL_VALUES, "roll_", window, block_size)


def rolling_venue_form(matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Means over each team's previous ``window`` matches at the same venue type."""
    return _rolled(matches, ["team", "is_home"], VENUE_VALUES, "roll_venue_", window, block_size)


def _rolled(
    matches: DataFrame, group: list[str], values: list[str], prefix: str, window: int, block_size: int
) -> DataFrame:
    rows, ordered = _one_timeline(matches, group, values, window, block_size)
    frame = ordered.rowsBetween(-window, -1)
    rolled = rows.select(
        "match_id", "team", "is_home", "_mf_halo", *[F.avg(c).over(frame).alias(f"{prefix}{c}") for c in values]
    )
    return rolled.where(F.col("_mf_halo") == 0).drop("_mf_halo")


def form_rows(
    matches: DataFrame,
    window: int = DEFAULT_WINDOW,
    block_size: int = DEFAULT_BLOCK_SIZE,
    payload: bool = False,
) -> DataFrame:
    """Scoped panel rows with ``position``, ``rest_days`` and the trailing means.

    In scope ``all`` the means run over the team's whole timeline; in scope
    ``home``/``away`` over that venue type only.  ``rest_days`` is meaningful
    in scope ``all``.
    """
    rows = scoped(panel_rows(matches, payload=payload))
    positioned = with_positions(
        rows, ["team", "scope"], timeline_order(), name="position", size_name="_group_size", label="timeline"
    )
    expanded = block_halo(positioned, "position", "_group_size", window, block_size)
    ordered = trailing_window(["team", "scope"], "position")
    frame = ordered.rowsBetween(-window, -1)
    rolled = expanded.select(
        "*",
        _rest_days(ordered).alias("rest_days"),
        *[F.avg(c).over(frame).alias(f"roll_{c}") for c in ROLL_VALUES],
    )
    return rolled.where(F.col("_mf_halo") == 0).drop("_mf_halo", "_mf_block", "_group_size")


def _in_scope(all_scope: bool, col: str) -> Column:
    cond = F.col("scope") == SCOPE_ALL if all_scope else F.col("scope") != SCOPE_ALL
    return F.max(F.when(cond, F.col(col)))


def team_form(matches: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per (match_id, is_home): rest days, general form and venue form going into the match."""
    rows = form_rows(matches, window, block_size)
    folded = rows.groupBy("match_id", "team", "is_home").agg(
        _in_scope(True, "rest_days").alias("rest_days"),
        *[_in_scope(True, f"roll_{c}").alias(f"roll_{c}") for c in ROLL_VALUES],
        *[_in_scope(False, f"roll_{c}").alias(f"roll_venue_{c}") for c in VENUE_VALUES],
    )
    return folded.select(*TEAM_FORM_COLUMNS)


def team_form_as_of(
    matches: DataFrame,
    as_of: datetime,
    window: int = DEFAULT_WINDOW,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Every team's current form at ``as_of`` from its matches kicked off before it.

    Ranks each team's earlier rows from the latest backwards (per scope) and
    keeps the last ``window``; the per-team aggregate then reads at most
    three windows of rows, whatever the team's size.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    rows = scoped(panel_rows(matches)).where(F.col("date") < cutoff)
    latest_first = [F.col("date").desc(), F.col("is_home").asc(), F.col("match_id").desc()]
    ranked = with_positions(rows, ["team", "scope"], latest_first, name="back", size_name="n", label="as-of")
    recent = ranked.where(F.col("back") <= window)

    def mean_in(scope: str, col: str) -> Column:
        return F.avg(F.when(F.col("scope") == scope, F.col(col)))

    out = recent.groupBy("team").agg(
        F.max(F.when(F.col("scope") == SCOPE_ALL, F.col("n"))).alias("played"),
        F.max(F.when(F.col("scope") == SCOPE_ALL, F.col("date"))).alias("last_match"),
        *[mean_in(SCOPE_ALL, c).alias(f"roll_{c}") for c in ["shots", "xg", "sot", "points", "goals_for", "goals_against"]],
        *[mean_in("home", c).alias(f"home_venue_{c}") for c in VENUE_VALUES],
        *[mean_in("away", c).alias(f"away_venue_{c}") for c in VENUE_VALUES],
    )
    return out.select(
        "team",
        F.col("played").cast("bigint").alias("played"),
        "last_match",
        elapsed_days(F.col("last_match"), cutoff).alias("rest_days"),
        *[f"roll_{c}" for c in ["shots", "xg", "sot", "points", "goals_for", "goals_against"]],
        *[f"home_venue_{c}" for c in VENUE_VALUES],
        *[f"away_venue_{c}" for c in VENUE_VALUES],
    )


# Reference SQL (DuckDB dialect) for the panel and team form, built on the
# match table of :mod:`matchform.operators.matches`.  Plain windows over
# whole teams are fine for a single-machine check.
def team_form_ctes(window: int = DEFAULT_WINDOW) -> str:
    from matchform.operators.matches import MATCH_TABLE_CTES

    frame = f"ROWS BETWEEN {int(window)} PRECEDING AND 1 PRECEDING"
    return (
        MATCH_TABLE_CTES
        + f""",
panel AS (
  SELECT match_id, date, home_team AS team, TRUE AS is_home, shots_h AS shots, shot_xg_sum_h AS xg,
         shots_on_target_h AS sot, home_goals AS goals_for, away_goals AS goals_against
  FROM match_table
  UNION ALL
  SELECT match_id, date, away_team AS team, FALSE AS is_home, shots_a AS shots, shot_xg_sum_a AS xg,
         shots_on_target_a AS sot, away_goals AS goals_for, home_goals AS goals_against
  FROM match_table
),
panel_points AS (
  SELECT *, CAST(CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS INTEGER) AS points
  FROM panel
),
team_form AS (
  SELECT match_id, team, is_home,
         row_number() OVER t AS match_number,
         coalesce(date_sub('day', lag(date) OVER t, date), 7) AS rest_days,
         avg(shots) OVER tw AS roll_shots, avg(xg) OVER tw AS roll_xg, avg(sot) OVER tw AS roll_sot,
         avg(points) OVER tw AS roll_points, avg(goals_against) OVER tw AS roll_goals_against,
         avg(goals_for) OVER tw AS roll_goals_for,
         avg(points) OVER vw AS roll_venue_points, avg(goals_for) OVER vw AS roll_venue_goals_for,
         avg(goals_against) OVER vw AS roll_venue_goals_against
  FROM panel_points
  WINDOW t AS (PARTITION BY team ORDER BY date, is_home DESC, match_id),
         tw AS (PARTITION BY team ORDER BY date, is_home DESC, match_id {frame}),
         vw AS (PARTITION BY team, is_home ORDER BY date, match_id {frame})
)"""
    )


TEAM_MATCH_PANEL_SQL = (
    "WITH"
    + team_form_ctes()
    + """
SELECT p.match_id, p.date, p.team, p.is_home, p.shots, p.xg, p.sot, p.goals_for, p.goals_against, p.points,
       f.match_number
FROM panel_points p JOIN team_form f ON f.match_id = p.match_id AND f.is_home = p.is_home
"""
)

TEAM_FORM_SQL = (
    "WITH"
    + team_form_ctes()
    + """
SELECT match_id, team, is_home, rest_days, roll_shots, roll_xg, roll_sot, roll_points, roll_goals_against,
       roll_goals_for, roll_venue_points, roll_venue_goals_for, roll_venue_goals_against
FROM team_form
"""
)

REST_DAYS_SQL = "WITH" + team_form_ctes() + "\nSELECT match_id, team, is_home, rest_days FROM team_form"

ROLLING_FORM_SQL = (
    "WITH"
    + team_form_ctes()
    + """
SELECT match_id, team, is_home, roll_shots, roll_xg, roll_sot, roll_points, roll_goals_against, roll_goals_for
FROM team_form
"""
)

ROLLING_VENUE_FORM_SQL = (
    "WITH"
    + team_form_ctes()
    + """
SELECT match_id, team, is_home, roll_venue_points, roll_venue_goals_for, roll_venue_goals_against
FROM team_form
"""
)


def team_form_as_of_sql(as_of: str = "2026-01-05 00:00:00", window: int = DEFAULT_WINDOW) -> str:
    """Reference SQL (DuckDB): each team's last ``window`` rows before ``as_of``."""
    w = int(window)
    cut = f"TIMESTAMP '{as_of}'"

    def venue(flag: str, prefix: str) -> str:
        return ", ".join(
            f"avg({c}) FILTER (WHERE {flag} AND vback <= {w}) AS {prefix}_venue_{c}" for c in VENUE_VALUES
        )

    general = ", ".join(
        f"avg({c}) FILTER (WHERE back <= {w}) AS roll_{c}"
        for c in ["shots", "xg", "sot", "points", "goals_for", "goals_against"]
    )
    return (
        "WITH"
        + team_form_ctes(window)
        + f""",
before_cut AS (SELECT * FROM panel_points WHERE date < {cut}),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY team ORDER BY date DESC, is_home ASC, match_id DESC) AS back,
         row_number() OVER (PARTITION BY team, is_home ORDER BY date DESC, match_id DESC) AS vback
  FROM before_cut
)
SELECT team, count(*) AS played, max(date) AS last_match, date_sub('day', max(date), {cut}) AS rest_days,
       {general}, {venue('is_home', 'home')}, {venue('NOT is_home', 'away')}
FROM ranked GROUP BY team
"""
    )


TEAM_FORM_AS_OF_SQL = team_form_as_of_sql()
