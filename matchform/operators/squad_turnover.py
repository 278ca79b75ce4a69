"""How much of a team's threat comes from players who are new this season.

What a match adds to its team's season is worked out first: players seen for the
first time, how many of them are newcomers, and their xG.  The state before each
match is then a running total, taken block by block, so a team with very many
matches needs no single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.football import season_of
from matchform.operators.form import panel_rows, timeline_order
from matchform.operators.key_players import shooter_xg
from matchform.operators.ordinal import DEFAULT_BLOCK_SIZE, with_positions
from matchform.session import materialize

TEAM_SEASON = ["team", "season"]
PLAYER_SEASON = [*TEAM_SEASON, "player_id"]
COUNTED = ["players", "newcomers", "xg", "newcomer_xg"]


def _added(appearances: DataFrame, is_new_face: str) -> DataFrame:
    """The four sums per match and side; ``is_new_face`` tells who is counted as a player."""
    new_face = F.expr(is_new_face)
    return appearances.groupBy("match_id", "is_home").agg(
        F.count_if(new_face).alias("players"),
        F.count_if(new_face & F.col("newcomer")).alias("newcomers"),
        F.sum("xg").alias("xg"),
        F.sum(F.when(F.col("newcomer"), F.col("xg")).otherwise(0.0)).alias("newcomer_xg"),
    )


def _own_match(placed: DataFrame, appearances: DataFrame) -> DataFrame:
    """What the home side of a match adds before its away side, where both are one team."""
    away = placed.filter(~F.col("is_home")).select("match_id", "team", F.col("position").alias("until"))
    inside = appearances.filter("is_home").join(away, ["match_id", "team"])
    between = appearances.select(*PLAYER_SEASON, F.col("position").alias("other"))
    # A player who also shot in a match between the two stays counted.
    again = (
        inside.filter("position = first")
        .join(between, PLAYER_SEASON)
        .filter("other > position and other < until")
        .select("match_id", "player_id", F.lit(True).alias("again"))
        .distinct()
    )
    marked = inside.join(again, ["match_id", "player_id"], "left")
    return _added(marked, "position = first and again is null").withColumn("is_home", F.lit(False))


def _running_totals(rows: DataFrame, block_size: int) -> DataFrame:
    """Replaces each of ``COUNTED`` by its sum over the earlier rows of the team's season."""
    rows = rows.withColumn("block", F.floor((F.col("position") - 1) / block_size))
    earlier = Window.partitionBy(*TEAM_SEASON).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*TEAM_SEASON, "block").agg(*[F.sum(c).alias(c) for c in COUNTED])
    offsets = blocks.select(*TEAM_SEASON, "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_0") for c in COUNTED])
    inside = Window.partitionBy(*TEAM_SEASON, "block").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    totals = {c: F.col(f"{c}_0") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in COUNTED}
    return rows.join(offsets, [*TEAM_SEASON, "block"]).withColumns(totals)


def squad_turnover_form(matches: DataFrame, shots: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per team and match: the team's shooters so far this season, and the share of newcomers.

    A newcomer has no shot for the team in the season before.  ``newcomer_xg_share`` is
    the newcomers' part of the xG of all its shooters, null without any xG.  Newcomers and
    their share are null if the team played no match in the season before.  Only earlier
    matches of the same season count; a match of a team with itself adds nothing to its own rows.
    """
    panel = panel_rows(matches).select("match_id", "is_home", "team", "date", season_of("date").alias("season"))
    placed = with_positions(panel, TEAM_SEASON, timeline_order(), name="position", label="team-seasons")
    next_season = (F.col("season") + 1).alias("season")

    seen = placed.join(shooter_xg(shots), ["match_id", "is_home"]).drop("date")
    seen = materialize(seen, "appearances")
    first = seen.groupBy(*PLAYER_SEASON).agg(F.min("position").alias("first"))
    before = first.select("team", next_season, "player_id", F.lit(False).alias("newcomer"))
    known = first.join(before, PLAYER_SEASON, "left").na.fill(True, ["newcomer"])
    appearances = seen.join(known, PLAYER_SEASON)

    rows = placed.join(_added(appearances, "position = first"), ["match_id", "is_home"], "left").na.fill(0, COUNTED)
    own = _own_match(placed, appearances).withColumnsRenamed({c: f"own_{c}" for c in COUNTED})
    totals = _running_totals(rows, block_size).join(own, ["match_id", "is_home"], "left")
    totals = totals.withColumns({c: F.col(c) - F.coalesce(f"own_{c}", F.lit(0)) for c in COUNTED})

    played = placed.select("team", next_season, F.lit(True).alias("played_before")).distinct()
    # Rounded, so that what is left of a difference of equal sums counts as 0.
    xg, newcomer_xg = F.round("xg", 10), F.round("newcomer_xg", 10)
    return totals.join(played, TEAM_SEASON, "left").select(
        "match_id",
        "is_home",
        "team",
        "players",
        F.when(F.col("played_before"), F.col("newcomers")).alias("newcomers"),
        F.when(F.col("played_before") & (xg != 0), newcomer_xg / xg).alias("newcomer_xg_share"),
    )
