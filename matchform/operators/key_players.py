"""The player a team relied on most in its recent matches.

Players enter and leave the window from match to match, so the sum of every player
who shot in it has to be followed.  Timelines are cut into blocks with a copy of the
matches just before them; a task follows all players of one block at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.form import DEFAULT_WINDOW, panel_rows, timeline_order
from matchform.operators.matches import shooting_side
from matchform.operators.ordinal import block_halo, with_positions

# Matches followed by one task: few, because each can bring new players.
BLOCK_SIZE = 512


def shooter_xg(shots: DataFrame) -> DataFrame:
    """Summed xG per match, side (``is_home``) and shooter, where all three are known."""
    side = shooting_side(F.col("h_a"))
    xg = F.coalesce(F.nanvl("xG", F.lit(0.0)), F.lit(0.0))
    return (
        shots.filter(F.col("match_id").isNotNull() & F.col("player_id").isNotNull() & side.isNotNull())
        .groupBy("match_id", (side == "h").alias("is_home"), "player_id")
        .agg(F.sum(xg).alias("xg"))
    )


def player_threat(shots: DataFrame) -> DataFrame:
    """Per match and side: ``players``, each shooter's id and summed xG."""
    players = F.collect_list(F.struct("player_id", "xg")).alias("players")
    return shooter_xg(shots).groupBy("match_id", "is_home").agg(players)


def _follow_players(table: pa.Table, window: int) -> pa.Table:
    table = table.sort_by("position")
    matches = table.num_rows
    lists = table["players"].combine_chunks()
    sizes = np.array([len(x) if x is not None else 0 for x in lists.to_pylist()], dtype=np.int64)
    shooters = lists.flatten()
    ids = shooters.field("player_id").to_numpy(zero_copy_only=False)
    known, column = np.unique(ids, return_inverse=True)
    row = np.repeat(np.arange(matches), sizes) + window

    # The window before each match starts with empty rows where the timeline does.
    xg, seen = np.zeros((matches + window, len(known))), np.full((matches + window, len(known)), -1)
    xg[row, column], seen[row, column] = shooters.field("xg").to_numpy(zero_copy_only=False), row
    best, share, missed = [None] * matches, [None] * matches, [None] * matches
    for i in np.flatnonzero(table["_mf_halo"].to_numpy() == 0):
        last = seen[i : i + window].max(axis=0, initial=-1)
        if not (last >= 0).any():
            continue
        sums = xg[i : i + window].sum(axis=0)
        # Ids are sorted, so the first of equals is the smallest.
        top = int(np.where(last >= 0, np.round(sums, 8), -np.inf).argmax())
        total = float(sums.sum())
        best[i], missed[i] = int(known[top]), int(i + window - 1 - last[top])
        share[i] = float(np.round(sums[top], 8)) / total if total else None
    found = {"key_player_id": pa.array(best, pa.int64()), "xg_share": pa.array(share, pa.float64())}
    found["matches_missed"] = pa.array(missed, pa.int64())
    kept = pa.table({c: table[c] for c in ("match_id", "is_home", "team")} | found)
    return kept.filter(pa.array(table["_mf_halo"].to_numpy() == 0))


def key_player_form(
    matches: DataFrame, shots: DataFrame, window: int = DEFAULT_WINDOW, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Per team and match: the player with the most xG in the team's previous ``window`` matches.

    ``xg_share`` is the player's part of the team's xG there, and ``matches_missed`` how many
    matches the team has played since the player's last shot.  Sums are rounded to 8
    decimals; equal ones go to the smallest id.  All three are null without a shot in the
    window, and the share without any xG.
    """
    panel = panel_rows(matches).select("match_id", "is_home", "team", "date")
    placed = with_positions(panel, ["team"], timeline_order(), name="position", size_name="_size", label="players")
    rows = placed.join(player_threat(shots), ["match_id", "is_home"], "left")
    blocks = block_halo(rows, "position", "_size", window, block_size)
    return blocks.groupBy("team", "_mf_block").applyInArrow(
        lambda table: _follow_players(table, window),
        "match_id long, is_home boolean, team string, key_player_id long, xg_share double, matches_missed long",
    )
