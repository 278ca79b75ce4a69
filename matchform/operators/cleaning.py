"""Repair of the raw shot log: each shot once, one spelling per team, match details filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.matches import match_attributes
from matchform.operators.quality import name_key

CLEANED_COLUMNS = [
    "shot_id", "match_id", "date", "home_team", "away_team", "home_goals", "away_goals", "h_a", "player_id", "result", "xG"
]


def common_spellings(events: DataFrame) -> DataFrame:
    """``spelling`` and the ``commonest`` one among those with the same normalised name.

    Spellings are counted first, so names are normalised and ranked once each.
    """
    names = events.select(F.explode(F.array("home_team", "away_team")).alias("spelling")).filter("spelling is not null")
    counted = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("key", name_key(F.col("spelling")))
    best = Window.partitionBy("key").orderBy(F.desc("n_rows"), "spelling")
    return counted.select("spelling", F.first("spelling").over(best).alias("commonest"))


def latest_shots(events: DataFrame) -> DataFrame:
    """Each shot's most recently loaded row, with the ``reason`` why it is unusable, if it is."""
    kept = ["match_id", "h_a", "player_id", "result", "xG"]
    latest = events.groupBy("shot_id").agg(F.max(F.struct("ingested_at", *kept)).alias("latest"))
    side = F.lower("latest.h_a")
    reason = F.when(F.col("latest.match_id").isNull(), "no match").when(~F.coalesce(side.isin("h", "a"), F.lit(False)), "no side")
    return latest.select("shot_id", *[f"latest.{c}" for c in kept], "latest.ingested_at", reason.alias("reason"))


def cleaned_shots(latest: DataFrame, events: DataFrame) -> DataFrame:
    """The usable rows of ``latest_shots``, with their match's details as all ``events`` have them.

    Teams get their commonest spelling, ``h_a`` is lower-cased, and a NaN ``xG`` is null.
    """
    spellings = common_spellings(events)
    matches = match_attributes(events)
    for side in ("home_team", "away_team"):
        named = spellings.select(F.col("spelling").alias(side), F.col("commonest").alias(f"_{side}"))
        matches = matches.join(named, side, "left").withColumn(side, F.coalesce(f"_{side}", side)).drop(f"_{side}")
    usable = latest.filter("reason is null").select(
        "shot_id", "match_id", F.lower("h_a").alias("h_a"), "player_id", "result", F.nanvl("xG", F.lit(None).cast("double")).alias("xG")
    )
    return usable.join(matches, "match_id").select(CLEANED_COLUMNS)


def write_cleaned_shots(events: DataFrame, output: str, quarantine: str) -> None:
    """Writes usable shots to ``output`` and the others, with the ``reason``, to ``quarantine``.

    Both folders must be new.  Together they hold every shot once.
    """
    latest = latest_shots(events)
    latest.filter("reason is not null").write.parquet(quarantine)
    cleaned_shots(latest, events).write.parquet(output)
