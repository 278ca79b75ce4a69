"""Incremental refresh of a stored feature table from newly loaded shot rows.

State kept under one root folder:

``partials/``
    change log of per-(match, attribute version) partial statistics, the
    first, map-side step of the match aggregation.  New rows are folded the
    same way and added to the stored partials of the keys they touch.
``features/``
    change log of feature rows keyed by ``match_id``, with tombstones for
    matches that no longer qualify.
``runs/``
    one commit marker per applied run; a run whose marker exists is skipped,
    so repeating a run changes nothing, and a run stopped before its marker
    is redone from the start (its log folders are overwritten).

A run replaces feature rows only where they can change: in matches of the
teams of a touched match (under its old and new names), from its kick-off until
it has left their form windows.  Form is computed for these from the matches in
the windows of the teams that play in them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.features import FEATURE_COLUMNS, match_features
from matchform.operators.form import DEFAULT_WINDOW, matches_behind, rows_that_can_change
from matchform.operators.matches import ATTRIBUTE_COLUMNS, SIDES, _fold_versions, match_table_from_versions
from matchform.session import materialize
from matchform.streaming import changelog

PARTIAL_KEYS = ["match_id", *ATTRIBUTE_COLUMNS]
PARTIAL_VALUES = [f"{stat}_{s}" for stat in ("shots", "shot_xg_sum", "shots_on_target") for s in SIDES]
KEYED_FEATURE_COLUMNS = ["match_id", *FEATURE_COLUMNS]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _marker(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}"


def _committed(spark: SparkSession, root: str, run_id: str) -> bool:
    p, fs = _fs(spark, _marker(root, run_id))
    return bool(fs.exists(p))


def _commit(spark: SparkSession, root: str, run_id: str) -> None:
    p, fs = _fs(spark, _marker(root, run_id))
    fs.create(p, True).close()


def _run_number(spark: SparkSession, root: str) -> int:
    p, fs = _fs(spark, f"{root.rstrip('/')}/runs")
    if not fs.exists(p):
        return 1
    return len(fs.listStatus(p)) + 1


def stored_features(spark: SparkSession, root: str) -> DataFrame:
    """The current stored feature table, keyed by match_id."""
    return changelog.latest(spark, f"{root.rstrip('/')}/features", ["match_id"], KEYED_FEATURE_COLUMNS)


def _stored_partials(spark: SparkSession, root: str, batch: int) -> DataFrame | None:
    """Statistics of the committed runs: what a stopped run left under this number is not read."""
    log = f"{root.rstrip('/')}/partials"
    if not changelog.has_log(spark, log):
        return None
    return changelog.latest(spark, log, PARTIAL_KEYS, PARTIAL_KEYS + PARTIAL_VALUES, before=batch)


def refresh_features(
    spark: SparkSession, new_shots: DataFrame, root: str, run_id: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Applies one load of shot rows (the nine feature-input columns) to the stored table.

    Returns the stored feature table after the run.  Safe to repeat: a run
    id that was committed before is not applied again, and a run that was
    stopped at any point starts over from the last committed state.
    """
    root = root.rstrip("/")
    if _committed(spark, root, run_id):
        return stored_features(spark, root)
    batch = _run_number(spark, root)
    fresh = _fold_versions(new_shots)
    old = _stored_partials(spark, root, batch)
    touched_ids = fresh.select("match_id").distinct()
    if old is None:
        merged = fresh
        old_matches = None
    else:
        before = old.join(touched_ids, "match_id", "left_semi")
        old_matches = match_table_from_versions(before, strict=False)
        both = fresh.unionByName(before)
        merged = both.groupBy(*PARTIAL_KEYS).agg(*[F.sum(c).alias(c) for c in PARTIAL_VALUES])
    changelog.write_changes(merged.select(*PARTIAL_KEYS, *PARTIAL_VALUES), f"{root}/partials", batch)

    partials = changelog.latest(spark, f"{root}/partials", PARTIAL_KEYS, PARTIAL_KEYS + PARTIAL_VALUES)
    # A match waits until some load has brought its kick-off and both teams.
    matches = match_table_from_versions(partials, strict=False).dropna(subset=["date", "home_team", "away_team"])
    matches = materialize(matches, "refreshed-matches")
    changed = matches.join(touched_ids, "match_id", "left_semi")
    if old_matches is None:
        versions = changed
    else:
        complete = old_matches.dropna(subset=["date", "home_team", "away_team"])
        versions = changed.select("match_id", "date", "home_team", "away_team").unionByName(
            complete.select("match_id", "date", "home_team", "away_team")
        )
    affected = matches.join(rows_that_can_change(matches, versions, window), "match_id", "left_semi")
    affected = materialize(affected.select("match_id", "home_team", "away_team"), "affected-matches")
    both_teams = affected.select("match_id", F.explode(F.array("home_team", "away_team")).alias("team"))
    feats = match_features(matches_behind(matches, both_teams, window), window)
    feats = feats.join(affected.select("match_id"), "match_id", "left_semi")
    previous_ids = (
        changelog.latest(
            spark, f"{root}/features", ["match_id"], KEYED_FEATURE_COLUMNS, before=batch
        ).select("match_id")
        if changelog.has_log(spark, f"{root}/features")
        else spark.createDataFrame([], "match_id bigint")
    )
    affected_or_stored = affected.select("match_id").unionByName(
        previous_ids.join(touched_ids, "match_id", "left_semi")
    ).distinct()
    gone = affected_or_stored.join(feats.select("match_id"), "match_id", "left_anti")
    changelog.write_changes_and_deletes(feats.select(*KEYED_FEATURE_COLUMNS), gone, f"{root}/features", batch)
    _commit(spark, root, run_id)
    return stored_features(spark, root)
