"""Jobs over part-file folders, restarts of stopped runs, and exact round trips of names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators.features import match_features
from matchform.operators.form import matches_behind, team_form
from matchform.operators.matches import match_table
from matchform.operators.upcoming import upcoming_fixture_features
from matchform.plans import refresh
from matchform.sources.feature_files import read_feature_table, write_feature_table


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", ["stream_match_stats", "stream_latest_odds"])
def test_streams_read_tables_stored_as_folders(spark, sf001, scratch_dir, job):
    for table in ("shot_events", "bookmaker_odds"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{table}.parquet")
    run = getattr(queries, job)
    key = ["match_id"] if job == "stream_match_stats" else ["match_id", "bookmaker"]
    from_file = {tuple(r[k] for k in key): r for r in run(spark, sf001).collect()}
    from_folder = {tuple(r[k] for k in key): r for r in run(spark, str(scratch_dir)).collect()}
    assert from_file.keys() == from_folder.keys()


@pytest.mark.parametrize("step", ["write_changes", "write_changes_and_deletes", "_commit"])
def test_a_stopped_refresh_starts_over(spark, sf001, scratch_dir, monkeypatch, step):
    shots = queries.load_shots_query(spark, sf001)
    first = shots.where("match_id % 3 <> 0 or date is null")
    second = shots.where("not (match_id % 3 <> 0 or date is null)")
    root = f"{scratch_dir}/store"
    refresh.refresh_features(spark, first, root, "first")
    owner = refresh if step == "_commit" else refresh.changelog
    real = getattr(owner, step)

    def stop(*args, **kwargs):
        if step != "_commit":
            real(*args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_features(spark, second, root, "second")
    again = refresh.refresh_features(spark, second, root, "second").select("match_id", F.round("home_roll_xg", 9))
    whole = match_features(match_table(shots)).select("match_id", F.round("home_roll_xg", 9))
    assert [r[:] for r in again.orderBy("match_id").collect()] == [r[:] for r in whole.orderBy("match_id").collect()]


@pytest.mark.parametrize("window", [25, 3])
def test_a_late_match_rewrites_only_the_next_rows(spark, sf001, scratch_dir, window):
    shots = queries.load_shots_query(spark, sf001)
    matches = match_table(shots)
    late = matches.orderBy("date", "match_id").collect()[matches.count() * 3 // 4]
    root = f"{scratch_dir}/store"
    refresh.refresh_features(spark, shots.where(F.col("match_id") != late.match_id), root, "first", window)
    stored = refresh.refresh_features(spark, shots.where(F.col("match_id") == late.match_id), root, "late", window)
    columns = ["match_id", F.round("home_roll_xg", 9), F.round("away_venue_points", 9), "rest_days_diff"]
    assert rows(stored.select(*columns).toDF(*"abcd")) == rows(match_features(matches, window).select(*columns).toDF(*"abcd"))
    written = spark.read.parquet(refresh.changelog.batch_path(f"{root}/features", 2)).join(matches.select("match_id", "date"), "match_id")
    assert written.agg(F.min("date")).first()[0] == late.date
    # The match itself, and the next ones of each team at home and away.
    assert written.count() <= 1 + 2 * 2 * window


def test_form_is_made_of_the_matches_in_its_windows(spark, sf001):
    matches = match_table(queries.load_shots_query(spark, sf001))
    late = matches.orderBy("date", "match_id").collect()[matches.count() * 3 // 4]
    row = spark.createDataFrame([(late.match_id, late.home_team)], "match_id long, team string")
    behind = matches_behind(matches, row, window=4)
    assert behind.count() == 1 + 2 * 4
    alone, whole = (
        team_form(table, 4).where((F.col("match_id") == late.match_id) & F.col("is_home")) for table in (behind, matches)
    )
    assert alone.collect() == whole.collect()


def test_a_fixture_does_not_know_its_own_result(spark, sf001):
    matches = match_table(queries.load_shots_query(spark, sf001))
    # Fixtures made up for the test: every played match, as if it were still to come.
    fixtures = matches.select(
        "match_id", F.lit(1).cast("long").alias("competition_id"), F.lit(2020).alias("season"), F.lit(1).alias("matchday"),
        F.col("date").alias("kickoff"), "home_team", "away_team", F.lit("scheduled").alias("status"),
        F.lit(None).cast("long").alias("home_goals"), F.lit(None).cast("long").alias("away_goals"),
        F.lit(None).cast("string").alias("venue"), F.col("date").alias("updated_at"),
    )
    columns = ["match_id", F.round("home_roll_points", 9), F.round("away_roll_xg", 9)]
    ahead = upcoming_fixture_features(matches, fixtures).select(*columns)
    known = match_features(matches).select(*columns)
    assert rows(ahead.toDF("a", "b", "c")) == rows(known.toDF("a", "b", "c"))


def test_stored_names_come_back_unchanged(spark, sf001, scratch_dir):
    features = match_features(match_table(queries.load_shots_query(spark, sf001))).limit(4)
    names = [" outer ", "line\nbreak", "None", 'quote " and , comma']
    odd = features.withColumn("home_team", F.get(F.array(*map(F.lit, names)), F.pmod("match_id", F.lit(4)).cast("int")))
    odd = odd.unionByName(odd.withColumn("home_team", F.lit("line\nbreak")))
    want = sorted(r[0] for r in odd.select("home_team").collect())
    write_feature_table(odd, f"{scratch_dir}/features")
    assert sorted(r[0] for r in read_feature_table(spark, f"{scratch_dir}/features").select("home_team").collect()) == want
