"""Feature job round trip, feature profiles, model input and the hold-out split."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators import features, metrics, sampling
from matchform.plans import modelling
from matchform.plans.feature_job import feature_table_summary, run_feature_job
from matchform.sources.feature_files import FEATURE_TABLE_COLUMNS, read_feature_table
from tests.oracle import assert_matches_sql, duckdb_rows


def test_feature_job_writes_the_feature_rows(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "features")
    written = run_feature_job(spark, os.path.join(sf001, "shot_events.parquet"), out)
    assert written.columns == [c for c, _ in FEATURE_TABLE_COLUMNS]
    n = assert_matches_sql(written, sf001, features.FEATURE_JOB_SQL)
    # A rerun replaces the output rather than adding to it.
    again = run_feature_job(spark, os.path.join(sf001, "shot_events.parquet"), out)
    assert again.count() == n
    summary = feature_table_summary(again).first()
    assert summary["n_columns"] == 20 and list(summary["columns"]) == written.columns


def test_feature_job_fails_without_input(spark, scratch_dir):
    out = os.path.join(scratch_dir, "never")
    with pytest.raises(Exception):
        run_feature_job(spark, os.path.join(scratch_dir, "missing.parquet"), out)
    assert not os.path.exists(out)


def test_feature_job_fails_on_missing_column(spark, sf001, scratch_dir):
    src = os.path.join(scratch_dir, "no_xg")
    spark.read.parquet(os.path.join(sf001, "shot_events.parquet")).drop("xG").write.parquet(src)
    out = os.path.join(scratch_dir, "never")
    with pytest.raises(ValueError, match="xG"):
        run_feature_job(spark, src, out)
    assert not os.path.exists(out)


def test_csv_input_with_reordered_columns_and_missing_tokens(spark, sf001, scratch_dir):
    """Shots as text, columns shuffled, NaN written as a token: same features."""
    shots = spark.read.parquet(os.path.join(sf001, "shot_events.parquet"))
    cols = list(reversed(shots.columns))
    text = shots.select(*[F.col(c).cast("string").alias(c) for c in cols])
    text = text.withColumn("xG", F.when(F.col("xG") == "NaN", F.lit("NA")).otherwise(F.col("xG")))
    src = os.path.join(scratch_dir, "shots_csv")
    text.write.option("header", True).csv(src)
    out = os.path.join(scratch_dir, "features_from_csv")
    written = run_feature_job(spark, src, out, fmt="csv")
    assert_matches_sql(written, sf001, features.FEATURE_JOB_SQL)


def test_stored_table_reads_missing_tokens_as_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stored")
    os.makedirs(path)
    header = ",".join(c for c, _ in FEATURE_TABLE_COLUMNS)
    row = ["A", "B"] + ["NA", "NaN", "null", ""] + ["1.5"] * 10 + ["home", "-3", "5", "12"]
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(header + "\n" + ",".join(row) + "\n")
    got = read_feature_table(spark, path).first()
    assert got["home_roll_xg"] is None and got["home_roll_points"] is None
    assert got["home_roll_goals_conceded"] is None and got["home_roll_goals_scored"] is None
    assert got["rest_days_diff"] == -3 and got["hour"] == 12


def test_model_input_vector_and_label_index(spark, sf001):
    rows = queries.model_input(spark, sf001)
    assert rows.columns == ["match_id", "features", "label", "label_index"]
    sample = rows.first()
    assert len(sample["features"]) == 17
    assert {r["label"]: r["label_index"] for r in rows.select("label", "label_index").distinct().collect()} == {
        "away": 0,
        "draw": 1,
        "home": 2,
    }


def test_model_input_needs_an_outcome(spark):
    df = spark.createDataFrame([(1, 1.0)], "match_id bigint, x double")
    with pytest.raises(ValueError):
        modelling.model_input(df)


def _split_counts(rows):
    n = len(rows)
    t = math.ceil(0.2 * n)
    return n, t


def test_split_sizes_follow_the_quota_rule(spark, sf001):
    split = queries.stratified_holdout_split(spark, sf001).collect()
    n, t = _split_counts(split)
    test = [r for r in split if r["in_test"]]
    assert len(split) == len({r["match_id"] for r in split})
    assert len(test) == t
    per_class = {}
    for r in split:
        per_class.setdefault(r["outcome"], [0, 0])
        per_class[r["outcome"]][0] += 1
        per_class[r["outcome"]][1] += int(r["in_test"])
    base = {c: (t * nc) // n for c, (nc, _) in per_class.items()}
    rem = sorted(per_class, key=lambda c: (-((t * per_class[c][0]) - base[c] * n), c))
    left = t - sum(base.values())
    for i, c in enumerate(rem):
        assert per_class[c][1] == base[c] + (1 if i < left else 0)


def test_split_ignores_row_order_and_partitioning(spark, sf001):
    feats = queries.match_features(spark, sf001).select("match_id", "outcome")
    a = sampling.stratified_split(feats, "match_id", "outcome", 0.2, 42)
    b = sampling.stratified_split(feats.repartition(5).orderBy(F.rand(7)), "match_id", "outcome", 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_rejects_a_single_member_class(spark):
    df = spark.createDataFrame([(i, "home") for i in range(10)] + [(99, "draw")], "match_id bigint, outcome string")
    with pytest.raises(Exception, match="single row"):
        sampling.stratified_split(df, "match_id", "outcome").collect()


def test_seeded_sample_is_stable(spark, sf001):
    scored = queries.forecasts_with_outcomes(spark, sf001)
    a = sampling.seeded_sample(scored, "forecast_id", 10, 42).collect()
    b = sampling.seeded_sample(scored.repartition(3).orderBy(F.rand(1)), "forecast_id", 10, 42).collect()
    assert len(a) == 10 and sorted(a) == sorted(b)
    ids = {r["forecast_id"] for r in a}
    assert len(ids) == 10


def test_preview_takes_the_first_rows(spark, sf001):
    got = [r["forecast_id"] for r in queries.forecast_preview(spark, sf001).collect()]
    sql = metrics.FORECASTS_WITH_OUTCOMES_SQL + "\nORDER BY match_id, forecast_id LIMIT 5"
    _, rows = duckdb_rows(sf001, sql)
    assert got == [r[0] for r in rows]
