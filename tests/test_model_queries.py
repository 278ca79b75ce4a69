"""The model jobs through their own functions, with small models, and training from a stored table."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators.features import NUMERIC_FEATURES
from matchform.plans import modelling
from matchform.sources.feature_files import write_feature_table

CLASSES = {"away", "draw", "home"}
SMALL = {"rf": {"num_trees": 10, "max_depth": 5}, "xgb": {"rounds": 2, "max_depth": 3}}


@pytest.fixture(scope="module", autouse=True)
def small_models():
    """Fits small models, and keeps them apart from those of other tests."""
    fit = modelling.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "fit", lambda kind, train, names: fit(kind, train, names, **SMALL[kind]))
        patch.setattr(queries, "_FITTED", {})
        yield


@pytest.fixture(scope="module")
def in_test(spark, sf001):
    split = queries.stratified_holdout_split(spark, sf001)
    return {r["match_id"]: r["outcome"] for r in split.where("in_test").collect()}


@pytest.mark.parametrize("job,kind", [("train_and_evaluate_forest", "rf"), ("train_and_evaluate_boosted", "xgb")])
def test_evaluation_covers_the_split(spark, sf001, in_test, job, kind):
    (row,) = getattr(queries, job)(spark, sf001).collect()
    assert (row["model_type"], row["n_test"], row["n_features"]) == (kind, len(in_test), 17)
    assert row["n_train"] + row["n_test"] == queries.match_features(spark, sf001).count()
    assert 0 <= row["accuracy"] <= 1 and row["log_loss"] > 0


def test_holdout_probabilities_and_report(spark, sf001, in_test):
    scored = queries.holdout_probabilities(spark, sf001).collect()
    assert {r["match_id"]: r["true_outcome"] for r in scored} == in_test and len(scored) == len(in_test)
    assert all(math.isclose(r["prob_away"] + r["prob_draw"] + r["prob_home"], 1, abs_tol=1e-9) for r in scored)
    report = {r["label"]: r["support"] for r in queries.holdout_classification_report(spark, sf001).collect()}
    assert all(report[c] == sum(v == c for v in in_test.values()) for c in CLASSES)


def test_importances(spark, sf001):
    plain = {r["feature"]: r["importance"] for r in queries.feature_importances(spark, sf001).collect()}
    assert set(plain) == set(NUMERIC_FEATURES) and math.isclose(sum(plain.values()), 1, abs_tol=1e-9)
    top = sorted(queries.top_feature_importances(spark, sf001).collect(), key=lambda r: r["rank"])
    expected = sorted(plain.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
    assert [(r["feature"], r["importance"]) for r in top] == expected
    boosted = queries.boosted_feature_importances(spark, sf001).collect()
    assert sorted(r["rank"] for r in boosted) == list(range(1, 18))


def test_every_upcoming_fixture_is_scored(spark, sf001):
    scored = queries.score_upcoming_fixtures(spark, sf001).collect()
    fixtures = queries.upcoming_fixture_features(spark, sf001).select("match_id").collect()
    assert sorted(r["match_id"] for r in scored) == sorted(r["match_id"] for r in fixtures)
    assert {r["prediction"] for r in scored} <= CLASSES


def test_training_from_a_stored_table_uses_extra_numbers(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "features")
    # Made up for the test: a number that gives the outcome away, and a text column.
    told = queries.match_features(spark, sf001).withColumn(
        "told", F.when(F.col("outcome") == "home", 2.5).when(F.col("outcome") == "draw", 1.5)
    ).withColumn("note", F.concat(F.lit("n"), F.col("hour")))
    write_feature_table(told, path, extra=("told", "note"))
    model, scores = modelling.train_from_feature_table(spark, path)
    row = scores.first()
    assert set(row["feature_names"]) == {*NUMERIC_FEATURES, "told"} and row["feature_names"][-1] == "told"
    n = told.count()
    assert row["n_test"] == math.ceil(0.2 * n) and row["n_train"] + row["n_test"] == n
    assert row["accuracy"] > 0.6 and max(model.importances(), key=lambda kv: kv[1])[0] == "told"

    write_feature_table(told, path)
    _, scores = modelling.train_from_feature_table(spark, path)
    assert len(scores.first()["feature_names"]) == 17


def test_training_needs_a_known_model_and_an_outcome(spark, scratch_dir):
    path = os.path.join(scratch_dir, "bare")
    spark.createDataFrame([(1.0,)], "x double").write.option("header", True).csv(path)
    with pytest.raises(ValueError, match="outcome"):
        modelling.train_from_feature_table(spark, path)
    with pytest.raises(ValueError, match="svm"):
        modelling.train_from_feature_table(spark, path, "svm")
