"""Model laws on a relabelled copy with a planted signal, and metric tables."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators import features, metrics, sampling
from matchform.plans import modelling


@pytest.fixture(scope="module")
def planted(spark, sf001):
    """Feature rows relabelled from the points gap, so form really predicts the outcome."""
    feats = queries.match_features(spark, sf001)
    d = F.col("home_roll_points") - F.col("away_roll_points")
    relabelled = feats.withColumn(
        "outcome", F.when(d > 0.15, "home").when(d < -0.15, "away").otherwise("draw")
    )
    rows = modelling.model_input(relabelled, features.NUMERIC_FEATURES)
    split = sampling.stratified_split(relabelled, "match_id", "outcome", 0.2, 42)
    return rows.join(split.select("match_id", "in_test"), "match_id").cache()


@pytest.mark.parametrize("model_type,overrides", [("rf", {"num_trees": 40, "max_depth": 10}), ("xgb", {"rounds": 10})])
def test_models_learn_the_planted_signal(spark, planted, model_type, overrides):
    train = planted.where(~F.col("in_test"))
    test = planted.where(F.col("in_test"))
    model = modelling.fit(model_type, train, features.NUMERIC_FEATURES, **overrides)
    row = modelling.evaluate(model, test, n_train=train.count()).first()
    assert row["accuracy"] >= 0.7
    assert row["log_loss"] >= 0 and row["n_features"] == 17
    scored = modelling.holdout_scores(model, test).collect()
    for r in scored:
        probs = [r["prob_away"], r["prob_draw"], r["prob_home"]]
        assert all(0.0 <= p <= 1.0 for p in probs)
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-9)
        best = max(probs)
        assert r["prediction"] == ["away", "draw", "home"][probs.index(best)]
    ranked = sorted(model.importances(), key=lambda kv: -kv[1])
    assert math.isclose(sum(v for _, v in ranked), 1.0, abs_tol=1e-9)
    assert {ranked[0][0], ranked[1][0]} == {"home_roll_points", "away_roll_points"}


def test_metrics_agree_with_mllib_evaluator(spark, planted):
    train = planted.where(~F.col("in_test"))
    test = planted.where(F.col("in_test"))
    model = modelling.fit("rf", train, features.NUMERIC_FEATURES, num_trees=20, max_depth=6)
    scored = modelling.holdout_scores(model, test)
    ours = metrics.forecast_scores(scored, group_cols=[]).first()
    idx = {"away": 0.0, "draw": 1.0, "home": 2.0}
    as_ml = scored.select(
        F.udf(lambda s: idx[s], "double")("true_outcome").alias("label"),
        F.udf(lambda s: idx[s], "double")("prediction").alias("prediction"),
    )
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(as_ml)
    assert math.isclose(ours["accuracy"], acc, abs_tol=1e-12)


def test_unknown_model_type_is_an_error(spark, planted):
    with pytest.raises(ValueError):
        modelling.fit("svm", planted, features.NUMERIC_FEATURES)


def test_hand_worked_report(spark):
    rows = [
        ("home", 0.125, 0.125, 0.75),
        ("home", 0.25, 0.25, 0.5),
        ("home", 0.5, 0.25, 0.25),
        ("draw", 0.25, 0.25, 0.5),
        ("away", 0.5, 0.25, 0.25),
        ("away", 0.375, 0.25, 0.375),
    ]
    df = spark.createDataFrame(rows, "true_outcome string, prob_away double, prob_draw double, prob_home double")
    df = df.withColumn("forecaster", F.lit("f"))
    score = metrics.forecast_scores(df).first()
    assert math.isclose(score["accuracy"], 4 / 6) and math.isclose(score["log_loss"], 0.904566, abs_tol=1e-6)
    report = {r["label"]: r for r in metrics.classification_report(metrics.with_pick(df), ["forecaster"]).collect()}
    expect = {
        "away": (0.6667, 1.0, 0.8, 2),
        "draw": (0.0, 0.0, 0.0, 1),
        "home": (0.6667, 0.6667, 0.6667, 3),
        "macro avg": (0.4444, 0.5556, 0.4889, 6),
        "weighted avg": (0.5556, 0.6667, 0.6, 6),
    }
    for label, (p, r, f1, support) in expect.items():
        got = report[label]
        assert round(got["precision"], 4) == p and round(got["recall"], 4) == r
        assert round(got["f1"], 4) == f1 and got["support"] == support
