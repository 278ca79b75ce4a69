"""Outcome models: model matrix, split, tree ensembles, scoring and importances.

Learners are distributed tree ensembles:

* ``rf``: a multi-class random forest (Gini impurity, bootstrap samples,
  ``floor(sqrt(k))`` features tried per split, no limit on depth) whose trees are
  spread over the cluster (:mod:`matchform.plans.forest`).  MLlib's forest keeps every
  tree on the Spark driver, and counts 32 bins for each of millions of small nodes.
* ``xgb``: gradient-boosted trees on the softmax loss, one tree per class and
  round (:mod:`matchform.plans.boosting`).  MLlib's own boosting has two classes.

Training rows are written once to the shared checkpoint folder and sampled by
their ``match_id``, so the same input in any order gives the same fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.functions.football import OUTCOMES
from matchform.functions.probability import pick
from matchform.operators.metrics import forecast_scores
from matchform.operators.ordinal import with_positions
from matchform.operators.sampling import stratified_split
from matchform.plans.boosting import BoostedParams, fit_boosted_trees
from matchform.plans.forest import ForestParams, fit_random_forest
from matchform.session import materialize
from matchform.sources.feature_files import read_training_table

KEY_COLUMNS = ("match_id",)
LABEL = "outcome"
MODEL_TYPES = ("rf", "xgb")


def numeric_feature_names(df: DataFrame) -> list[str]:
    """Numeric columns of a feature table, in column order; keys and the label excluded."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in KEY_COLUMNS and f.name != LABEL
    ]


def label_index(label: Column) -> Column:
    """Class index in alphabetical order (away 0, draw 1, home 2); an unseen label fails."""
    idx = F.array_position(F.array(*[F.lit(c) for c in OUTCOMES]), label) - F.lit(1)
    bad = F.raise_error(F.concat(F.lit("unseen outcome label: "), F.coalesce(label, F.lit("NULL"))))
    return F.when(idx >= 0, idx).otherwise(bad).cast("int")


def model_input(features: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``match_id``, the numeric features as one ordered double array, the label and its index."""
    if LABEL not in features.columns:
        raise ValueError(f"feature table has no {LABEL!r} column")
    names = names or numeric_feature_names(features)
    vector = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in names])
    return features.select(
        "match_id", vector.alias("features"), F.col(LABEL).alias("label"), label_index(F.col(LABEL)).alias("label_index")
    )


@dataclass
class FittedModel:
    """A fitted outcome model: the learner(s), feature names and model type."""

    model_type: str
    feature_names: list[str]
    learners: list = field(default_factory=list)
    n_train: int = 0

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds prob_away, prob_draw, prob_home and prediction to rows with ``features``."""
        if self.model_type == "rf":
            scored = self.learners[0].with_probabilities(rows, "_mf_probs")
        else:
            scored = rows.withColumn("_mf_probs", self.learners[0].probabilities("features"))
        out = scored.select(*rows.columns, *[F.col("_mf_probs")[i].alias(f"prob_{c}") for i, c in enumerate(OUTCOMES)])
        return out.withColumn("prediction", pick("prob_away", "prob_draw", "prob_home"))

    def importances(self) -> list[tuple[str, float]]:
        """(feature, importance) pairs; the importances are >= 0 and sum to 1."""
        if not self.learners:
            raise AttributeError("the model has no feature importances")
        if self.model_type == "xgb":
            return list(zip(self.feature_names, self.learners[0].mean_gains(len(self.feature_names))))
        found = self.learners[0].importances()
        total = float(found.sum())
        return [(name, float(x) / total if total > 0 else 1.0 / len(found)) for name, x in zip(self.feature_names, found)]


def _training_rows(train: DataFrame) -> DataFrame:
    return materialize(train.select("match_id", "features", "label_index"), "training-rows")


def fit_forest(train: DataFrame, feature_names: list[str], params: ForestParams | None = None) -> FittedModel:
    """Fits the random forest on model-input rows (``features``, ``label_index``)."""
    model = fit_random_forest(_training_rows(train), len(feature_names), len(OUTCOMES), params or ForestParams())
    return FittedModel("rf", list(feature_names), [model])


def fit_boosted(train: DataFrame, feature_names: list[str], params: BoostedParams | None = None) -> FittedModel:
    """Fits boosted trees for all classes jointly on model-input rows."""
    model = fit_boosted_trees(_training_rows(train), len(feature_names), len(OUTCOMES), params or BoostedParams())
    return FittedModel("xgb", list(feature_names), [model])


def fit(model_type: str, train: DataFrame, feature_names: list[str], **overrides) -> FittedModel:
    """Fits ``rf`` or ``xgb``; any other model type is an error."""
    if model_type == "rf":
        return fit_forest(train, feature_names, ForestParams(**overrides))
    if model_type == "xgb":
        return fit_boosted(train, feature_names, BoostedParams(**overrides))
    raise ValueError(f"unknown model_type {model_type!r}; expected one of {MODEL_TYPES}")


def holdout_scores(model: FittedModel, test: DataFrame) -> DataFrame:
    """Probabilities, pick and true outcome of each test row."""
    scored = model.score(test.select("match_id", "features", "label"))
    return scored.select(
        "match_id", "prob_away", "prob_draw", "prob_home", "prediction", F.col("label").alias("true_outcome")
    )


def evaluate(model: FittedModel, test: DataFrame, n_train: int | None = None) -> DataFrame:
    """One row: model type, split sizes, feature count, hold-out accuracy and log-loss."""
    scored = holdout_scores(model, test)
    summary = forecast_scores(scored, group_cols=[])
    return summary.select(
        F.lit(model.model_type).alias("model_type"),
        F.lit(int(n_train if n_train is not None else model.n_train)).cast("bigint").alias("n_train"),
        F.col("n").cast("bigint").alias("n_test"),
        F.lit(len(model.feature_names)).cast("int").alias("n_features"),
        "accuracy",
        "log_loss",
    )


def train_from_feature_table(
    spark: SparkSession, path: str, model_type: str = "rf", test_size: float = 0.2, seed: int = 42, **overrides
) -> tuple[FittedModel, DataFrame]:
    """Trains and evaluates on a stored feature table, using every numeric column it holds.

    The table needs no key: rows are numbered in the order of their contents'
    hashes, so the split depends on the contents and ``seed`` alone.  Missing
    numbers count as 0.  Returns the model and one row with ``model_type``,
    ``n_train``, ``n_test``, ``feature_names``, ``accuracy`` and ``log_loss``.
    """
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model_type {model_type!r}; expected one of {MODEL_TYPES}")
    table = read_training_table(spark, path, LABEL)
    names = numeric_feature_names(table)
    vector = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)) for c in names])
    contents = F.to_json(F.struct(*[F.col(f"`{c}`") for c in table.columns]))
    rows = table.select(
        vector.alias("features"),
        F.col(LABEL).alias("label"),
        label_index(F.col(LABEL)).alias("label_index"),
        F.xxhash64(contents).alias("_hash1"),
        F.xxhash64(F.lit(seed), contents).alias("_hash2"),
    )
    rows = with_positions(rows, [], ["_hash1", "_hash2"], name="match_id", label="training-table")
    split = stratified_split(rows, "match_id", "label", test_size, seed).select("match_id", "in_test")
    rows = materialize(rows.join(split, "match_id"), "split-rows")
    train = rows.where(~F.col("in_test"))
    model = fit(model_type, train, names, **overrides)
    model.n_train = train.count()
    scores = evaluate(model, rows.where("in_test"))
    listed = F.array(*[F.lit(n) for n in names]).alias("feature_names")
    return model, scores.select("model_type", "n_train", "n_test", listed, "accuracy", "log_loss")


def importance_table(spark, model: FittedModel) -> DataFrame:
    """(feature, importance) for every model feature."""
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(model.importances(), schema)


def ranked_importances(table: DataFrame, top_n: int | None = None) -> DataFrame:
    """Importances ranked 1.. by importance descending, ties by feature name."""
    from pyspark.sql import Window

    order = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    ranked = table.withColumn("rank", F.row_number().over(order).cast("int"))
    if top_n is not None:
        ranked = ranked.where(F.col("rank") <= int(top_n))
    return ranked
