"""Ready-made jobs over a folder of feed tables.

Each function takes a Spark session and the folder holding the feeds as
``<name>.parquet`` and returns a lazy DataFrame.  They are the catalogue of
analyses the library offers; the operators they compose live in
:mod:`matchform.operators`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES, season_of
from matchform.operators import features as feat
from matchform.operators import fixtures as fx
from matchform.operators import betting, cleaning, drift, form, key_players, market, matches, meetings, metrics, quality
from matchform.operators import recalibration, sampling, seasons, squad_turnover, title_race, upcoming
from matchform.plans import  goal_model, modelling, refresh
from matchform.plans.feature_job import feature_table_summary as summarize_feature_table
from matchform.plans.feature_job import run_feature_job
from matchform.session import materialize, scratch_path
from matchform.sources.feature_files import read_feature_table
from matchform.streaming import odds as stream_odds
from matchform.streaming import shots as stream_shots
from matchform.sources import load_shots, read_shot_events, read_table, table_path

FORM_WINDOW = 25
AS_OF = datetime(2026, 1, 5, 0, 0, 0)
RECALIBRATION_CUT = datetime(2025, 7, 1, 0, 0, 0)


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that only the table's own file or folder matches; streams read patterns, not single files."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine feature-input columns of the shot feed."""
    return load_shots(spark, table_path(data_dir, "shot_events"))


def match_table_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_table(shots(spark, data_dir))


# --- shots to matches -------------------------------------------------------


def load_shots_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return shots(spark, data_dir)


def match_side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_side_stats(shots(spark, data_dir))


def match_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_attributes(shots(spark, data_dir))


def match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_table_of(spark, data_dir)


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_results(match_table_of(spark, data_dir))


# --- team form ---------------------------------------------------------------


def team_match_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.team_match_panel(match_table_of(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.team_form(match_table_of(spark, data_dir), FORM_WINDOW)


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.rest_days(match_table_of(spark, data_dir))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.rolling_form(match_table_of(spark, data_dir), FORM_WINDOW)


def rolling_venue_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.rolling_venue_form(match_table_of(spark, data_dir), FORM_WINDOW)


def team_form_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return form.team_form_as_of(match_table_of(spark, data_dir), AS_OF, FORM_WINDOW)


def match_form_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.match_form_joined(match_table_of(spark, data_dir), FORM_WINDOW)


def head_to_head_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return meetings.head_to_head_form(match_table_of(spark, data_dir))


def key_player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player each team relied on most going into a match."""
    return key_players.key_player_form(match_table_of(spark, data_dir), shot_events_of(spark, data_dir), FORM_WINDOW)


def squad_turnover_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a team's threat this season came from newcomers, going into each match."""
    table = materialize(match_table_of(spark, data_dir), "matches")
    return squad_turnover.squad_turnover_form(table, shot_events_of(spark, data_dir))


def cold_start_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.cold_start_matches(match_table_of(spark, data_dir), FORM_WINDOW)


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: one row of pre-match form features and the result per match."""
    return feat.match_features(match_table_of(spark, data_dir), FORM_WINDOW)


# --- season tables -------------------------------------------------------------


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.team_season_table(match_table_of(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasons.outcome_distribution(match_table_of(spark, data_dir))


# --- fixture feed ----------------------------------------------------------------


def fixtures_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fixtures")


def latest_fixture_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the fixture feed into a state table; the newest version of a match wins."""
    root = scratch_path(spark, "fixture-state")
    stream_odds.maintain_fixture_state(
        spark, stream_path(data_dir, "fixtures"), f"{root}/fixtures", f"{root}/checkpoint"
    )
    return stream_odds.current_fixture_state(spark, f"{root}/fixtures")


def shot_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.shot_coverage_gaps(fixtures_of(spark, data_dir), shots(spark, data_dir))


def fixture_score_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    attrs = matches.match_attributes(shots(spark, data_dir))
    return fx.fixture_score_mismatches(fixtures_of(spark, data_dir), attrs)


def competition_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.competition_outcome_rates(fixtures_of(spark, data_dir), read_table(spark, data_dir, "competitions"))


# --- betting market --------------------------------------------------------------


def odds_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bookmaker_odds")


def implied_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.implied_probabilities(odds_of(spark, data_dir))


def closing_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.closing_odds(odds_of(spark, data_dir), fixtures_of(spark, data_dir))


def market_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_consensus(closing_odds(spark, data_dir))


# --- forecasts -------------------------------------------------------------------


def forecasts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "match_forecasts")


def forecasts_with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    results = matches.match_results(match_table_of(spark, data_dir))
    return metrics.forecasts_with_outcomes(forecasts_of(spark, data_dir), results)


def forecast_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.forecast_picks(forecasts_of(spark, data_dir))


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.forecast_scores(forecasts_with_outcomes(spark, data_dir))


def forecast_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = metrics.with_pick(forecasts_with_outcomes(spark, data_dir))
    return metrics.classification_report(labelled, ["forecaster"])


def forecast_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = metrics.with_pick(forecasts_with_outcomes(spark, data_dir))
    return metrics.confusion_counts(labelled, ["forecaster"])


def forecast_calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.calibration_table(forecasts_with_outcomes(spark, data_dir))


def forecast_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = forecasts_with_outcomes(spark, data_dir).drop("issued_at")
    return sampling.seeded_sample(scored, "forecast_id", n=10, seed=42)


def forecast_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = forecasts_with_outcomes(spark, data_dir).drop("issued_at")
    return sampling.preview(scored, ["match_id", "forecast_id"], n=5)


def pre_kickoff_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pre_kickoff_latest_forecasts(forecasts_of(spark, data_dir), fixtures_of(spark, data_dir))


def forecast_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = pre_kickoff_latest_forecasts(spark, data_dir)
    results = matches.match_results(match_table_of(spark, data_dir))
    return metrics.forecast_vs_market(latest, market_consensus(spark, data_dir), results)


def recalibrated_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newer forecasts, corrected by how often each forecaster's earlier ones came true."""
    table = materialize(match_table_of(spark, data_dir), "matches")
    forecasts = forecasts_of(spark, data_dir)
    scored = metrics.forecasts_with_outcomes(forecasts, matches.match_results(table))
    return recalibration.recalibrated_forecasts(forecasts, scored, table, RECALIBRATION_CUT)


def value_bet_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the list of bets that looked profitable before kick-off; returns what they paid."""
    table = materialize(match_table_of(spark, data_dir), "matches")
    bets = betting.value_bets(
        pre_kickoff_latest_forecasts(spark, data_dir),
        closing_odds(spark, data_dir),
        matches.match_results(table),
        table.select("match_id", season_of("date").alias("season")),
    )
    return betting.betting_returns(materialize(bets, "value-bets"))


def league_title_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected final points and title chances in every league season with matches to come."""
    return title_race.league_title_chances(
        fixtures_of(spark, data_dir),
        read_table(spark, data_dir, "competitions"),
        pre_kickoff_latest_forecasts(spark, data_dir),
    )


# --- data quality ----------------------------------------------------------------


def shot_events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shot_events(spark, table_path(data_dir, "shot_events"))


def shot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.shot_quality_report(shot_events_of(spark, data_dir))


def repeated_shot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_shot_rows(shot_events_of(spark, data_dir))


def team_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.team_name_variants(shot_events_of(spark, data_dir))


def cleaned_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the repaired shot log and its quarantine; returns the written shots."""
    root = scratch_path(spark, "cleaned-shots")
    cleaning.write_cleaned_shots(shot_events_of(spark, data_dir), f"{root}/shots", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/shots")


def match_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.match_identity_conflicts(shots(spark, data_dir))


# --- outcome models --------------------------------------------------------------

SPLIT_TEST_SIZE = 0.2
SPLIT_SEED = 42
_LABELLED_ROWS: dict = {}
_FITTED: dict = {}


def _session_key(spark: SparkSession, data_dir: str) -> tuple:
    """Changes with the session and with the files of the shot feed."""
    files = spark.read.format("binaryFile").load(table_path(data_dir, "shot_events"))
    stamp = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *stamp)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input rows with their hold-out flag, stored once per session and folder."""
    key = _session_key(spark, data_dir)
    if key not in _LABELLED_ROWS:
        # The split reads the features several times.
        feats = materialize(match_features(spark, data_dir), "features")
        rows = modelling.model_input(feats, feat.NUMERIC_FEATURES)
        split = sampling.stratified_split(feats, "match_id", "outcome", SPLIT_TEST_SIZE, SPLIT_SEED)
        joined = rows.join(split.select("match_id", "in_test"), "match_id")
        _LABELLED_ROWS[key] = materialize(joined, "labelled-rows")
    return _LABELLED_ROWS[key]


def fitted_model(spark: SparkSession, data_dir: str, model_type: str, holdout: bool = True) -> modelling.FittedModel:
    """The model fitted on the training split (or on every row), kept for scoring."""
    if model_type not in modelling.MODEL_TYPES:
        raise ValueError(f"unknown model_type {model_type!r}")
    key = _session_key(spark, data_dir) + (model_type, holdout)
    if key not in _FITTED:
        rows = labelled_rows(spark, data_dir)
        train = rows.where(~F.col("in_test")) if holdout else rows
        model = modelling.fit(model_type, train, feat.NUMERIC_FEATURES)
        model.n_train = train.count()
        _FITTED[key] = model
    return _FITTED[key]


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(spark, data_dir).where(F.col("in_test"))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.model_input(match_features(spark, data_dir), feat.NUMERIC_FEATURES)


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = match_features(spark, data_dir)
    return sampling.stratified_split(feats, "match_id", "outcome", SPLIT_TEST_SIZE, SPLIT_SEED)


def train_and_evaluate(spark: SparkSession, data_dir: str, model_type: str) -> DataFrame:
    model = fitted_model(spark, data_dir, model_type)
    return modelling.evaluate(model, test_rows(spark, data_dir))


def train_and_evaluate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_evaluate(spark, data_dir, "rf")


def train_and_evaluate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_evaluate(spark, data_dir, "xgb")


def holdout_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's scores of the held-out matches, kept for the reports on them."""
    key = _session_key(spark, data_dir) + ("holdout",)
    if key not in _FITTED:
        _FITTED[key] = modelling.holdout_scores(fitted_model(spark, data_dir, "rf"), test_rows(spark, data_dir))
    return _FITTED[key]


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = holdout_probabilities(spark, data_dir)
    return metrics.classification_report(scored, [], truth="true_outcome", predicted="prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    return modelling.importance_table(spark, fitted_model(spark, data_dir, "rf"))


def top_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = modelling.ranked_importances(feature_importances(spark, data_dir), top_n=15)
    return ranked.select("rank", "feature", "importance")


def boosted_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    table = modelling.importance_table(spark, fitted_model(spark, data_dir, "xgb"))
    return modelling.ranked_importances(table).select("feature", "importance", "rank")


def holdout_prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = holdout_probabilities(spark, data_dir).select(
        "match_id", "prob_away", "prob_draw", "prob_home", "true_outcome"
    )
    return sampling.seeded_sample(scored, "match_id", n=10, seed=42)


# --- fixtures still to be played ---------------------------------------------------


def upcoming_fixture_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return upcoming.upcoming_fixture_features(match_table_of(spark, data_dir), fixtures_of(spark, data_dir), FORM_WINDOW)


def score_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest fitted on every played match with features, applied once to each upcoming fixture."""
    model = fitted_model(spark, data_dir, "rf", holdout=False)
    feats = upcoming_fixture_features(spark, data_dir)
    rows = feats.select(
        "match_id", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in feat.NUMERIC_FEATURES]).alias("features")
    )
    return model.score(rows).select("match_id", "prob_away", "prob_draw", "prob_home", "prediction")


def goal_model_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goals and results to expect of every scheduled match, from ratings of all past scores."""
    scheduled = latest_fixture_state(spark, data_dir).where(F.col("status") == "scheduled")
    return goal_model.goal_forecasts(materialize(match_attributes(spark, data_dir), "matches"), scheduled)


def upcoming_bet_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Our price of every upcoming match beside the bookmakers' best one."""
    closing = materialize(closing_odds(spark, data_dir), "closing-odds")
    return betting.bet_sheet(score_upcoming_fixtures(spark, data_dir), closing, market.market_consensus(closing))


# --- the batch feature job and the stored table ------------------------------------


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the feature job into a fresh folder of the shared scratch area; returns the written table."""
    output = scratch_path(spark, "feature-table")
    return run_feature_job(spark, table_path(data_dir, "shot_events"), output, FORM_WINDOW)


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    output = scratch_path(spark, "feature-table")
    run_feature_job(spark, table_path(data_dir, "shot_events"), output, FORM_WINDOW)
    return read_feature_table(spark, output)


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_feature_table(feature_job(spark, data_dir))


def match_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_attributes(spark, data_dir).select("match_id", season_of("date").alias("season"))


# --- incremental refresh and streams ---------------------------------------------

REFRESH_CUT = datetime(2025, 1, 1, 0, 0, 0)


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the stored table from rows loaded before the cut, then applies the rest (twice)."""
    root = scratch_path(spark, "feature-store")
    events = load_shots_with_load_time(spark, data_dir)
    cut = F.lit(REFRESH_CUT).cast("timestamp_ntz")
    first = events.where(F.col("ingested_at") < cut).drop("ingested_at")
    second = events.where(F.col("ingested_at") >= cut).drop("ingested_at")
    refresh.refresh_features(spark, first, root, "before-cut", FORM_WINDOW)
    refresh.refresh_features(spark, second, root, "from-cut", FORM_WINDOW)
    return refresh.refresh_features(spark, second, root, "from-cut", FORM_WINDOW)


def load_shots_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine feature-input columns plus ``ingested_at``."""
    from matchform.sources.shots import FEATURE_INPUT_COLUMNS

    events = shot_events_of(spark, data_dir)
    return events.select(*[n for n, _ in FEATURE_INPUT_COLUMNS], "ingested_at").withColumn(
        "xG", F.nanvl(F.col("xG"), F.lit(None).cast("double"))
    )


def stream_shot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the shot table into a landing table (rows with a match id) and a quarantine."""
    root = scratch_path(spark, "shot-ingest")
    stream_shots.ingest_shots(
        spark, stream_path(data_dir, "shot_events"), f"{root}/landing", f"{root}/quarantine", f"{root}/checkpoints"
    )
    return spark.read.parquet(f"{root}/landing")


def stream_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "match-stream")
    stream_shots.maintain_match_table(
        spark, stream_path(data_dir, "shot_events"), f"{root}/matches", f"{root}/checkpoint"
    )
    return stream_shots.current_match_table(spark, f"{root}/matches")


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "form-stream")
    stream_shots.maintain_team_form(
        spark, stream_path(data_dir, "shot_events"), f"{root}/matches", f"{root}/form", f"{root}/checkpoint", FORM_WINDOW
    )
    return stream_shots.current_team_form(spark, f"{root}/form")


def stream_latest_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "odds-stream")
    stream_odds.maintain_latest_odds(spark, stream_path(data_dir, "bookmaker_odds"), f"{root}/odds", f"{root}/checkpoint")
    return stream_odds.current_latest_odds(spark, f"{root}/odds")
