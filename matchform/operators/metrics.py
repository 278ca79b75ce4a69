"""Scoring of probability forecasts: picks, accuracy, log-loss, per-class
reports, confusion counts and calibration.

Every metric starts from a *scored table*: one row per forecast with three
class probabilities and the true outcome.  Metrics are map-side-combined
aggregates, so a forecaster (or class) holding most rows never funnels its
rows through one task; the per-class report works on the small confusion
table only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES
from matchform.functions.probability import (
    clipped_log_loss,
    pick,
    probability_of,
    valid_probabilities,
)
from matchform.operators.fixtures import kickoffs

PROBS = ["prob_away", "prob_draw", "prob_home"]


def forecast_picks(forecasts: DataFrame) -> DataFrame:
    """The class each forecast picks (greatest probability; ties to away, draw, home)."""
    present = F.col("prob_away").isNotNull() & F.col("prob_draw").isNotNull() & F.col("prob_home").isNotNull()
    return forecasts.where(present).select("forecast_id", pick(*PROBS).alias("predicted"))


def forecasts_with_outcomes(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Forecasts with usable probabilities joined to their match's true result."""
    usable = forecasts.where(valid_probabilities(*PROBS))
    truth = results.select("match_id", F.col("outcome").alias("true_outcome"))
    return usable.join(truth, "match_id").select(
        "forecast_id", "match_id", "forecaster", "issued_at", *PROBS, "true_outcome"
    )


def with_pick(scored: DataFrame, name: str = "predicted") -> DataFrame:
    return scored.withColumn(name, pick(*PROBS))


def true_class_log_loss(truth: str = "true_outcome") -> Column:
    return clipped_log_loss(probability_of(F.col(truth), *PROBS))


def forecast_scores(scored: DataFrame, group_cols: list[str] | None = None, truth: str = "true_outcome") -> DataFrame:
    """Rows, accuracy of the pick and mean clipped log-loss per group."""
    group_cols = group_cols if group_cols is not None else ["forecaster"]
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((pick(*PROBS) == F.col(truth)).cast("double")).alias("accuracy"),
        F.avg(true_class_log_loss(truth)).alias("log_loss"),
    )


def confusion_counts(
    labelled: DataFrame, group_cols: list[str], truth: str = "true_outcome", predicted: str = "predicted"
) -> DataFrame:
    """Counts of (truth, prediction) pairs that occur, per group."""
    return labelled.groupBy(*group_cols, F.col(truth).alias("true_outcome"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def classification_report(
    labelled: DataFrame, group_cols: list[str], truth: str = "true_outcome", predicted: str = "predicted"
) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages.

    Classes are those seen among the truths or the predictions of the group;
    an undefined ratio is 0.  Both averages carry the group's row count as
    support.
    """
    confusion = confusion_counts(labelled, group_cols, truth, predicted)
    hit = F.when(F.col("true_outcome") == F.col("predicted"), F.col("n")).otherwise(F.lit(0))
    as_truth = F.struct(
        F.col("true_outcome").alias("label"), hit.alias("tp"), F.col("n").alias("support"), F.lit(0).cast("bigint").alias("picked")
    )
    as_pick = F.struct(
        F.col("predicted").alias("label"), F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("support"), F.col("n").alias("picked")
    )
    per_class = (
        confusion.select(*group_cols, F.inline(F.array(as_truth, as_pick)))
        .groupBy(*group_cols, "label")
        .agg(F.sum("tp").alias("tp"), F.sum("support").alias("support"), F.sum("picked").alias("picked"))
    )
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("picked")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    scored = per_class.select(*group_cols, "label", precision.alias("precision"), recall.alias("recall"), "support")
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    classes = scored.withColumn("f1", f1).select(
        *group_cols, "label", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )
    total = F.sum("support")

    def weighted(c: str) -> Column:
        return F.coalesce(F.try_divide(F.sum(F.col(c) * F.col("support")), total), F.lit(0.0))

    averages = classes.groupBy(*group_cols).agg(
        F.avg("precision").alias("m_p"),
        F.avg("recall").alias("m_r"),
        F.avg("f1").alias("m_f"),
        weighted("precision").alias("w_p"),
        weighted("recall").alias("w_r"),
        weighted("f1").alias("w_f"),
        total.cast("bigint").alias("n"),
    )
    macro = F.struct(F.lit("macro avg").alias("label"), F.col("m_p").alias("precision"), F.col("m_r").alias("recall"), F.col("m_f").alias("f1"), F.col("n").alias("support"))
    weighted_row = F.struct(F.lit("weighted avg").alias("label"), F.col("w_p").alias("precision"), F.col("w_r").alias("recall"), F.col("w_f").alias("f1"), F.col("n").alias("support"))
    summary = averages.select(*group_cols, F.inline(F.array(macro, weighted_row)))
    return classes.unionByName(summary)


def calibration_table(scored: DataFrame, group_cols: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Per group, class and probability bin: rows, mean normalised probability, observed rate."""
    group_cols = group_cols if group_cols is not None else ["forecaster"]
    total = F.col("prob_away") + F.col("prob_draw") + F.col("prob_home")
    per_class = F.array(
        *[
            F.struct(F.lit(c).alias("class"), (F.col(f"prob_{c}") / total).alias("p"))
            for c in OUTCOMES
        ]
    )
    long = scored.select(*group_cols, "true_outcome", F.inline(per_class))
    binned = long.withColumn("bin", F.least(F.lit(bins), F.floor(F.lit(float(bins)) * F.col("p")) + F.lit(1)).cast("int"))
    return binned.groupBy(*group_cols, "class", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("p").alias("mean_prob"),
        F.avg((F.col("true_outcome") == F.col("class")).cast("double")).alias("observed_rate"),
    )


def pre_kickoff_latest_forecasts(forecasts: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Each forecaster's last forecast per match issued no later than kick-off."""
    ko = kickoffs(fixtures).select("match_id", "kickoff")
    pre = forecasts.join(ko, "match_id").where(F.col("issued_at") <= F.col("kickoff"))
    latest = pre.groupBy("forecaster", "match_id").agg(F.max(F.struct("issued_at", "forecast_id", *PROBS)).alias("_v"))
    return latest.select(
        "forecaster",
        "match_id",
        F.col("_v.forecast_id").alias("forecast_id"),
        F.col("_v.issued_at").alias("issued_at"),
        *[F.col(f"_v.{c}").alias(c) for c in PROBS],
    )


def forecast_vs_market(latest: DataFrame, consensus: DataFrame, results: DataFrame) -> DataFrame:
    """Per forecaster, its pre-match log-loss and the market's on the same matches."""
    usable = latest.where(valid_probabilities(*PROBS))
    market = consensus.select("match_id", *[F.col(c).alias(f"m_{c}") for c in PROBS])
    truth = results.select("match_id", F.col("outcome").alias("true_outcome"))
    both = usable.join(market, "match_id").join(truth, "match_id")
    market_q = probability_of(F.col("true_outcome"), *[F.col(f"m_{c}") for c in PROBS])
    per = both.groupBy("forecaster").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.avg(true_class_log_loss()).alias("forecaster_log_loss"),
        F.avg(clipped_log_loss(market_q)).alias("market_log_loss"),
    )
    return per.withColumn("delta", F.col("forecaster_log_loss") - F.col("market_log_loss"))


# Reference SQL (DuckDB dialect) over the scored forecast table.
def scored_forecasts_ctes() -> str:
    from matchform.operators.matches import MATCH_TABLE_CTES

    return (
        MATCH_TABLE_CTES
        + """,
scored AS (
  SELECT f.forecast_id, f.match_id, f.forecaster, f.issued_at, f.prob_away, f.prob_draw, f.prob_home,
         CASE WHEN m.home_goals > m.away_goals THEN 'home' WHEN m.home_goals = m.away_goals THEN 'draw' ELSE 'away' END AS true_outcome
  FROM match_forecasts f JOIN match_table m ON m.match_id = f.match_id
  WHERE f.prob_away IS NOT NULL AND f.prob_draw IS NOT NULL AND f.prob_home IS NOT NULL
    AND f.prob_away + f.prob_draw + f.prob_home > 0
),
picked AS (
  SELECT *,
         CASE WHEN prob_away >= prob_draw AND prob_away >= prob_home THEN 'away'
              WHEN prob_draw >= prob_home THEN 'draw' ELSE 'home' END AS predicted,
         CASE true_outcome WHEN 'away' THEN prob_away WHEN 'draw' THEN prob_draw ELSE prob_home END
           / (prob_away + prob_draw + prob_home) AS q
  FROM scored
)"""
    )


FORECASTS_WITH_OUTCOMES_SQL = "WITH" + scored_forecasts_ctes() + "\nSELECT * FROM scored"

FORECAST_PICKS_SQL = """
SELECT forecast_id,
       CASE WHEN prob_away >= prob_draw AND prob_away >= prob_home THEN 'away'
            WHEN prob_draw >= prob_home THEN 'draw' ELSE 'home' END AS predicted
FROM match_forecasts
WHERE prob_away IS NOT NULL AND prob_draw IS NOT NULL AND prob_home IS NOT NULL
"""

FORECAST_SCORES_SQL = (
    "WITH"
    + scored_forecasts_ctes()
    + """
SELECT forecaster, count(*) AS n,
       avg(CASE WHEN predicted = true_outcome THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(-ln(least(greatest(q, 1e-15), 1 - 1e-15))) AS log_loss
FROM picked GROUP BY forecaster
"""
)

FORECAST_CONFUSION_MATRIX_SQL = (
    "WITH"
    + scored_forecasts_ctes()
    + "\nSELECT forecaster, true_outcome, predicted, count(*) AS n FROM picked GROUP BY ALL"
)

FORECAST_CLASSIFICATION_REPORT_SQL = (
    "WITH"
    + scored_forecasts_ctes()
    + """,
labels AS (
  SELECT DISTINCT forecaster, true_outcome AS label FROM picked
  UNION SELECT DISTINCT forecaster, predicted AS label FROM picked
),
counts AS (
  SELECT l.forecaster, l.label,
         count(*) FILTER (WHERE p.true_outcome = l.label AND p.predicted = l.label) AS tp,
         count(*) FILTER (WHERE p.predicted = l.label) AS picked_n,
         count(*) FILTER (WHERE p.true_outcome = l.label) AS support
  FROM labels l JOIN picked p ON p.forecaster = l.forecaster
  GROUP BY l.forecaster, l.label
),
per_class AS (
  SELECT forecaster, label,
         CASE WHEN picked_n = 0 THEN 0.0 ELSE tp / picked_n END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall,
         support
  FROM counts
),
with_f1 AS (
  SELECT forecaster, label, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         support
  FROM per_class
)
SELECT forecaster, label, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT forecaster, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM with_f1 GROUP BY forecaster
UNION ALL
SELECT forecaster, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM with_f1 GROUP BY forecaster
"""
)

FORECAST_CALIBRATION_TABLE_SQL = (
    "WITH"
    + scored_forecasts_ctes()
    + """,
long AS (
  SELECT forecaster, true_outcome, 'away' AS class, prob_away / (prob_away + prob_draw + prob_home) AS p FROM scored
  UNION ALL SELECT forecaster, true_outcome, 'draw', prob_draw / (prob_away + prob_draw + prob_home) FROM scored
  UNION ALL SELECT forecaster, true_outcome, 'home', prob_home / (prob_away + prob_draw + prob_home) FROM scored
)
SELECT forecaster, class, CAST(least(10, floor(10 * p) + 1) AS INTEGER) AS bin, count(*) AS n, avg(p) AS mean_prob,
       avg(CASE WHEN true_outcome = class THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM long GROUP BY ALL
"""
)


def pre_kickoff_ctes() -> str:
    from matchform.operators.fixtures import LATEST_FIXTURE_CTE

    return (
        LATEST_FIXTURE_CTE
        + """,
pre_kickoff AS (
  SELECT forecaster, match_id, forecast_id, issued_at, prob_away, prob_draw, prob_home FROM (
    SELECT m.*, row_number() OVER (PARTITION BY m.forecaster, m.match_id ORDER BY m.issued_at DESC, m.forecast_id DESC) AS rn
    FROM match_forecasts m JOIN latest_fixture f ON f.match_id = m.match_id
    WHERE m.issued_at <= f.kickoff)
  WHERE rn = 1
)"""
    )


PRE_KICKOFF_LATEST_FORECASTS_SQL = "WITH" + pre_kickoff_ctes() + "\nSELECT * FROM pre_kickoff"


def forecast_vs_market_sql() -> str:
    from matchform.operators.market import closing_odds_ctes
    from matchform.operators.matches import MATCH_TABLE_CTES

    return (
        "WITH"
        + pre_kickoff_ctes()
        + ","
        + closing_odds_ctes().replace("\nlatest_fixture AS", "\nlatest_fixture_again AS", 1)
        + ","
        + MATCH_TABLE_CTES
        + """,
joined AS (
  SELECT p.forecaster,
         CASE WHEN t.home_goals > t.away_goals THEN 'home' WHEN t.home_goals = t.away_goals THEN 'draw' ELSE 'away' END AS y,
         p.prob_away AS fa, p.prob_draw AS fd, p.prob_home AS fh, c.prob_away AS ma, c.prob_draw AS md, c.prob_home AS mh
  FROM pre_kickoff p JOIN market_consensus c ON c.match_id = p.match_id JOIN match_table t ON t.match_id = p.match_id
  WHERE p.prob_away IS NOT NULL AND p.prob_draw IS NOT NULL AND p.prob_home IS NOT NULL AND p.prob_away + p.prob_draw + p.prob_home > 0
),
losses AS (
  SELECT forecaster,
         -ln(least(greatest(CASE y WHEN 'away' THEN fa WHEN 'draw' THEN fd ELSE fh END / (fa + fd + fh), 1e-15), 1 - 1e-15)) AS fl,
         -ln(least(greatest(CASE y WHEN 'away' THEN ma WHEN 'draw' THEN md ELSE mh END / (ma + md + mh), 1e-15), 1 - 1e-15)) AS ml
  FROM joined
)
SELECT forecaster, count(*) AS n_matches, avg(fl) AS forecaster_log_loss, avg(ml) AS market_log_loss,
       avg(fl) - avg(ml) AS delta
FROM losses GROUP BY forecaster
"""
    )


FORECAST_VS_MARKET_SQL = forecast_vs_market_sql()
