"""Data-quality reports over the raw shot feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchform.session import in_bounded_tasks
from matchform.sources.shots import SHOT_EVENTS_SCHEMA

SHOT_COLUMNS = SHOT_EVENTS_SCHEMA.fieldNames()


def _side_invalid() -> Column:
    return F.col("h_a").isNull() | ~F.col("h_a").isin("h", "a")


def row_issues() -> list[tuple[str, Column]]:
    """Issue name and the row predicate that marks it, in report order."""
    return [
        ("null_match_id", F.col("match_id").isNull()),
        ("bad_side", _side_invalid()),
        ("null_result", F.col("result").isNull()),
        ("missing_xg", F.col("xG").isNull() | F.isnan(F.col("xG"))),
        ("null_date", F.col("date").isNull()),
        ("null_team", F.col("home_team").isNull() | F.col("away_team").isNull()),
        ("null_score", F.col("home_goals").isNull() | F.col("away_goals").isNull()),
    ]


def row_digests(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes of a whole row, so that long columns need no shuffle.

    The hashes skip NULLs, so which columns are NULL is hashed as well.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    return [F.xxhash64(F.lit(seed), nulls, *columns).alias(f"_digest{seed}") for seed in (1, 2)]


def distinct_versions(events: DataFrame, **values: Column) -> DataFrame:
    """Distinct shot rows as ``shot_id`` and digests, with their multiplicity ``_copies``.

    NULL equals NULL and NaN equals NaN.  ``values`` are taken from each version's row.
    """
    digests = row_digests(SHOT_COLUMNS)
    rows = in_bounded_tasks(events.select("shot_id", *digests, *[v.alias(name) for name, v in values.items()]), "shot_id")
    names = [c for c in rows.columns if c not in values]
    return rows.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"), *[F.any_value(v).alias(v) for v in values])


def shot_quality_report(events: DataFrame) -> DataFrame:
    """Rows with each kind of problem, with their share of all rows (nine rows, always)."""
    per_version = distinct_versions(events, **dict(row_issues()))
    names = [name for name, _ in row_issues()]
    per_shot = per_version.groupBy("shot_id").agg(
        F.sum("_copies").alias("_copies"), F.count(F.lit(1)).alias("_versions"), *[F.sum(F.when(F.col(n), F.col("_copies"))).alias(n) for n in names]
    )
    totals = per_shot.agg(
        F.sum("_copies").alias("_total"),
        F.sum("_versions").alias("_distinct_rows"),
        F.count("shot_id").alias("_distinct_ids"),
        *[F.sum(n).alias(n) for n in names],
    )
    issues = [F.struct(F.lit(name).alias("issue"), F.col(name).cast("bigint").alias("n_rows")) for name, _ in row_issues()]
    issues.append(
        F.struct(F.lit("repeated_row").alias("issue"), (F.col("_total") - F.col("_distinct_rows")).cast("bigint").alias("n_rows"))
    )
    issues.append(
        F.struct(F.lit("repeated_shot_id").alias("issue"), (F.col("_total") - F.col("_distinct_ids")).cast("bigint").alias("n_rows"))
    )
    long = totals.select("_total", F.inline(F.array(*issues)))
    return long.select(
        "issue",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.try_divide(F.col("n_rows").cast("double"), F.col("_total")), F.lit(0.0)).alias("share"),
    )


def repeated_shot_rows(events: DataFrame) -> DataFrame:
    """Shots delivered more than once: copies, distinct versions and load times."""
    versions = distinct_versions(events, ingested_at=F.col("ingested_at"))
    per_shot = versions.groupBy("shot_id").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return per_shot.where(F.col("n_rows") > 1)


def _name_keys(names: pd.Series) -> pd.Series:
    """Unicode NFC form, outer white space removed, default lower-case mapping."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def name_key(col: Column) -> Column:
    """The comparison key of a team-name spelling (Arrow-batched Python)."""
    return pandas_udf(_name_keys, "string")(col)


def team_name_variants(events: DataFrame) -> DataFrame:
    """Spellings whose normalised key is shared by at least two different spellings.

    Spellings are counted with a map-side-combined aggregate first, so the
    Python normalisation only sees the distinct names.
    """
    names = events.select(F.explode(F.array("home_team", "away_team")).alias("spelling")).where(
        F.col("spelling").isNotNull()
    )
    spellings = names.groupBy("spelling").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = spellings.withColumn("name_key", name_key(F.col("spelling")))
    shared = keyed.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("name_key")))
    return shared.where(F.col("_n") >= 2).select("name_key", "spelling", "n_rows")


def match_identity_conflicts(shots: DataFrame) -> DataFrame:
    """Matches whose rows disagree about, or all lack, kick-off, teams or score.

    Shots are first reduced to the few attribute versions of their match.
    """
    cols = ["date", "home_team", "away_team", "home_goals", "away_goals"]
    names = ["n_dates", "n_home_teams", "n_away_teams", "n_home_goals", "n_away_goals"]
    per_match = (
        shots.where(F.col("match_id").isNotNull())
        .select("match_id", *cols)
        .distinct()
        .groupBy("match_id")
        .agg(*[F.size(F.collect_set(c)).cast("bigint").alias(n) for c, n in zip(cols, names)])
    )
    bad = None
    for n in names:
        cond = F.col(n) != 1
        bad = cond if bad is None else bad | cond
    return per_match.where(bad)


# Reference SQL (DuckDB dialect).
MATCH_IDENTITY_CONFLICTS_SQL = """
SELECT match_id, count(DISTINCT date) AS n_dates, count(DISTINCT home_team) AS n_home_teams,
       count(DISTINCT away_team) AS n_away_teams, count(DISTINCT home_goals) AS n_home_goals,
       count(DISTINCT away_goals) AS n_away_goals
FROM shot_events WHERE match_id IS NOT NULL GROUP BY match_id
HAVING count(DISTINCT date) <> 1 OR count(DISTINCT home_team) <> 1 OR count(DISTINCT away_team) <> 1
    OR count(DISTINCT home_goals) <> 1 OR count(DISTINCT away_goals) <> 1
"""

REPEATED_SHOT_ROWS_SQL = """
WITH versions AS (
  SELECT *, count(*) AS copies FROM shot_events GROUP BY ALL
)
SELECT shot_id, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM versions GROUP BY shot_id HAVING sum(copies) > 1
"""

SHOT_QUALITY_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total FROM shot_events),
d AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM shot_events)),
i AS (SELECT count(DISTINCT shot_id) AS n FROM shot_events),
issues AS (
  SELECT 'null_match_id' AS issue, count(*) FILTER (WHERE match_id IS NULL) AS n_rows FROM shot_events
  UNION ALL SELECT 'bad_side', count(*) FILTER (WHERE h_a IS NULL OR h_a NOT IN ('h', 'a')) FROM shot_events
  UNION ALL SELECT 'null_result', count(*) FILTER (WHERE result IS NULL) FROM shot_events
  UNION ALL SELECT 'missing_xg', count(*) FILTER (WHERE xG IS NULL OR isnan(xG)) FROM shot_events
  UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM shot_events
  UNION ALL SELECT 'null_team', count(*) FILTER (WHERE home_team IS NULL OR away_team IS NULL) FROM shot_events
  UNION ALL SELECT 'null_score', count(*) FILTER (WHERE home_goals IS NULL OR away_goals IS NULL) FROM shot_events
  UNION ALL SELECT 'repeated_row', (SELECT total FROM t) - (SELECT n FROM d)
  UNION ALL SELECT 'repeated_shot_id', (SELECT total FROM t) - (SELECT n FROM i)
)
SELECT issue, CAST(n_rows AS BIGINT) AS n_rows, n_rows / (SELECT total FROM t) AS share FROM issues
"""

LANDED_SHOTS_SQL = "SELECT * FROM shot_events WHERE match_id IS NOT NULL"
