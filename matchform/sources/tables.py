"""Declared schemas of the fixture, forecast, odds and competition feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.sources.shots import SHOT_EVENTS_SCHEMA, _bound, _require_columns


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shot_events": SHOT_EVENTS_SCHEMA,
    "fixtures": _schema(
        ("match_id", T.LongType()),
        ("competition_id", T.LongType()),
        ("season", T.IntegerType()),
        ("matchday", T.IntegerType()),
        ("kickoff", T.TimestampNTZType()),
        ("home_team", T.StringType()),
        ("away_team", T.StringType()),
        ("status", T.StringType()),
        ("home_goals", T.LongType()),
        ("away_goals", T.LongType()),
        ("venue", T.StringType()),
        ("updated_at", T.TimestampNTZType()),
    ),
    "match_forecasts": _schema(
        ("forecast_id", T.LongType()),
        ("match_id", T.LongType()),
        ("forecaster", T.StringType()),
        ("issued_at", T.TimestampNTZType()),
        ("prob_away", T.DoubleType()),
        ("prob_draw", T.DoubleType()),
        ("prob_home", T.DoubleType()),
    ),
    "bookmaker_odds": _schema(
        ("odds_id", T.LongType()),
        ("match_id", T.LongType()),
        ("bookmaker", T.StringType()),
        ("captured_at", T.TimestampNTZType()),
        ("odds_home", T.DoubleType()),
        ("odds_draw", T.DoubleType()),
        ("odds_away", T.DoubleType()),
    ),
    "competitions": _schema(
        ("competition_id", T.LongType()),
        ("code", T.StringType()),
        ("name", T.StringType()),
        ("country", T.StringType()),
        ("kind", T.StringType()),
        ("tier", T.IntegerType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one feed from ``data_dir`` with its declared schema, bound by name."""
    path = table_path(data_dir, name)
    schema = SCHEMAS[name]
    raw = spark.read.parquet(path)
    _require_columns(raw.columns, schema.fieldNames(), path)
    return raw.select([F.col(f"`{_bound(raw, f.name)}`").cast(f.dataType).alias(f.name) for f in schema.fields])
