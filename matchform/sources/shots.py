"""Shot-event scans.

The shot feed repeats the match attributes (kick-off, teams, score) on every
shot row.  The feature work needs nine of its columns; they are bound by
name, whatever their position in the file, cast to declared types, and the
missing-value spellings are made uniform (a NaN expected-goals value is
treated as missing, like SQL NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Full layout of the shot feed, as delivered.
SHOT_EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("shot_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_goals", T.LongType()),
        T.StructField("away_goals", T.LongType()),
        T.StructField("h_a", T.StringType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("player_id", T.LongType()),
        T.StructField("player", T.StringType()),
        T.StructField("player_assisted", T.StringType()),
        T.StructField("situation", T.StringType()),
        T.StructField("shotType", T.StringType()),
        T.StructField("lastAction", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("X", T.DoubleType()),
        T.StructField("Y", T.DoubleType()),
        T.StructField("xG", T.DoubleType()),
        T.StructField("qualifiers", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

# The nine columns the feature job reads, with their declared types.
FEATURE_INPUT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("match_id", T.LongType()),
    ("date", T.TimestampNTZType()),
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    ("home_goals", T.LongType()),
    ("away_goals", T.LongType()),
    ("h_a", T.StringType()),
    ("result", T.StringType()),
    ("xG", T.DoubleType()),
]

# Text tokens that a headed text file uses for a missing value.
MISSING_TOKENS = ["", "NA", "NaN", "null"]


def _require_columns(found: list[str], required: list[str], path: str) -> None:
    present = {c.lower() for c in found}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"{path} lacks required column(s): {', '.join(missing)}")


def _bound(raw: DataFrame, name: str) -> str:
    """The file's own spelling of a column, matched without regard to case."""
    for c in raw.columns:
        if c.lower() == name.lower():
            return c
    raise ValueError(f"column {name} not found")


def missing_as_null(col: Column, dtype: T.DataType) -> Column:
    """Casts a column and maps NaN (for doubles) to NULL."""
    cast = col.cast(dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.nanvl(cast, F.lit(None).cast(dtype))
    return cast


def _text_cell(col: Column) -> Column:
    return F.when(col.isin(MISSING_TOKENS), F.lit(None)).otherwise(col)


def _read_raw(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every field is read as text and cast after binding by name:
        # a supplied schema would bind by position instead.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def bind_columns(raw: DataFrame, columns: list[tuple[str, T.DataType]], path: str, text: bool) -> DataFrame:
    """Selects ``columns`` by name from ``raw`` and casts them to their types."""
    _require_columns(raw.columns, [n for n, _ in columns], path)
    out = []
    for name, dtype in columns:
        col = F.col(f"`{_bound(raw, name)}`")
        if text:
            col = _text_cell(col)
            if isinstance(dtype, T.TimestampNTZType):
                col = F.to_timestamp_ntz(col)
            elif isinstance(dtype, (T.LongType, T.IntegerType)):
                # Integers written by a float-typed writer ("2.0") still parse; anything else is an error.
                col = F.coalesce(col.try_cast(T.LongType()), col.cast(T.DoubleType()).cast(T.LongType()))
        out.append(missing_as_null(col, dtype).alias(name))
    return raw.select(out)


def load_shots(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The nine feature-input columns of a shot file, bound by name.

    A missing path or column raises.  One row per input row; repeated rows
    and rows with a null ``match_id`` are kept.  ``xG`` NaN becomes NULL;
    strings pass unchanged.
    """
    raw = _read_raw(spark, path, fmt)
    return bind_columns(raw, FEATURE_INPUT_COLUMNS, path, text=(fmt == "csv"))


def read_shot_events(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the shot feed with their declared types, bound by name."""
    raw = spark.read.parquet(path)
    cols = [(f.name, f.dataType) for f in SHOT_EVENTS_SCHEMA.fields]
    _require_columns(raw.columns, [n for n, _ in cols], path)
    return raw.select([F.col(f"`{_bound(raw, n)}`").cast(t).alias(n) for n, t in cols])
