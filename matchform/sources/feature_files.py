"""The stored feature table: a headed text (CSV) file, read back by header name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchform.sources.shots import MISSING_TOKENS, bind_columns

_SIDE = [
    "roll_xg",
    "roll_points",
    "roll_goals_conceded",
    "roll_goals_scored",
    "venue_points",
    "venue_goals_scored",
    "venue_goals_conceded",
]

# Column order and types of the stored feature table.
FEATURE_TABLE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("home_team", T.StringType()),
    ("away_team", T.StringType()),
    *[(f"home_{c}", T.DoubleType()) for c in _SIDE],
    *[(f"away_{c}", T.DoubleType()) for c in _SIDE],
    ("outcome", T.StringType()),
    ("rest_days_diff", T.LongType()),
    ("day_code", T.IntegerType()),
    ("hour", T.IntegerType()),
]


def write_feature_table(features: DataFrame, path: str, extra: tuple[str, ...] = ()) -> None:
    """Writes the table with a header row, replacing any earlier output at ``path``.

    The columns named in ``extra`` follow the fixed ones.
    """
    cols = [name for name, _ in FEATURE_TABLE_COLUMNS] + list(extra)
    out = features.select(*cols).write.mode("overwrite").option("header", True)
    out.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads a stored feature table with its types; columns are found by header name.

    Empty fields and the tokens NA, NaN and null read as NULL.  A missing
    path or a missing column is an error.
    """
    return bind_columns(_read_text(spark, path), FEATURE_TABLE_COLUMNS, path, text=True)


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", False).option("multiLine", True).csv(path)


def read_training_table(spark: SparkSession, path: str, label: str = "outcome") -> DataFrame:
    """Reads any headed feature file with all its columns, in file order.

    Columns of the stored feature table have its types.  Any other column is a
    double if all its values are numbers, at least one of them present, and text
    otherwise.  A missing path or label column is an error.
    """
    raw = _read_text(spark, path)
    if label not in raw.columns:
        raise ValueError(f"{path} lacks the column {label!r}")
    types = dict(FEATURE_TABLE_COLUMNS)
    others = [c for c in raw.columns if c not in types]
    if others:
        cells = {c: F.col(f"`{c}`") for c in others}
        present = {c: cell.isNotNull() & ~cell.isin(MISSING_TOKENS) for c, cell in cells.items()}
        numeric = raw.agg(
            *[F.bool_and(F.when(present[c], cells[c].try_cast("double").isNotNull())).alias(c) for c in others]
        ).first()
        types |= {c: T.DoubleType() if numeric[i] else T.StringType() for i, c in enumerate(others)}
    return bind_columns(raw, [(c, types[c]) for c in raw.columns], path, text=True)
