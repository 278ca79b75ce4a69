"""The batch feature job: shot file in, feature table out, with a size report.

Usable as a library call or from the command line::

    spark-submit matchform/plans/feature_job.py SHOTS OUTPUT [--format csv|parquet] [--window 25]
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.features import match_features
from matchform.operators.form import DEFAULT_WINDOW
from matchform.operators.matches import match_table
from matchform.sources.feature_files import FEATURE_TABLE_COLUMNS, read_feature_table, write_feature_table
from matchform.sources.shots import load_shots


def feature_table_summary(table: DataFrame) -> DataFrame:
    """One row: row count, column count and the column names in order."""
    names = table.columns
    return table.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in names]).alias("columns"),
    )


def run_feature_job(
    spark: SparkSession,
    shots_path: str,
    output_path: str,
    window: int = DEFAULT_WINDOW,
    fmt: str = "parquet",
) -> DataFrame:
    """Builds the feature table from a shot file and writes it as a headed CSV.

    A missing input path or required column raises before anything is
    written; a rerun replaces the earlier output.  Returns the written table
    read back from ``output_path``.
    """
    shots = load_shots(spark, shots_path, fmt)
    features = match_features(match_table(shots), window)
    write_feature_table(features.select(*[c for c, _ in FEATURE_TABLE_COLUMNS]), output_path)
    return read_feature_table(spark, output_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build the pre-match feature table from shot events.")
    parser.add_argument("shots")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--window", type=int, default=DEFAULT_WINDOW)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("matchform-feature-job").getOrCreate()
    written = run_feature_job(spark, args.shots, args.output, args.window, args.format)
    summary = feature_table_summary(written).first()
    print(json.dumps({"n_rows": summary["n_rows"], "columns": list(summary["columns"])}))


if __name__ == "__main__":
    main()
