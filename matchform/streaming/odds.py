"""Streaming upserts of odds snapshots and fixture versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.fixtures import FIXTURE_COLUMNS
from matchform.operators.market import ODDS_COLUMNS
from matchform.sources.tables import SCHEMAS
from matchform.streaming import changelog

LATEST_ODDS_COLUMNS = ["match_id", "bookmaker", "odds_id", "captured_at", *ODDS_COLUMNS]


def _stream(
    spark: SparkSession, table: str, source_dir: str, files_per_batch: int | None, file_glob: str | None
) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def maintain_latest_odds(
    spark: SparkSession,
    source_dir: str,
    table_log: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Upserts the latest snapshot per (match_id, bookmaker): greatest captured_at, ties to greatest odds_id.

    The streaming aggregate keeps the best snapshot per key in state and
    emits changed keys each batch (update mode); the change log keeps the
    newest emitted version.  Arrival order and batch sizes cannot change the
    result because the winner is a maximum.
    """
    odds = _stream(spark, "bookmaker_odds", source_dir, files_per_batch, file_glob)
    best = odds.groupBy("match_id", "bookmaker").agg(F.max(F.struct("captured_at", "odds_id", *ODDS_COLUMNS)).alias("_v"))
    rows = best.select(
        "match_id", "bookmaker", *[F.col(f"_v.{c}").alias(c) for c in ["odds_id", "captured_at", *ODDS_COLUMNS]]
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch, table_log, batch_id)

    query = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_latest_odds(spark: SparkSession, table_log: str) -> DataFrame:
    return changelog.latest(spark, table_log, ["match_id", "bookmaker"], LATEST_ODDS_COLUMNS)


def maintain_fixture_state(
    spark: SparkSession,
    source_dir: str,
    table_log: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Merges arriving fixture versions into a state keyed by match_id; newer updated_at wins."""
    fixtures = _stream(spark, "fixtures", source_dir, files_per_batch, file_glob)
    others = [c for c in FIXTURE_COLUMNS if c not in ("match_id", "updated_at")]
    best = fixtures.groupBy("match_id").agg(F.max(F.struct("updated_at", *others)).alias("_v"))
    rows = best.select("match_id", *[F.col(f"_v.{c}").alias(c) for c in FIXTURE_COLUMNS if c != "match_id"])

    def store(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(batch.select(*FIXTURE_COLUMNS), table_log, batch_id)

    query = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(store)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_fixture_state(spark: SparkSession, table_log: str) -> DataFrame:
    return changelog.latest(spark, table_log, ["match_id"], FIXTURE_COLUMNS)
