"""Streaming jobs over arriving shot rows.

The source is a folder to which shot files arrive (in ``ingested_at``
order); it is read with the declared shot schema.  Every query keeps its
progress in its own checkpoint folder, so it can be stopped and restarted
at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators.form import TEAM_FORM_COLUMNS, matches_behind, rows_that_can_change, team_form
from matchform.operators.matches import MATCH_TABLE_COLUMNS, SIDES, _earliest_value, on_target, shooting_side
from matchform.sources.shots import SHOT_EVENTS_SCHEMA, missing_as_null
from matchform.session import materialize
from matchform.streaming import changelog


def shot_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Shot rows arriving as Parquet files in ``source_dir`` (optionally only files
    matching ``file_glob``), with the declared schema."""
    reader = spark.readStream.schema(SHOT_EVENTS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source_dir)


def _run(writer, available_now: bool = True):
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query


def ingest_shots(
    spark: SparkSession,
    source_dir: str,
    landing_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Lands every row with a match id unchanged; rows without one go to quarantine.

    Both outputs are file sinks, whose commit log makes each row land exactly
    once across stops and restarts.  Processes what has arrived, then stops.
    """
    rows = shot_stream(spark, source_dir, files_per_batch, file_glob)
    for path, cond, name in (
        (landing_path, F.col("match_id").isNotNull(), "landing"),
        (quarantine_path, F.col("match_id").isNull(), "quarantine"),
    ):
        writer = (
            rows.where(cond)
            .writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .outputMode("append")
        )
        _run(writer)


def streaming_match_aggregate(rows: DataFrame) -> DataFrame:
    """A single streaming aggregate keyed by match_id: side statistics and attributes.

    No watermark: state is kept for every match, so a row arriving months
    late still updates its match.
    """
    clean = rows.select(
        "match_id", "date", "home_team", "away_team", "home_goals", "away_goals", "h_a", "result",
        missing_as_null(F.col("xG"), SHOT_EVENTS_SCHEMA["xG"].dataType).alias("xG"),
    ).where(F.col("match_id").isNotNull())
    side = shooting_side(F.col("h_a"))
    stats = []
    for s in SIDES:
        mine = side == s
        stats += [
            F.count(F.when(mine, F.col("result"))).alias(f"shots_{s}"),
            F.sum(F.when(mine, F.col("xG"))).alias(f"shot_xg_sum_{s}"),
            F.count(F.when(mine & on_target(F.col("result")), F.lit(1))).alias(f"shots_on_target_{s}"),
        ]
    return clean.groupBy("match_id").agg(
        F.min("date").alias("date"),
        _earliest_value("home_team").alias("home_team"),
        _earliest_value("away_team").alias("away_team"),
        _earliest_value("home_goals").alias("home_goals"),
        _earliest_value("away_goals").alias("away_goals"),
        *stats,
    )


def finish_match_rows(agg: DataFrame) -> DataFrame:
    """Match-table columns from aggregate rows: missing statistics and scores become 0."""
    return agg.select(
        "match_id",
        "date",
        "home_team",
        "away_team",
        F.coalesce("home_goals", F.lit(0)).cast("bigint").alias("home_goals"),
        F.coalesce("away_goals", F.lit(0)).cast("bigint").alias("away_goals"),
        F.coalesce("shots_a", F.lit(0)).cast("bigint").alias("shots_a"),
        F.coalesce("shots_h", F.lit(0)).cast("bigint").alias("shots_h"),
        F.coalesce("shot_xg_sum_a", F.lit(0.0)).alias("shot_xg_sum_a"),
        F.coalesce("shot_xg_sum_h", F.lit(0.0)).alias("shot_xg_sum_h"),
        F.coalesce("shots_on_target_a", F.lit(0)).cast("bigint").alias("shots_on_target_a"),
        F.coalesce("shots_on_target_h", F.lit(0)).cast("bigint").alias("shots_on_target_h"),
    )


def maintain_match_table(
    spark: SparkSession,
    source_dir: str,
    table_log: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    on_batch=None,
    file_glob: str | None = None,
) -> None:
    """Keeps the match table current as shot rows stream in (update mode, change log sink).

    ``on_batch(changed_matches, batch_id)`` runs after each batch's changes
    are stored, for derived tables.
    """
    agg = streaming_match_aggregate(shot_stream(spark, source_dir, files_per_batch, file_glob))

    def store(batch: DataFrame, batch_id: int) -> None:
        changed = finish_match_rows(batch).persist()
        try:
            changelog.write_changes(changed, table_log, batch_id)
            if on_batch is not None:
                on_batch(changed, batch_id)
        finally:
            changed.unpersist()

    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(store)
    _run(writer)


def current_match_table(spark: SparkSession, table_log: str) -> DataFrame:
    return changelog.latest(spark, table_log, ["match_id"], MATCH_TABLE_COLUMNS)


def maintain_team_form(
    spark: SparkSession,
    source_dir: str,
    table_log: str,
    form_log: str,
    checkpoint_dir: str,
    window: int = 25,
    files_per_batch: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Keeps every team's pre-match form current as shot rows stream in.

    After a batch changes some matches, the rows of every team involved (under
    its new and its previous name) are recomputed from the earliest changed
    kick-off until the change has left the form windows, so a late row of an old
    match revises the next form rows of both teams and no others.  Form rows are stored in a change log keyed by
    (match_id, is_home).
    """

    def refresh(changed: DataFrame, batch_id: int) -> None:
        current = materialize(current_match_table(spark, table_log), "current-matches")
        before = changelog.latest(spark, table_log, ["match_id"], MATCH_TABLE_COLUMNS, before=batch_id)
        before = before.join(changed.select("match_id"), "match_id", "left_semi")
        columns = ["match_id", "date", "home_team", "away_team"]
        versions = changed.select(*columns).unionByName(before.select(*columns))
        redo = materialize(rows_that_can_change(current, versions, window), "changed-form")
        form = team_form(matches_behind(current, redo, window), window).join(redo, ["match_id", "team"], "left_semi")
        changelog.write_changes(form.select(*TEAM_FORM_COLUMNS), form_log, batch_id)

    maintain_match_table(spark, source_dir, table_log, checkpoint_dir, files_per_batch, on_batch=refresh, file_glob=file_glob)


def current_team_form(spark: SparkSession, form_log: str) -> DataFrame:
    return changelog.latest(spark, form_log, ["match_id", "is_home"], TEAM_FORM_COLUMNS)

