"""Streaming jobs in several batches with a restart, and the incremental refresh."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Window
from pyspark.sql import functions as F

from matchform import queries
from matchform.operators import features, form, market, matches
from matchform.plans import refresh
from matchform.streaming import odds as stream_odds
from matchform.streaming import shots as stream_shots
from tests.oracle import assert_matches_sql, duckdb_rows


def stage_in_arrival_order(spark, data_dir: str, table: str, order_col: str, target: str, parts: int = 6) -> list[str]:
    """Writes the table as ``parts`` files in arrival order; returns their paths (not yet visible)."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    # A single ordered window is fine for staging a small test table.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    staged = []
    for i in range(1, parts + 1):
        path = os.path.join(target, f"staging-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def release(staged: list[str], source: str) -> None:
    """Moves staged files into the watched folder, as an arriving delivery would."""
    os.makedirs(source, exist_ok=True)
    for path in staged:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def test_ingest_lands_each_row_once_across_a_restart(spark, sf001, scratch_dir):
    staged = stage_in_arrival_order(spark, sf001, "shot_events", "ingested_at", scratch_dir)
    source = os.path.join(scratch_dir, "incoming")
    landing, quarantine, ckpt = (os.path.join(scratch_dir, n) for n in ("landing", "quarantine", "ckpt"))
    release(staged[:3], source)
    stream_shots.ingest_shots(spark, source, landing, quarantine, ckpt, files_per_batch=1)
    release(staged[3:], source)
    stream_shots.ingest_shots(spark, source, landing, quarantine, ckpt, files_per_batch=1)
    stream_shots.ingest_shots(spark, source, landing, quarantine, ckpt, files_per_batch=1)
    assert_matches_sql(spark.read.parquet(landing), sf001, "SELECT * FROM shot_events WHERE match_id IS NOT NULL")
    assert_matches_sql(spark.read.parquet(quarantine), sf001, "SELECT * FROM shot_events WHERE match_id IS NULL")


def test_match_table_and_form_streams_handle_late_rows(spark, sf001, scratch_dir):
    staged = stage_in_arrival_order(spark, sf001, "shot_events", "ingested_at", scratch_dir)
    source = os.path.join(scratch_dir, "incoming")
    table_log, form_log, ckpt = (os.path.join(scratch_dir, n) for n in ("matches", "form", "ckpt"))
    release(staged[:2], source)
    stream_shots.maintain_team_form(spark, source, table_log, form_log, ckpt, 25, files_per_batch=1)
    release(staged[2:], source)
    stream_shots.maintain_team_form(spark, source, table_log, form_log, ckpt, 25, files_per_batch=2)
    assert_matches_sql(stream_shots.current_match_table(spark, table_log), sf001, matches.MATCH_TABLE_SQL)
    assert_matches_sql(stream_shots.current_team_form(spark, form_log), sf001, form.TEAM_FORM_SQL)


def test_latest_odds_stream_is_order_free(spark, sf001, scratch_dir):
    # Deliver the snapshots newest first, so older ones arrive late.
    staged = stage_in_arrival_order(spark, sf001, "bookmaker_odds", F.col("captured_at").desc(), scratch_dir, parts=4)
    source = os.path.join(scratch_dir, "incoming")
    log, ckpt = os.path.join(scratch_dir, "odds"), os.path.join(scratch_dir, "ckpt")
    release(staged[:1], source)
    stream_odds.maintain_latest_odds(spark, source, log, ckpt, files_per_batch=1)
    release(staged[1:], source)
    stream_odds.maintain_latest_odds(spark, source, log, ckpt, files_per_batch=1)
    assert_matches_sql(stream_odds.current_latest_odds(spark, log), sf001, market.LATEST_ODDS_SQL)


def test_fixture_state_stream_matches_batch_upsert(spark, sf001, scratch_dir):
    staged = stage_in_arrival_order(spark, sf001, "fixtures", F.col("updated_at").desc(), scratch_dir, parts=3)
    source = os.path.join(scratch_dir, "incoming")
    log, ckpt = os.path.join(scratch_dir, "fixtures"), os.path.join(scratch_dir, "ckpt")
    release(staged, source)
    stream_odds.maintain_fixture_state(spark, source, log, ckpt, files_per_batch=1)
    streamed = stream_odds.current_fixture_state(spark, log)
    batch = queries.latest_fixture_state(spark, sf001)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_refresh_equals_full_rebuild_and_is_idempotent(spark, sf001, scratch_dir):
    events = queries.load_shots_with_load_time(spark, sf001)
    cut = F.lit(datetime(2023, 6, 1)).cast("timestamp_ntz")
    root = os.path.join(scratch_dir, "store")
    refresh.refresh_features(spark, events.where(F.col("ingested_at") < cut).drop("ingested_at"), root, "one")
    first = refresh.stored_features(spark, root).count()
    second = events.where(F.col("ingested_at") >= cut).drop("ingested_at")
    refresh.refresh_features(spark, second, root, "two")
    refresh.refresh_features(spark, second, root, "two")
    final = refresh.stored_features(spark, root)
    n = assert_matches_sql(final, sf001, features.MATCH_FEATURES_SQL)
    _, all_rows = duckdb_rows(sf001, features.MATCH_FEATURES_SQL)
    assert n == len(all_rows) and first < n


def test_streams_read_only_the_named_table(spark, sf001, scratch_dir):
    """Neighbours with longer names change nothing, whether the table is a file or a folder."""
    odds = spark.read.parquet(os.path.join(sf001, "bookmaker_odds.parquet"))
    for kind in ("file", "folder"):
        data = os.path.join(scratch_dir, kind)
        table = os.path.join(data, "bookmaker_odds.parquet")
        parts = os.path.join(scratch_dir, f"parts-{kind}")
        odds.limit(50).coalesce(1).write.parquet(table if kind == "folder" else parts)
        if kind == "file":
            os.makedirs(data)
            part = next(n for n in os.listdir(parts) if n.endswith(".parquet"))
            os.rename(os.path.join(parts, part), table)
        odds.write.parquet(f"{table}.old")
        odds.write.parquet(os.path.join(data, "bookmaker_odds.parquets"))
        streamed = queries.stream_latest_odds(spark, data)
        assert streamed.count() == spark.read.parquet(table).select("match_id", "bookmaker").distinct().count()
