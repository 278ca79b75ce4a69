"""An append-only change log with a latest-version view.

Streaming upserts write each micro-batch's changed rows into their own
folder named by the batch id, replacing that folder if the batch is
replayed after a failure; nothing else is ever rewritten.  The current table
is the newest version of each key across all batch folders, and a row
flagged ``change_deleted`` removes its key.  Replays are therefore idempotent and
a restart from the streaming checkpoint neither loses nor repeats a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "change_batch"
DELETED_COLUMN = "change_deleted"


def batch_path(log_path: str, batch_id: int) -> str:
    return f"{log_path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id):012d}"


def write_changes(changes: DataFrame, log_path: str, batch_id: int, deleted: bool = False) -> None:
    """Writes one batch of changed rows (replacing an earlier attempt of the same batch)."""
    out = changes.withColumn(DELETED_COLUMN, F.lit(bool(deleted)))
    out.write.mode("overwrite").parquet(batch_path(log_path, batch_id))


def write_changes_and_deletes(changes: DataFrame, deletes: DataFrame, log_path: str, batch_id: int) -> None:
    """One batch with upserted rows and tombstones (key columns only, other columns NULL)."""
    cols = changes.columns
    tomb = deletes.select(*[F.col(c) if c in deletes.columns else F.lit(None).cast(changes.schema[c].dataType).alias(c) for c in cols])
    out = changes.withColumn(DELETED_COLUMN, F.lit(False)).unionByName(tomb.withColumn(DELETED_COLUMN, F.lit(True)))
    out.write.mode("overwrite").parquet(batch_path(log_path, batch_id))


def has_log(spark: SparkSession, log_path: str) -> bool:
    """True when at least one batch has been written to the log."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(log_path)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path)) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{log_path.rstrip('/')}/{BATCH_COLUMN}=*"))) > 0


def latest(
    spark: SparkSession, log_path: str, keys: list[str], columns: list[str], before: int | None = None
) -> DataFrame:
    """The newest non-deleted version of each key, as of the batches numbered below ``before`` if given."""
    log = spark.read.parquet(log_path)
    if before is not None:
        log = log.where(F.col(BATCH_COLUMN).cast("bigint") < before)
    values = [c for c in columns if c not in keys]
    newest = log.groupBy(*keys).agg(
        F.max(F.struct(F.col(BATCH_COLUMN), F.col(DELETED_COLUMN), *[F.col(c) for c in values])).alias("_v")
    )
    kept = newest.where(~F.col(f"_v.{DELETED_COLUMN}"))
    return kept.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)
