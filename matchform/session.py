"""Session helpers: the shared scratch folder used to cut long lineages."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Materialised intermediates go below ``spark.checkpoint.dir`` so that
    every executor can read them back after a task or executor is lost.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found and sc.master.startswith("local"):
        # A single-machine session: a local folder is shared by every task.
        found = tempfile.mkdtemp(prefix="matchform-checkpoints-")
        sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that materialise intermediates"
        )
    return found.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path below the shared checkpoint folder."""
    return f"{scratch_root(spark)}/matchform-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage at a point whose rows must not be recomputed
    differently by two consumers (for example rows tagged with their
    position inside a partition), and lets later stages prune columns and
    push filters into the stored copy.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def in_bounded_tasks(df: DataFrame, key: str, rows_per_task: int = 1 << 18) -> DataFrame:
    """Rows of a stored table with equal ``key`` side by side, in tasks that do not grow with the table.

    Spark joins shuffled partitions until there are about as many as cores, so what one
    task sorts or counts would grow with the table.  A number set here is kept.
    """
    return df.repartition(max(1, math.ceil(df.count() / rows_per_task)), key)
