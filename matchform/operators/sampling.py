"""Seeded, partitioning-independent sampling and the stratified hold-out split.

Randomness comes from a hash of (seed, key), never from row order, so the
same input in any order or partitioning gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.ordinal import with_positions


def seeded_rank(key: str, seed: int) -> Column:
    """A pseudo-random sort key that depends only on ``seed`` and the row's key."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def seeded_sample(df: DataFrame, key: str, n: int = 10, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows drawn without replacement.

    Planned as a top-k (each partition keeps ``n`` rows), so nothing beyond
    ``n`` rows per partition reaches the driver.
    """
    return df.orderBy(seeded_rank(key, seed), F.col(key)).limit(int(n))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(int(n))


def stratified_split(
    df: DataFrame, key: str, label: str, test_size: float = 0.2, seed: int = 42
) -> DataFrame:
    """Marks ``in_test``: exactly ceil(test_size * n) rows, shared out by class.

    Each class gets the floor of its share; leftover rows go one each to the
    largest remainders, ties to the alphabetically first label.  A class with
    a single row is an error.  Inside a class, rows are taken in seeded-hash
    order of ``key``, ranked with the skew-safe positions so a large class is
    never ranked by one task.  The class table has one row per class label.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    t = F.ceil(F.lit(float(test_size)) * n).cast("bigint")
    quotas = counts.select(label, "_nc", n.alias("_n"), t.alias("_t"))
    quotas = quotas.withColumn(
        "_nc",
        F.when(F.col("_nc") < 2, F.raise_error(F.concat(F.lit("class "), F.col(label), F.lit(" has a single row"))))
        .otherwise(F.col("_nc")),
    )
    share = F.col("_t") * F.col("_nc")
    quotas = quotas.withColumn("_base", F.floor(share / F.col("_n")).cast("bigint")).withColumn(
        "_rem", share - F.col("_base") * F.col("_n")
    )
    leftover = F.col("_t") - F.sum("_base").over(everything)
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    quotas = quotas.withColumn(
        "_quota", F.col("_base") + F.when(F.row_number().over(order) <= leftover, F.lit(1)).otherwise(F.lit(0))
    )
    ranked = with_positions(
        df.select(key, label), [label], [seeded_rank(key, seed), F.col(key)], name="_pos", label="split"
    )
    marked = ranked.join(F.broadcast(quotas.select(label, "_quota")), label)
    return marked.select(key, label, (F.col("_pos") <= F.col("_quota")).alias("in_test"))
