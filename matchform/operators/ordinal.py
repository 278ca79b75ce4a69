"""Ordered operations that stay parallel when one group holds most rows.

A window ``partitionBy(team)`` sends each team's whole history through one
task.  That is fine for an ordinary team but not for a club network that
files a tenth (or a third) of all rows under one name.  The two operators
here never place a whole group in one task:

``with_positions``
    The 1-based position of each row inside its group.  Rows are range
    partitioned on (group, order) keys, so Spark's sampled range bounds
    split a hot group across many partitions.  Each row is tagged with its
    partition and its index in the sorted partition; one small aggregate per
    (group, partition) and a running sum over partitions give each row its
    offset.  The tagged rows are written once to the shared checkpoint
    folder, so every consumer reads the same tags even after a lost
    executor forces a recomputation.

``block_halo``
    Prepares windows over the previous ``window`` rows.  Rows are cut into
    blocks of ``block_size`` consecutive positions; the last ``window`` rows of
    each block are copied into the next block as a read-only halo, and the
    window runs per (group, block).  No window partition exceeds
    ``block_size + window`` rows, whatever the skew, and the halo costs
    ``window / block_size`` extra rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.session import materialize

# Positions of a sorted partition live in the low 33 bits of
# monotonically_increasing_id; the partition index is in the high bits.
_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

DEFAULT_BLOCK_SIZE = 32768


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_positions(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column | str],
    name: str = "position",
    size_name: str | None = None,
    label: str = "positions",
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row within its group.

    ``order`` must order the rows of a group totally (append a unique key if
    needed); group columns may hold NULL, which forms its own group.  With
    ``size_name`` the group's row count is added too.
    """
    keys = [F.col(c) for c in group_cols] + [_as_col(o) for o in order]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mf_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, label)
    tagged = tagged.withColumn("_mf_part", F.shiftright("_mf_row", _LOCAL_BITS)).withColumn(
        "_mf_local", F.col("_mf_row").bitwiseAND(F.lit(_LOCAL_MASK))
    )

    spans = tagged.groupBy(*group_cols, "_mf_part").agg(
        F.count(F.lit(1)).alias("_mf_n"), F.min("_mf_local").alias("_mf_first")
    )
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy("_mf_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_mf_before", F.coalesce(F.sum("_mf_n").over(running), F.lit(0)))
    if size_name:
        spans = spans.withColumn("_mf_size", F.sum("_mf_n").over(by_group))
    renamed = spans.select(
        *[F.col(c).alias(f"_mf_g_{i}") for i, c in enumerate(group_cols)],
        F.col("_mf_part").alias("_mf_g_part"),
        "_mf_first",
        "_mf_before",
        *(["_mf_size"] if size_name else []),
    )
    cond = reduce(
        lambda a, b: a & b,
        [tagged[c].eqNullSafe(renamed[f"_mf_g_{i}"]) for i, c in enumerate(group_cols)],
        tagged["_mf_part"] == renamed["_mf_g_part"],
    )
    joined = tagged.join(renamed, cond, "inner")
    out = joined.withColumn(name, F.col("_mf_before") + F.col("_mf_local") - F.col("_mf_first") + F.lit(1))
    if size_name:
        out = out.withColumn(size_name, F.col("_mf_size"))
    return out.drop(*[c for c in out.columns if c.startswith("_mf_")])


def block_halo(
    df: DataFrame,
    position_col: str,
    size_col: str,
    window: int,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Adds ``_mf_block`` and ``_mf_halo``: each row in its own block, plus a
    halo copy in the next block when it is among the last ``window`` rows of
    its block and the next block exists."""
    size = max(int(block_size), int(window), 1)
    pos0 = F.col(position_col) - F.lit(1)
    block = F.floor(pos0 / F.lit(size)).cast("bigint")
    needs_halo = (pos0 % F.lit(size) >= F.lit(size - window)) & ((block + F.lit(1)) * F.lit(size) < F.col(size_col))
    copies = F.explode(F.when(needs_halo, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    return df.withColumn("_mf_halo", copies).withColumn("_mf_block", block + F.col("_mf_halo"))


def trailing_window(group_cols: list[str], position_col: str) -> Window:
    """Window over a block-halo frame: a group's block in position order."""
    return Window.partitionBy(*group_cols, "_mf_block").orderBy(position_col)
