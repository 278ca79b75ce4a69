"""How far a season's feature values are from those of the seasons before it."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.operators.ordinal import DEFAULT_BLOCK_SIZE, with_positions
from matchform.operators.profile import describe
from matchform.session import materialize


def greatest_distances(values: DataFrame, seasons: list[int], block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """``ks`` by ``season`` and ``feature``: the greatest gap between two cumulative distributions.

    One is the season's own, the other that of all earlier seasons together.  Equal
    values are counted first, and running counts are kept for blocks of the distinct
    ones, so no task needs all values of a feature.  The first season is left out.
    """
    if len(seasons) < 2:
        return values.sparkSession.createDataFrame([], "feature string, season int, ks double")
    names = [f"_in_{s}" for s in seasons]
    counted = values.groupBy("feature", "value").agg(
        *[F.count(F.when(F.col("season") == s, 1)).alias(n) for s, n in zip(seasons, names)]
    )
    placed = with_positions(counted, ["feature"], ["value"], name="_position", label="drift")
    placed = placed.withColumn("_block", F.floor((F.col("_position") - 1) / F.lit(block_size)))
    by_block = Window.partitionBy("feature").orderBy("_block")
    blocks = placed.groupBy("feature", "_block").agg(*[F.sum(n).alias(n) for n in names])
    blocks = blocks.select(
        "feature",
        "_block",
        *[(F.sum(n).over(by_block) - F.col(n)).alias(f"{n}_before") for n in names],
        *[F.sum(n).over(Window.partitionBy("feature")).alias(f"{n}_all") for n in names],
    )
    inside = Window.partitionBy("feature", "_block").orderBy("_position")
    upto = placed.select("feature", "_block", *[F.sum(n).over(inside).alias(n) for n in names]).join(blocks, ["feature", "_block"])

    reached = [F.col(n) + F.col(f"{n}_before") for n in names]
    sizes = [F.col(f"{n}_all") for n in names]
    gaps = []
    for i, (pool, pool_size) in enumerate(zip(accumulate(reached[:-1]), accumulate(sizes[:-1])), 1):
        gap = F.abs(F.try_divide(reached[i], sizes[i]) - F.try_divide(pool, pool_size))
        gaps.append(F.struct(F.lit(seasons[i]).alias("season"), F.max(gap).alias("ks")))
    return upto.groupBy("feature").agg(F.array(*gaps).alias("gaps")).select("feature", F.inline("gaps"))


def feature_drift(values: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Profile of each feature in each season, next to the pool of all earlier seasons.

    ``values`` has ``season``, ``feature`` and ``value``.  In the first season
    ``train_count`` is 0 and the other comparisons are null.
    """
    values = materialize(values.select("season", "feature", "value"), "season-values")
    # One row for each season of the calendar.
    seasons = sorted(r["season"] for r in values.select("season").distinct().collect())
    profile = describe(values, ["season", "feature"])
    earlier = Window.partitionBy("feature").orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    # Means are taken from the first season's, so that spreads near 0 stay exact.
    base = F.first("mean").over(Window.partitionBy("feature").orderBy("season"))
    shifted = profile.withColumn("_base", base).withColumn("_off", F.col("mean") - F.col("_base"))
    n, off = F.col("count"), F.col("_off")
    squares = F.coalesce((n - 1) * F.col("stddev") * F.col("stddev"), F.lit(0.0)) + n * off * off
    pooled = (
        shifted.withColumn("train_count", F.coalesce(F.sum(n).over(earlier), F.lit(0)))
        .withColumn("_mean", F.sum(n * off).over(earlier) / F.col("train_count"))
        .withColumn("_left", F.sum(squares).over(earlier) - F.col("train_count") * F.col("_mean") * F.col("_mean"))
    )
    spread = F.sqrt(F.greatest(F.col("_left"), F.lit(0.0)) / (F.col("train_count") - 1))
    return pooled.join(greatest_distances(values, seasons, block_size), ["season", "feature"], "left").select(
        *profile.columns,
        F.col("train_count").cast("long").alias("train_count"),
        (F.col("_base") + F.col("_mean")).alias("train_mean"),
        F.when(F.col("train_count") > 1, spread).alias("train_stddev"),
        "ks",
    )
