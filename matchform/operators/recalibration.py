"""Correct forecast probabilities by how often earlier ones came true.

Per forecaster and class, a non-decreasing curve is fitted to (published
probability, 1 if the class happened, else 0) with the least squared error.  Sorted
blocks of probabilities are pooled side by side: neighbours whose shares of hits
would fall are merged.  Pools of a block stay together in the whole fit, so a last
pass over the pools alone finishes a curve.  With hits of 0 or 1, ``n`` rows leave no
more than about ``n ** (2 / 3)`` pools, so a forecaster with a third of all rows
still ends in a small table.
"""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES
from matchform.functions.probability import probability_columns, valid_probabilities
from matchform.operators.ordinal import DEFAULT_BLOCK_SIZE, with_positions
from matchform.session import materialize

CURVE = ["forecaster", "class"]
# Ranges of probability that a curve is dealt into for look-ups.
CELLS = 1000

_POOLS = "forecaster string, class string, low double, high double, n long, hits long"


def _pooled(table: pa.Table) -> pa.Table:
    """Merges neighbouring rows, sorted by ``low``, until the share of hits rises from row to row."""
    pools: list[list] = []
    columns = ("low", "high", "n", "hits")
    for pool in sorted(zip(*(table[c].to_pylist() for c in columns))):
        pool = list(pool)
        # Whole numbers, so that equal shares are seen as equal.
        while pools and pools[-1][3] * pool[2] >= pool[3] * pools[-1][2]:
            low, _, n, hits = pools.pop()
            pool = [low, pool[1], n + pool[2], hits + pool[3]]
        pools.append(pool)
    keys = {c: pa.array([table[c][0].as_py()] * len(pools), pa.string()) for c in CURVE}
    found = {c: pa.array(values) for c, values in zip(columns, zip(*pools))}
    return pa.table(keys | found)


def _long(forecasts: DataFrame, *kept: str) -> DataFrame:
    """One row for each class, with its probability ``p``."""
    pairs = [F.struct(F.lit(c).alias("class"), F.col(f"prob_{c}").alias("p")) for c in OUTCOMES]
    return forecasts.select("forecaster", *kept, F.inline(F.array(*pairs)))


def calibration_curves(scored: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The fitted curve of each forecaster and class, as pools with rising ``share`` of hits.

    A pool holds for published probabilities from ``low`` to ``high``; ``next_low`` and
    ``next_share`` belong to the pool after it.
    """
    hit = (F.col("true_outcome") == F.col("class")).cast("long")
    counted = _long(scored, "true_outcome").groupBy(*CURVE, "p").agg(F.count(F.lit(1)).alias("n"), F.sum(hit).alias("hits"))
    placed = with_positions(counted, CURVE, ["p"], name="_position", label="calibration")
    block = F.floor((F.col("_position") - 1) / F.lit(block_size)).alias("_block")
    rows = placed.select(*CURVE, block, F.col("p").alias("low"), F.col("p").alias("high"), "n", "hits")
    in_blocks = rows.groupBy(*CURVE, "_block").applyInArrow(lambda t: _pooled(t), _POOLS)
    whole = in_blocks.groupBy(*CURVE).applyInArrow(lambda t: _pooled(t), _POOLS)
    following = Window.partitionBy(*CURVE).orderBy("low")
    share = F.col("hits") / F.col("n")
    return whole.select(
        *CURVE,
        "low",
        "high",
        share.alias("share"),
        F.lead("low").over(following).alias("next_low"),
        F.lead(share).over(following).alias("next_share"),
        (F.row_number().over(following) == 1).alias("is_first"),
    )


def _cell(p: F.Column) -> F.Column:
    return F.greatest(F.lit(0), F.least(F.lit(CELLS - 1), F.floor(p * CELLS))).cast("int")


def read_curves(curves: DataFrame, asked: DataFrame) -> DataFrame:
    """``fitted``: the curve's value at each (forecaster, class, p) of ``asked``.

    Linear between pools and constant beyond the ends.  Pools are copied to every range
    of probabilities that they reach into, so a curve is read by many tasks.
    """
    first = F.when(F.col("is_first"), F.lit(0)).otherwise(_cell(F.col("low")))
    last = F.coalesce(_cell(F.col("next_low")), F.lit(CELLS - 1))
    start = F.when(F.col("is_first"), F.lit(float("-inf"))).otherwise(F.col("low"))
    pool = F.struct("high", "share", "next_low", "next_share")
    pools = curves.select(*CURVE, F.explode(F.sequence(first, last)).alias("cell"), start.alias("p"), pool.alias("pool"))
    points = asked.select(*CURVE, "p").distinct().withColumn("cell", _cell(F.col("p")))
    # Of equal probabilities, the pool comes first.
    upwards = Window.partitionBy(*CURVE, "cell").orderBy("p", F.col("pool").isNull())
    found = pools.unionByName(points, allowMissingColumns=True).select(
        *CURVE, "p", F.col("pool").isNull().alias("is_point"), F.last("pool", ignorenulls=True).over(upwards).alias("at")
    )
    between = (F.col("p") - F.col("at.high")) / (F.col("at.next_low") - F.col("at.high"))
    sloped = F.col("at.share") + between * (F.col("at.next_share") - F.col("at.share"))
    flat = F.col("at.next_low").isNull() | (F.col("p") <= F.col("at.high"))
    fitted = F.when(flat, F.col("at.share")).otherwise(sloped)
    return found.filter(F.col("is_point") & F.col("at").isNotNull()).select(*CURVE, "p", fitted.alias("fitted"))


def recalibrated_forecasts(
    forecasts: DataFrame, scored: DataFrame, kickoffs: DataFrame, cut: datetime, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Forecasts issued from ``cut`` on, corrected by those issued and played before it.

    ``scored`` holds forecasts with their ``true_outcome``, ``kickoffs`` the ``date`` of each
    match.  The three corrected probabilities are scaled to sum to 1; if all are 0,
    the published ones are.  Forecasters without earlier forecasts are left out.
    """
    at = F.lit(cut).cast("timestamp_ntz")
    played = kickoffs.filter(F.col("date") < at).select("match_id")
    past = scored.filter(F.col("issued_at") < at).join(played, "match_id", "left_semi")
    curves = materialize(calibration_curves(past, block_size), "calibration-curves")
    names = probability_columns()
    new = forecasts.filter((F.col("issued_at") >= at) & valid_probabilities(*names))
    asked = _long(new, "forecast_id", "match_id", F.struct(*names).alias("published"))
    fitted = asked.join(read_curves(curves, asked), [*CURVE, "p"])
    folded = fitted.groupBy("forecast_id", "match_id", "forecaster", "published").agg(
        *[F.max(F.when(F.col("class") == c, F.col("fitted"))).alias(f"prob_{c}") for c in OUTCOMES]
    )
    total = sum(F.col(c) for c in names)
    published = sum(F.col(f"published.{c}") for c in names)
    return folded.select(
        "forecast_id",
        "match_id",
        "forecaster",
        *[F.when(total > 0, F.col(c) / total).otherwise(F.col(f"published.{c}") / published).alias(c) for c in names],
    )
