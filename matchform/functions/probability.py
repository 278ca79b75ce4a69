"""Column expressions over three-way outcome probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.functions.football import OUTCOMES

# Probabilities are clipped to [EPS, 1 - EPS] before taking a logarithm.
LOG_LOSS_EPS = 1e-15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pick(prob_away: Column | str, prob_draw: Column | str, prob_home: Column | str) -> Column:
    """The class of the greatest probability; ties go to away, then draw, then home."""
    a, d, h = _col(prob_away), _col(prob_draw), _col(prob_home)
    return (
        F.when((a >= d) & (a >= h), F.lit("away"))
        .when(d >= h, F.lit("draw"))
        .otherwise(F.lit("home"))
    )


def probability_of(label: Column | str, prob_away: Column | str, prob_draw: Column | str, prob_home: Column | str) -> Column:
    """The probability given to ``label`` after scaling the three to sum to 1."""
    a, d, h = _col(prob_away), _col(prob_draw), _col(prob_home)
    lab = _col(label)
    total = a + d + h
    raw = F.when(lab == "away", a).when(lab == "draw", d).when(lab == "home", h)
    return F.try_divide(raw, total)


def clipped_log_loss(q: Column) -> Column:
    """Negative natural log of a probability clipped to [1e-15, 1 - 1e-15]."""
    clipped = F.least(F.greatest(q, F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    return -F.log(clipped)


def valid_probabilities(prob_away: Column | str, prob_draw: Column | str, prob_home: Column | str) -> Column:
    """True when all three probabilities are present and their sum is positive."""
    a, d, h = _col(prob_away), _col(prob_draw), _col(prob_home)
    return a.isNotNull() & d.isNotNull() & h.isNotNull() & ((a + d + h) > 0)


def probability_columns(prefix: str = "prob_") -> list[str]:
    return [f"{prefix}{c}" for c in OUTCOMES]
