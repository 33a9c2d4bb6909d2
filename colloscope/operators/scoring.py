"""Scoring pair statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.functions.once import with_column_once
from colloscope.functions.scores import (
    impossible_reason,
    log_likelihood_product,
    probabilities,
    with_log_likelihood,
)

METHODS = ("log", "product")


def score_log_likelihood(pair_stats: DataFrame, method: str = "log", digits: int | None = 6) -> DataFrame:
    """Pair statistics plus log_lambda; no row is dropped.

    method 'log' is the stable score, NULL for impossible counts.  'product'
    multiplies probabilities before the log as IEEE doubles, so frequent
    words underflow to NaN or -Infinity; it reproduces reports made that way.
    """
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    if method == "log":
        return with_log_likelihood(pair_stats, "log_lambda", digits)
    if method == "product":
        return with_column_once(pair_stats, "log_lambda", log_likelihood_product(c12, c1, c2, n, digits))
    raise ValueError(f"method must be one of {METHODS}, not {method!r}")


def with_probabilities(pair_stats: DataFrame) -> DataFrame:
    """(w1, w2, decade, p, p1, p2) as doubles; a zero divisor gives NULL."""
    probs = probabilities(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return pair_stats.select("w1", "w2", "decade", *(col.alias(name) for name, col in probs.items()))


def impossible_count_pairs(pair_stats: DataFrame) -> DataFrame:
    """Pairs whose counts cannot form a contingency table, with the first reason."""
    reason = impossible_reason(F.col("c12"), F.col("c1"), F.col("c2"), F.col("n"))
    return pair_stats.withColumn("reason", reason).where(F.col("reason").isNotNull())
