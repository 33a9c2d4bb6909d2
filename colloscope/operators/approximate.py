"""Approximate statistics that trade exactness for one light pass at corpus scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.operators.joins import broadcast_if_small

QUANTILES = (0.01, 0.1, 0.5, 0.9, 0.99)


def approx_decade_vocabulary(kept: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per decade, HyperLogLog++ estimates of distinct kept words and word pairs.

    Only fixed-size sketches are shuffled, never the vocabulary itself.
    With rsd 0.01 the estimates stay well inside 5% of the exact values,
    and small counts are exact.
    """
    is_uni = F.col("arity") == 1
    return kept.groupBy("decade").agg(
        F.approx_count_distinct(F.when(is_uni, F.col("w1")), rsd).cast("long").alias("words_estimate"),
        F.approx_count_distinct(F.when(~is_uni, F.struct("w1", "w2")), rsd).cast("long").alias("pairs_estimate"),
    )


def approx_frequent_bigrams(bigrams: DataFrame, share: float = 0.001) -> DataFrame:
    """Each decade's pairs holding at least `share` of its bigram mass, with their counts.

    Counts come from the partially aggregated bigram table, so a reported
    estimate is the pair's count and every pair at or above the share is
    reported.  The decade masses, one row per decade, are measured and broadcast,
    so that no decade's pairs meet in one task.  The bigram table is read twice.
    """
    mass = bigrams.groupBy("decade").agg(F.sum("c12").alias("mass"))
    joined = bigrams.join(broadcast_if_small(mass), "decade")
    return joined.where(F.col("c12") >= F.lit(share) * F.col("mass")).select(
        "decade", "w1", "w2", F.col("c12").alias("estimate"))


def approx_score_quantiles(scored: DataFrame, quantiles: tuple[float, ...] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Per decade, approximate quantiles of the non-NULL scores.

    percentile_approx keeps a bounded summary per decade (rank error about
    1/accuracy of the decade's count) and returns scores that occur.
    """
    qs = F.array(*(F.lit(q) for q in quantiles))
    per_decade = scored.where(F.col("log_lambda").isNotNull()).groupBy("decade").agg(
        F.percentile_approx("log_lambda", qs, accuracy).alias("values"))
    return per_decade.select(
        "decade", F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("log_lambda"))))
