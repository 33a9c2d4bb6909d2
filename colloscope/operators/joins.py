"""Attaching word and corpus counts to decade bigram counts.

Every join is a many-to-one left outer equi-join: each bigram count row
survives exactly once and a missing lookup row gives a sentinel (0 for a
word count, -1 for a decade total).  Word counts join on (word, decade), so
a frequent word spreads over its decades and adaptive execution can split a
still-hot partition; decade totals are tiny and joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decade total table with at most this many rows is broadcast explicitly: a
# label may be as long as a line's longest token, so few rows can take much memory.
MAX_BROADCAST_TOTALS = 5_000

# A table that takes at most this many bytes as text is broadcast explicitly.
MAX_BROADCAST_BYTES = 32 << 20

PAIR_STATS_COLUMNS = ["w1", "w2", "decade", "c12", "c1", "c2", "n"]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """The table with a broadcast hint if its measured size allows it.

    Measuring runs the table's plan once, so it should be cheap to compute.  Without
    the hint adaptive execution picks the join.
    """
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= MAX_BROADCAST_BYTES else df


def attach_left_counts(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """(w1, w2, decade, c12, c1): c1 is w1's count in the decade, 0 if none."""
    left = unigrams.select(F.col("word").alias("w1"), "decade", F.col("occurrences").alias("c1"))
    return bigrams.join(left, ["w1", "decade"], "left").select(
        "w1", "w2", "decade", "c12", F.coalesce(F.col("c1"), F.lit(0).cast("long")).alias("c1")
    )


def join_right_count(pairs: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Adds c2, w2's count in the decade, 0 if none (never another word's count)."""
    right = unigrams.select(F.col("word").alias("w2"), "decade", F.col("occurrences").alias("c2"))
    cols = [c for c in pairs.columns]
    return pairs.join(right, ["w2", "decade"], "left").select(
        *cols, F.coalesce(F.col("c2"), F.lit(0).cast("long")).alias("c2")
    )


def attach_decade_totals(pairs: DataFrame, totals: DataFrame, totals_rows: int | None = None) -> DataFrame:
    """Adds n, the decade's corpus total, -1 when the decade has none.

    With totals_rows known and small, totals are broadcast.  Otherwise the
    join is left to adaptive execution, which broadcasts from the measured
    size or splits a decade's skewed partition.
    """
    if totals_rows is not None and totals_rows <= MAX_BROADCAST_TOTALS:
        totals = F.broadcast(totals)
    cols = [c for c in pairs.columns]
    return pairs.join(totals.select("decade", "n"), ["decade"], "left").select(
        *cols, F.coalesce(F.col("n"), F.lit(-1).cast("long")).alias("n")
    )


def attach_right_counts_and_totals(pairs_left: DataFrame, unigrams: DataFrame, totals: DataFrame,
                                   totals_rows: int | None = None) -> DataFrame:
    """Pair statistics (w1, w2, decade, c12, c1, c2, n) in on-disk order."""
    with_c2 = join_right_count(pairs_left, unigrams)
    return attach_decade_totals(with_c2, totals, totals_rows).select(*PAIR_STATS_COLUMNS)


def ghost_word_pairs(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Bigram counts whose left or right word has no unigram count in the decade."""
    words = unigrams.select("word", "decade", F.lit(True).alias("has"))
    left = words.select(F.col("word").alias("w1"), "decade", F.col("has").alias("has1"))
    right = words.select(F.col("word").alias("w2"), "decade", F.col("has").alias("has2"))
    joined = bigrams.join(left, ["w1", "decade"], "left").join(right, ["w2", "decade"], "left")
    has1, has2 = F.col("has1").isNotNull(), F.col("has2").isNotNull()
    return joined.where(~has1 | ~has2).select(
        "w1", "w2", "decade", "c12",
        F.when(~has1 & ~has2, F.lit("both")).when(~has1, F.lit("left")).otherwise(F.lit("right")).alias("missing"),
    )
