"""A smoothed model of the next word, trained on one corpus and measured on another.

Absolute discounting takes DISCOUNT off every pair's count and gives what is left over after a word
to all words, in proportion to the number of different words that each of them follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.functions.decades import decade_of
from colloscope.operators.parsing import parse_ngram_lines

DISCOUNT = 0.75


def pair_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word pair by decade (w1, w2, decade, occurrences), stop words kept."""
    pairs = parse_ngram_lines(lines).where("arity = 2 and occurrences > 0")
    return pairs.groupBy("w1", "w2", decade_of(F.col("year")).alias("decade")).agg(F.sum("occurrences").alias("occurrences"))


def train_next_word(pairs: DataFrame) -> DataFrame:
    """The model of `pairs` (see pair_counts) as one table: decade, w1, w2, value.

    A row with both words holds P(w2 after w1).  For any other pair it is the product of the row with w1
    alone, 1 if there is none, and the row with w2 alone, or the row without words if there is none.
    """
    seconds = pairs.groupBy("decade", "w2").agg(F.count("*").alias("before"))
    decades = seconds.groupBy("decade").agg(F.sum("before").alias("pairs"), F.count("*").alias("words"))
    evenly = DISCOUNT * F.col("words") / (F.col("words") + 1)
    bases = seconds.join(decades, "decade").select("decade", "w2", ((F.greatest(F.col("before") - DISCOUNT, F.lit(0.0)) + evenly) / F.col("pairs")).alias("base"))
    firsts = pairs.groupBy("decade", "w1").agg(F.sum("occurrences").alias("total"), F.count("*").alias("after"))
    left_over = DISCOUNT * F.col("after") / F.col("total")
    seen = pairs.join(firsts, ["decade", "w1"]).join(bases, ["decade", "w2"]).select(
        "decade", "w1", "w2", (F.greatest(F.col("occurrences") - DISCOUNT, F.lit(0.0)) / F.col("total") + left_over * F.col("base")).alias("value"))
    none = F.lit(None).cast("string")
    return (seen.unionByName(firsts.select("decade", "w1", none.alias("w2"), left_over.alias("value")))
            .unionByName(bases.select("decade", none.alias("w1"), "w2", F.col("base").alias("value")))
            .unionByName(decades.select("decade", none.alias("w1"), none.alias("w2"), (evenly / F.col("pairs")).alias("value"))))


def next_word_probabilities(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """`pairs` (w1, w2, decade) of the model's decades with p, and seen: whether the pair was in training."""
    has1, has2 = F.col("w1").isNotNull(), F.col("w2").isNotNull()
    seen = model.where(has1 & has2).select("decade", "w1", "w2", F.col("value").alias("seen_p"))
    firsts = model.where(has1 & ~has2).select("decade", "w1", F.col("value").alias("left_over"))
    bases = model.where(~has1 & has2).select("decade", "w2", F.col("value").alias("base"))
    unknown = model.where(~has1 & ~has2).select("decade", F.col("value").alias("unknown"))
    joined = (pairs.join(seen, ["decade", "w1", "w2"], "left").join(firsts, ["decade", "w1"], "left")
              .join(bases, ["decade", "w2"], "left").join(unknown, "decade"))
    other = F.coalesce("left_over", F.lit(1.0)) * F.coalesce("base", "unknown")
    return joined.select(*pairs.columns, F.coalesce("seen_p", other).alias("p"), F.col("seen_p").isNotNull().alias("seen"))


def perplexity_by_decade(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """How well the model predicts `pairs` (see pair_counts): decade, test_occurrences, unseen_occurrences, perplexity."""
    n = F.sum("occurrences")
    return next_word_probabilities(pairs, model).groupBy("decade").agg(
        n.alias("test_occurrences"), F.coalesce(F.sum(F.when(~F.col("seen"), F.col("occurrences"))), F.lit(0).cast("long")).alias("unseen_occurrences"),
        F.exp(-F.sum(F.col("occurrences") * F.log("p")) / n).alias("perplexity"))
