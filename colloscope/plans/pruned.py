"""The collocation report without looking up the second word of hopeless pairs.

With a pair's count, its first word's count and the corpus size given, the score depends on the
second word's count c2 alone.  It is weakest where c2 is just what chance predicts, c12 * n / c1, and
gets stronger away from there on both sides.  So the strongest score a pair can reach lies at one
end of the counts that c2 can have: c12 itself, or the decade's largest word count.  A pair whose
bound is weaker than the k-th score already found in its decade cannot be in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.functions.scores import with_log_likelihood
from colloscope.operators.counts import CountTables
from colloscope.operators.joins import PAIR_STATS_COLUMNS, attach_decade_totals, attach_left_counts, broadcast_if_small, join_right_count
from colloscope.operators.ranking import rank_within_decade, report_rows
from colloscope.operators.scoring import score_log_likelihood

# Scores are compared after rounding to six places.
ROUNDING = 1e-6


def bounded_pairs(tables: CountTables) -> DataFrame:
    """Pairs that can be scored, with c1, n and bound, the strongest score that any c2 could give them."""
    most = tables.unigrams.groupBy("decade").agg(F.max("occurrences").alias("most"))
    pairs = attach_decade_totals(attach_left_counts(tables.bigrams, tables.unigrams), tables.totals, tables.totals_rows)
    highest = F.least(F.col("most"), F.col("n") - F.col("c1") + F.col("c12"))
    pairs = pairs.join(broadcast_if_small(most), "decade").withColumn("highest", highest).where("n > 0 and c12 <= highest")
    pairs = with_log_likelihood(pairs, "at_lowest", None, ("c12", "c1", "c12", "n"))
    pairs = with_log_likelihood(pairs, "at_highest", None, ("c12", "c1", "highest", "n"))
    return pairs.select("w1", "w2", "decade", "c12", "c1", "n", F.least("at_lowest", "at_highest").alias("bound")).where("bound is not null")


def possible_pairs(pairs: DataFrame, unigrams: DataFrame, k: int, tried: int = 4) -> DataFrame:
    """Those of `pairs` (see bounded_pairs) that can be among their decade's k strongest.

    The `tried` * k pairs with the strongest bounds of each decade are scored first; the k-th of
    their scores is what the others have to reach.
    """
    first = rank_within_decade(pairs, k=tried * k, score="bound").drop("rank")
    scored = rank_within_decade(_scored(first, unigrams), k=k)
    reached = scored.where(F.col("rank") == k).select("decade", F.col("log_lambda").alias("reached"))
    return pairs.join(broadcast_if_small(reached), "decade", "left").where(
        F.col("reached").isNull() | (F.col("bound") <= F.col("reached") + ROUNDING)).drop("reached")


def _scored(pairs: DataFrame, unigrams: DataFrame) -> DataFrame:
    return score_log_likelihood(join_right_count(pairs, unigrams).select(*PAIR_STATS_COLUMNS))


def pruned_top_collocations(tables: CountTables, work_dir: str, k: int = 100) -> DataFrame:
    """Each decade's k strongest collocations: the same rows as from scoring every pair.

    The pairs and their bounds are written once to a new folder in `work_dir`.
    """
    path = f"{work_dir.rstrip('/')}/bounded-pairs"
    pairs = bounded_pairs(tables)
    pairs.write.parquet(path)
    pairs = pairs.sparkSession.read.schema(pairs.schema).parquet(path)
    return report_rows(rank_within_decade(_scored(possible_pairs(pairs, tables.unigrams, k), tables.unigrams), k=k))
