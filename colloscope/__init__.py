"""colloscope: per-decade collocation extraction on Spark.

Reads dated 1-gram and 2-gram count lines, removes stop words, totals the
counts by decade, attaches each word pair to its word and corpus
frequencies, scores it with a log-likelihood ratio and reports the
strongest pairs of every decade.  Every step is a DataFrame-in,
DataFrame-out function built from Spark's own column expressions, so
Catalyst plans the whole job and the work spreads over the cluster.
"""

from colloscope.plans.collocations import (
    pair_statistics,
    score_and_keep_top100,
    top_collocations,
    top_collocations_from_ngrams,
)

__all__ = [
    "pair_statistics",
    "score_and_keep_top100",
    "top_collocations",
    "top_collocations_from_ngrams",
]
