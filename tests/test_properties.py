"""Properties of the counts, joins and score."""

import os
from decimal import Decimal, getcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from colloscope import jobs
from colloscope.functions.scores import with_log_likelihood
from colloscope.operators import counts as C
from colloscope.plans.collocations import pair_statistics

getcontext().prec = 50


def _exact(c12, c1, c2, n):
    """-sum O ln(O/E) over the 2x2 table in 50-digit decimals."""
    cells = [(c12, c1, c2), (c1 - c12, c1, n - c2), (c2 - c12, n - c1, c2), (n - c1 - c2 + c12, n - c1, n - c2)]
    total = Decimal(0)
    for o, r, k in cells:
        if o > 0:
            total += Decimal(o) * (Decimal(o) * Decimal(n) / (Decimal(r) * Decimal(k))).ln()
    return -total


@st.composite
def near_independent(draw):
    # Huge counts with the pair count at its expected value: every cell term is large, the score ~0.
    n = draw(st.integers(min_value=10**9, max_value=10**11))
    c1 = draw(st.integers(min_value=n // 10, max_value=n // 2))
    c2 = draw(st.integers(min_value=n // 10, max_value=n // 2))
    c12 = c1 * c2 // n + draw(st.integers(min_value=-3, max_value=3))
    return c12, c1, c2, n


@st.composite
def tables(draw):
    n = draw(st.integers(min_value=1, max_value=10**11))
    c1 = draw(st.integers(min_value=0, max_value=n))
    c2 = draw(st.integers(min_value=0, max_value=n))
    low = max(0, c1 + c2 - n)
    high = min(c1, c2)
    c12 = draw(st.integers(min_value=low, max_value=high))
    return c12, c1, c2, n


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(tables(), near_independent()), min_size=40, max_size=40))
def test_score_matches_high_precision_and_is_symmetric(spark, rows):
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long")
    swapped = df.withColumn("c1x", F.col("c2")).withColumn("c2x", F.col("c1"))
    out = with_log_likelihood(with_log_likelihood(swapped, "s", None), "t", None, ("c12", "c1x", "c2x", "n")).collect()
    for r in out:
        exact = float(_exact(r.c12, r.c1, r.c2, r.n))
        assert abs(r.s - exact) <= 1e-13 * abs(exact) + 1e-9
        assert abs(r.s - r.t) <= 1e-13 * abs(exact) + 1e-9
        assert r.s <= 0.0


def test_combined_counts_equal_the_separate_counts(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    kept = jobs._kept(spark, data)
    tables = C.split_count_table(C.count_ngrams_by_decade(kept))
    uni = C.count_unigrams(kept)
    assert sorted(map(tuple, tables.unigrams.collect())) == sorted(map(tuple, uni.collect()))
    assert sorted(map(tuple, tables.bigrams.collect())) == sorted(map(tuple, C.count_bigrams(kept).collect()))
    assert sorted(map(tuple, tables.totals.collect())) == sorted(map(tuple, C.count_decade_totals(uni).collect()))


def test_joins_keep_every_bigram_and_n_is_the_unigram_sum(spark, data_root):
    tables = C.count_tables(jobs._kept(spark, os.path.join(data_root, "sf0.001")))
    stats = pair_statistics(tables)
    assert stats.count() == tables.bigrams.count()
    sums = {r.decade: r.s for r in tables.unigrams.groupBy("decade").agg(F.sum("occurrences").alias("s")).collect()}
    for r in stats.select("decade", "n").distinct().collect():
        assert r.n == sums.get(r.decade, -1)
