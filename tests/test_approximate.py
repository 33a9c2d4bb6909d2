"""Approximate jobs checked against exact values computed by the exact jobs."""

import os

import pytest
from pyspark.sql import functions as F

from colloscope import jobs
from colloscope.operators import approximate as X
from colloscope.operators import counts as C


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_vocabulary_estimates_within_five_percent(spark, data):
    exact = {r.decade: (r.words, r.pairs) for r in jobs.decade_summary(spark, data).collect()}
    approx = {r.decade: (r.words_estimate, r.pairs_estimate) for r in jobs.approx_decade_vocabulary(spark, data).collect()}
    assert set(exact) == set(approx)
    for decade, values in exact.items():
        for true, est in zip(values, approx[decade]):
            assert (est == 0) == (true == 0)
            assert abs(est - true) <= 0.05 * true


def test_frequent_bigrams_bounds(spark, data):
    bigrams = C.count_bigrams(jobs._kept(spark, data))
    mass = {r.decade: r.m for r in bigrams.groupBy("decade").agg(F.sum("c12").alias("m")).collect()}
    exact = {(r.decade, r.w1, r.w2): r.c12 for r in bigrams.collect()}
    found = {(r.decade, r.w1, r.w2): r.estimate for r in X.approx_frequent_bigrams(bigrams).collect()}
    for key, c12 in exact.items():
        b = mass[key[0]]
        if c12 >= 0.001 * b:
            assert key in found
        if c12 < 0.0005 * b:
            assert key not in found
    for key, est in found.items():
        assert abs(est - exact[key]) <= 0.0005 * mass[key[0]]


def test_score_quantiles_rank_error(spark, data):
    scored = jobs.score_log_likelihood(spark, data).where(F.col("log_lambda").isNotNull())
    per = {}
    for r in scored.select("decade", "log_lambda").collect():
        per.setdefault(r.decade, []).append(r.log_lambda)
    for r in jobs.approx_score_quantiles(spark, data).collect():
        values = sorted(per[r.decade])
        n = len(values)
        assert r.log_lambda in values
        lo = sum(v < r.log_lambda for v in values)
        hi = sum(v <= r.log_lambda for v in values)
        # Some position of the value in ascending order lies within q*N +- 0.01*N.
        assert lo - 0.01 * n - 1 <= r.q * n <= hi + 0.01 * n + 1


def test_approximate_report_is_complete_and_its_scores_exact(spark, data):
    exact = {(r.decade, r.bigram): r.log_lambda for r in jobs.score_log_likelihood(spark, data)
             .select("decade", F.concat_ws(" ", "w1", "w2").alias("bigram"), "log_lambda").collect()}
    for r in jobs.approx_top_collocations(spark, data).collect():
        assert exact[(r.decade, r.bigram)] == pytest.approx(r.log_lambda, abs=1e-6)
    whole = {(r.decade, r.bigram) for r in jobs.top_collocations(spark, data).collect()}
    assert {(r.decade, r.bigram) for r in jobs.approx_top_collocations(spark, data).collect()} == whole
