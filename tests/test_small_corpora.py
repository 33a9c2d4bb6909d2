"""Corpora that lack one kind of n-gram, or keep none at all."""

import os

import pytest

from colloscope.operators.counts import count_ngrams_by_decade
from colloscope.plans.collocations import corpus_kept_ngrams, top_collocations
from colloscope.plans.stages import read_count_tables, run_stages, write_count_tables
from tests.conftest import lines_df, stop_df

UNIGRAMS, BIGRAMS = ["a 1987 10 1 1", "b 1987 12 1 1"], ["a b 1987 6 1 1"]


@pytest.mark.parametrize("unigrams, bigrams", [
    (UNIGRAMS, []), ([], BIGRAMS), (["the 1987 3 1 1"], ["the the 1987 3 1 1"])])
def test_report_and_stages(spark, scratch, unigrams, bigrams):
    uni, bi, words = lines_df(spark, unigrams), lines_df(spark, bigrams, 100), stop_df(spark, ["the"])
    # A pair whose words have no counts of their own gets no score, and so no place in the report.
    assert top_collocations(uni, bi, words).count() == 0
    assert run_stages(spark, uni, bi, words, os.path.join(scratch, "stages")).count() == 0
    counts = count_ngrams_by_decade(corpus_kept_ngrams(uni, bi, words))
    write_count_tables(counts, os.path.join(scratch, "counts"))
    tables = read_count_tables(spark, os.path.join(scratch, "counts"))
    kept = 0 if "the" in (unigrams + bigrams)[0] else 1
    assert tables.unigrams.count() == len(unigrams) * kept
    assert tables.bigrams.count() == len(bigrams) * kept
    assert tables.totals.count() == (1 if unigrams and kept else 0)
