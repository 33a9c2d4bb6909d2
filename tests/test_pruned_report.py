import os

import pytest

from colloscope import jobs
from colloscope.operators.counts import materialized_count_tables
from colloscope.operators.scoring import score_log_likelihood
from colloscope.plans.collocations import corpus_kept_ngrams, pair_statistics
from colloscope.plans.pruned import bounded_pairs, possible_pairs


@pytest.fixture(scope="module")
def tables(spark, data_root, tmp_path_factory):
    corpus = jobs.read_corpus(spark, os.path.join(data_root, "sf0.01"))
    return materialized_count_tables(corpus_kept_ngrams(*corpus), str(tmp_path_factory.mktemp("pruned") / "counts"))


def test_no_score_is_stronger_than_its_bound(tables):
    scored = score_log_likelihood(pair_statistics(tables)).where("log_lambda is not null")
    bounds = bounded_pairs(tables).select("w1", "w2", "decade", "bound")
    joined = scored.join(bounds, ["w1", "w2", "decade"], "left")
    assert joined.where("bound is null or log_lambda < bound - 1e-6").count() == 0


def test_fewer_pairs_reach_the_second_join(tables):
    pairs = bounded_pairs(tables)
    assert possible_pairs(pairs, tables.unigrams, 10).count() < pairs.count() / 2
