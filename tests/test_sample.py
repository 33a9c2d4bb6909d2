"""The two-file sample corpus and the edge-case lines, checked against hand-computed values."""

import os

import pytest

from colloscope.operators.counts import count_tables
from colloscope.plans.collocations import corpus_kept_ngrams, pair_statistics, top_collocations
from tests.conftest import lines_df, stop_df

UNIGRAMS = ["\titzik 2020 1 1 1", "yeled 2020 1 1 1", "tahat 2020 3 1 1", "or  2020 1 1 1", "not 2020 1 1 1",
            "itzik 1987 1 1 1", "itzik 1988 1 1 1", "itzik 1986 1 1 1"]
BIGRAMS = ["itzik yeled 2020 1 1 1", "again yeled 2021 1 1 1", "itzik yeled 2022 1 1 1", "yeled tahat 2020 1 1 1",
           "tahat or 2020 1 1 1", "or not 2020 1 1 1", "not tahat 2020 1 1 1"]
SAMPLE_STOP = ["again", "not", "or"]


@pytest.fixture(scope="module")
def sample(spark):
    return lines_df(spark, UNIGRAMS), lines_df(spark, BIGRAMS, 100), stop_df(spark, SAMPLE_STOP)


def test_sample_counts(spark, sample):
    tables = count_tables(corpus_kept_ngrams(*sample))
    uni = {(r.word, r.decade): r.occurrences for r in tables.unigrams.collect()}
    assert uni == {("itzik", "1980-1989"): 3, ("itzik", "2020-2029"): 1, ("tahat", "2020-2029"): 3,
                   ("yeled", "2020-2029"): 1}
    assert {r.decade: r.n for r in tables.totals.collect()} == {"1980-1989": 3, "2020-2029": 5}


def test_sample_pair_statistics(spark, sample):
    stats = {(r.w1, r.w2): (r.c12, r.c1, r.c2, r.n) for r in
             pair_statistics(count_tables(corpus_kept_ngrams(*sample))).collect()}
    assert stats == {("yeled", "tahat"): (1, 1, 3, 5), ("itzik", "yeled"): (2, 1, 1, 5)}


def test_sample_default_report_drops_impossible_pair(spark, sample):
    rows = top_collocations(*sample).collect()
    assert [(r.decade, r.bigram, r.rank) for r in rows] == [("2020-2029", "yeled tahat", 1)]
    assert rows[0].log_lambda == pytest.approx(-0.592470, abs=1e-6)


def test_sample_literal_report_keeps_nan_second(spark, sample):
    rows = top_collocations(*sample, order="text", method="product").orderBy("rank").collect()
    assert [r.bigram for r in rows] == ["yeled tahat", "itzik yeled"]
    assert rows[1].log_lambda != rows[1].log_lambda


# Edge-case lines; the stop words are "the" and the Hebrew word for "of".
EDGE_UNIGRAMS = ["  alpha   1987  2 1 1", "\talpha\t1989\t3\t1\t1\t", "alpha\t1990\t4\t1\t1", "The\t1987\t5\tx\tx",
                 "the\t1987\t7\t1\t1", "ספר\t1987\t6\t1\t1", "של\t1987\t9\t1\t1", '"q\t1987\t1\t1\t1',
                 "alpha\t1987\t1\t1", "x y z\t1987\t1\t1\t1", "\t"]
EDGE_BIGRAMS = ["alpha ספר\t1987\t2\t1\t1", "the alpha\t1987\t1\t1\t1", "alpha the\t1987\t1\t1\t1",
                "ghost alpha\t1987\t1\t1\t1", "alpha ghost\t1987\t1\t1\t1", "alpha alpha\t2001\t1\t1\t1"]


@pytest.fixture(scope="module")
def edge(spark):
    return lines_df(spark, EDGE_UNIGRAMS), lines_df(spark, EDGE_BIGRAMS, 100), stop_df(spark, ["the", "של"])


def test_edge_totals(spark, edge):
    tables = count_tables(corpus_kept_ngrams(*edge))
    assert {r.decade: r.n for r in tables.totals.collect()} == {"1980-1989": 17, "1990-1999": 4}


def test_edge_pair_statistics(spark, edge):
    stats = {(r.w1, r.w2): (r.c12, r.c1, r.c2, r.n) for r in
             pair_statistics(count_tables(corpus_kept_ngrams(*edge))).collect()}
    assert stats == {
        ("alpha", "ספר"): (2, 5, 6, 17),
        ("ghost", "alpha"): (1, 0, 5, 17),
        ("alpha", "ghost"): (1, 5, 0, 17),
        ("alpha", "alpha"): (1, 0, 0, -1),
    }


def test_malformed_count_on_kept_line_fails(spark):
    bad = lines_df(spark, ["alpha 1987 x 1 1"])
    empty = lines_df(spark, [])
    with pytest.raises(Exception, match="malformed"):
        count_tables(corpus_kept_ngrams(bad, empty, stop_df(spark, ["the"]))).unigrams.collect()


def test_malformed_count_on_stop_line_is_never_parsed(spark):
    lines = lines_df(spark, ["the 1987 x 1 1", "alpha 1987 3 1 1"])
    uni = count_tables(corpus_kept_ngrams(lines, lines_df(spark, []), stop_df(spark, ["the"]))).unigrams.collect()
    assert [(r.word, r.occurrences) for r in uni] == [("alpha", 3)]


def test_overflowing_sum_fails(spark):
    big = str(2**62)
    lines = lines_df(spark, [f"alpha 1987 {big} 1 1", f"alpha 1988 {big} 1 1"])
    with pytest.raises(Exception):
        count_tables(corpus_kept_ngrams(lines, lines_df(spark, []), stop_df(spark, []))).unigrams.collect()


def test_stop_entries_are_exact(spark):
    # Entries with a trailing blank or CR, and the empty entry, match no token.
    lines = lines_df(spark, ["tom 1987 1 1 1", "vo 1987 2 1 1", "Tom 1987 4 1 1"])
    stop = stop_df(spark, ["tom ", "vo\r", "", "Tom"])
    uni = count_tables(corpus_kept_ngrams(lines, lines_df(spark, []), stop)).unigrams
    assert sorted((r.word, r.occurrences) for r in uni.collect()) == [("tom", 1), ("vo", 2)]


def test_splitting_a_count_changes_nothing(spark):
    one = lines_df(spark, ["a b 1987 6 1 1", "a 1987 10 1 1", "b 1981 10 1 1"])
    split = lines_df(spark, ["a b 1987 2 1 1", "a b 1985 4 1 1", "a 1987 3 1 1", "a 1980 7 1 1", "b 1981 10 1 1"])
    stop = stop_df(spark, [])
    empty = lines_df(spark, [])

    def stats(lines):
        return sorted(tuple(r) for r in pair_statistics(count_tables(corpus_kept_ngrams(lines, empty, stop)))
                      .repartition(3).collect())

    assert stats(one) == stats(split)


def test_quarantine_sets_aside_and_counts_the_rest(spark, scratch):
    from colloscope.plans.collocations import quarantine_and_count
    from colloscope.sources.lines import tag_corpus

    uni = lines_df(spark, ["alpha 1987 x 1 1", "alpha 1987 3 1 1", "the 1987 y 1 1", "a b 1987 1 1 1", "   "])
    bi = lines_df(spark, ["alpha beta 1987 2 1 1", "beta 1987 4 1 1", "x y z 1987 1 1 1"], 100)
    quarantined, tables = quarantine_and_count(tag_corpus(uni, bi), stop_df(spark, ["the"]), os.path.join(scratch, "q"))
    side = sorted((r.corpus, r.line_id, r.reason) for r in quarantined.collect())
    assert side == [("1gram", 0, "bad_count"), ("1gram", 3, "misplaced"), ("1gram", 4, "blank"),
                    ("2gram", 101, "misplaced"), ("2gram", 102, "token_count")]
    assert sorted((r.word, r.occurrences) for r in tables.unigrams.collect()) == [("alpha", 3)]
    assert [(r.w1, r.w2, r.c12) for r in tables.bigrams.collect()] == [("alpha", "beta", 2)]


def test_long_stop_lists_use_anti_joins(spark):
    from colloscope.operators.parsing import StopList

    stop = StopList(stop_df(spark, ["the", "a", "of"]), max_inline=2)
    assert stop.words is None
    lines = lines_df(spark, ["the 1987 x 1 1", "alpha 1987 3 1 1", "alpha of 1987 1 1 1", "alpha beta 1987 2 1 1"])
    tables = count_tables(corpus_kept_ngrams(lines, lines_df(spark, [], 100), stop))
    assert [(r.word, r.occurrences) for r in tables.unigrams.collect()] == [("alpha", 3)]
    assert [(r.w1, r.w2, r.c12) for r in tables.bigrams.collect()] == [("alpha", "beta", 2)]
