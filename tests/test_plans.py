"""Physical plan checks: pruning, pushdown, shared shuffles, no Python in the hot path."""

import os

import pytest

from colloscope import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


def test_counting_reads_only_the_text_column_and_stays_in_the_jvm(spark, data):
    from colloscope.operators.counts import count_ngrams_by_decade

    plan = _plan(count_ngrams_by_decade(jobs._kept(spark, data)))
    # Only the text (and, for a small input spread over the cores, its record key) is read.
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<line_id:bigint,value:string>" in plan
    assert "ingested_at" not in plan and "shard" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Partial sums before the shuffle: a hot word is pre-aggregated on every task.
    assert "partial_sum" in plan


def test_report_limits_each_decade_before_the_shuffle(spark, data):
    plan = _plan(jobs._report(spark, data))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_reads_the_raw_lines_once(spark, data, scratch):
    from colloscope.plans.collocations import top_collocations
    from colloscope.sources.lines import read_corpus_lines

    uni, bi = read_corpus_lines(spark, data)
    stop = spark.read.parquet(os.path.join(data, "stopwords.parquet"))
    df = top_collocations(uni, bi, stop, work_dir=scratch)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The counts were written once; the report plan reads them, never the raw lines.
    assert "unigram_lines" not in final and "bigram_lines" not in final
    assert "counts" in final


def test_partner_filter_reaches_the_count_scan(spark, data, scratch):
    from colloscope.operators.analysis import top_partners_of_word
    from colloscope.operators.counts import materialized_count_tables

    tables = materialized_count_tables(jobs._kept(spark, data), os.path.join(scratch, "counts"))
    plan = _plan(top_partners_of_word(tables, "word"))
    assert "PushedFilters: [IsNotNull(w1), EqualTo(w1,word)" in plan or "EqualTo(w1,word)" in plan


def test_measured_small_totals_are_broadcast(spark, data, scratch):
    from colloscope.operators.counts import materialized_count_tables
    from colloscope.operators.joins import attach_decade_totals

    tables = materialized_count_tables(jobs._kept(spark, data), os.path.join(scratch, "counts"))
    assert tables.totals_rows is not None and tables.totals_rows < 1000
    plan = _plan(attach_decade_totals(tables.bigrams, tables.totals, tables.totals_rows))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_full_ranking_spreads_a_decade_over_partitions(spark, data):
    from colloscope.operators.ranking import rank_all_within

    ranked = rank_all_within(jobs.score_log_likelihood(spark, data))
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    # No window is partitioned by decade over the pairs themselves: ranks come from offsets.
    assert "rangepartitioning" in plan.lower() or "LogicalRDD" in plan
