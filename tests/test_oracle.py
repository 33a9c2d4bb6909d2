"""Every job with reference SQL, compared with DuckDB on the test tables."""

import os

import pytest

from colloscope import jobs
from colloscope import reference_sql as sql
from tests.oracle import compare

CASES = {
    "top_collocations": sql.TOP_COLLOCATIONS_SQL,
    "top_collocations_largest": sql.TOP_COLLOCATIONS_LARGEST_SQL,
    "top_collocations_deduplicated": sql.TOP_COLLOCATIONS_DEDUPLICATED_SQL,
    "union_corpora": sql.UNION_CORPORA_SQL,
    "read_stopwords": sql.READ_STOPWORDS_SQL,
    "union_stopwords": sql.UNION_STOPWORDS_SQL,
    "drop_unigram_stopwords": sql.DROP_UNIGRAM_STOPWORDS_SQL,
    "drop_bigram_stopwords": sql.DROP_BIGRAM_STOPWORDS_SQL,
    "with_decade": sql.WITH_DECADE_SQL,
    "count_unigrams": sql.COUNT_UNIGRAMS_SQL,
    "count_bigrams": sql.COUNT_BIGRAMS_SQL,
    "count_decade_totals": sql.COUNT_DECADE_TOTALS_SQL,
    "count_ngrams_by_decade": sql.COUNT_NGRAMS_BY_DECADE_SQL,
    "attach_left_counts": sql.ATTACH_LEFT_COUNTS_SQL,
    "join_right_count": sql.JOIN_RIGHT_COUNT_SQL,
    "attach_decade_totals": sql.ATTACH_DECADE_TOTALS_SQL,
    "attach_right_counts_and_totals": sql.PAIR_STATISTICS_SQL,
    "with_probabilities": sql.WITH_PROBABILITIES_SQL,
    "score_log_likelihood": sql.SCORE_LOG_LIKELIHOOD_SQL,
    "rank_within_decade": sql.RANK_WITHIN_DECADE_SQL,
    "rank_within_decade_largest": sql.RANK_WITHIN_DECADE_LARGEST_SQL,
    "top_k_per_decade": sql.TOP_K_PER_DECADE_SQL,
    "format_report": sql.FORMAT_REPORT_SQL,
    "score_and_keep_top100": sql.TOP_COLLOCATIONS_SQL,
    "run_all_stages": sql.TOP_COLLOCATIONS_SQL,
    "write_stage_table": sql.WRITE_STAGE_TABLE_SQL,
    "convert_ngram_records": sql.CONVERT_NGRAM_RECORDS_SQL,
    "dedupe_ngram_records": sql.DEDUPE_NGRAM_RECORDS_SQL,
    "shard_ingest_summary": sql.SHARD_INGEST_SUMMARY_SQL,
    "ghost_word_pairs": sql.GHOST_WORD_PAIRS_SQL,
    "impossible_count_pairs": sql.IMPOSSIBLE_COUNT_PAIRS_SQL,
    "quarantine_malformed_lines": sql.QUARANTINE_MALFORMED_LINES_SQL,
    "line_category_summary": sql.LINE_CATEGORY_SUMMARY_SQL,
    "stopword_hit_counts": sql.STOPWORD_HIT_COUNTS_SQL,
    "odd_decade_labels": sql.ODD_DECADE_LABELS_SQL,
    "stopword_mass_by_decade": sql.STOPWORD_MASS_BY_DECADE_SQL,
    "top_unigrams_per_decade": sql.TOP_UNIGRAMS_PER_DECADE_SQL,
    "top_partners_of_word": sql.TOP_PARTNERS_OF_WORD_SQL,
    "pair_score_trend": sql.PAIR_SCORE_TREND_SQL,
    "new_top_collocations": sql.NEW_TOP_COLLOCATIONS_SQL,
    "decade_summary": sql.DECADE_SUMMARY_SQL,
    "dropped_top_collocations": sql.DROPPED_TOP_COLLOCATIONS_SQL,
    "parse_ngram_lines": sql.PARSE_NGRAM_LINES_SQL,
    "read_typed_ngram_records": sql.READ_TYPED_NGRAM_RECORDS_SQL,
    "word_partner_drift": sql.WORD_PARTNER_DRIFT_SQL,
    "word_frequency_trend": sql.WORD_FREQUENCY_TREND_SQL,
    "corpus_keywords_by_decade": sql.CORPUS_KEYWORDS_SQL,
    "approx_top_collocations": sql.TOP_COLLOCATIONS_SQL,
    "top_collocations_in_sliding_decades": sql.SLIDING_DECADES_SQL,
    "next_word_model_across_corpora": sql.NEXT_WORD_MODEL_SQL,
    "rank_within_decade_at_scale": sql.RANK_RECENT_WITHIN_DECADE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, name):
    data = os.path.join(data_root, "sf0.001")
    ok, message = compare(getattr(jobs, name)(spark, data), data, CASES[name])
    assert ok, message


@pytest.mark.parametrize("name", ["top_collocations", "count_ngrams_by_decade", "quarantine_malformed_lines",
                                  "stopword_mass_by_decade", "decade_summary"])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    # The odd tables hold nulls, repeated rows and repeated keys.
    data = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(data):
        pytest.skip("no odd tables beside the test data")
    ok, message = compare(getattr(jobs, name)(spark, data), data, CASES[name])
    assert ok, message
