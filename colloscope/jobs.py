"""Runnable jobs over a corpus folder.

A corpus folder holds unigram_lines.parquet, bigram_lines.parquet and
stopwords.parquet.  Each job takes (spark, corpus_dir) and returns a
DataFrame; jobs that write stage tables or reports put them in a fresh
folder under the session's shared checkpoint folder and return what they
wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.operators import analysis as A
from colloscope.operators import approximate as X
from colloscope.operators import counts as C
from colloscope.operators import joins as J
from colloscope.operators import parsing as P
from colloscope.operators import quality as Q
from colloscope.operators import ranking as R
from colloscope.operators import scoring as S
from colloscope.operators.bursts import word_bursts as find_bursts
from colloscope.operators.spelling import merge_spelling_variants as merge_variants
from colloscope.plans import collocations as plan
from colloscope.plans import next_word, sliding
from colloscope.plans import stages as ST
from colloscope.plans.pruned import pruned_top_collocations
from colloscope.plans.word_vectors import word_vectors_by_decade as learn_word_vectors
from colloscope.session import new_output_dir, write_in_folders
from colloscope.sources import lines as L
from colloscope.sources import stage
from colloscope.sources import stopwords as SW
from colloscope.sources.lines import STOPWORDS_TABLE, table_path
from colloscope.sources.sequencefile import read_record_lines


def read_corpus(spark: SparkSession, corpus_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The unigram lines, bigram lines and stop lists of a corpus folder."""
    unigram_lines, bigram_lines = L.read_corpus_lines(spark, corpus_dir)
    stopwords = spark.read.parquet(table_path(corpus_dir, STOPWORDS_TABLE))
    return unigram_lines, bigram_lines, stopwords


def _all_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    unigram_lines, bigram_lines = L.read_corpus_lines(spark, corpus_dir)
    return L.tag_corpus(unigram_lines, bigram_lines)


def _kept(spark: SparkSession, corpus_dir: str, dedupe: bool = False) -> DataFrame:
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return plan.corpus_kept_ngrams(unigram_lines, bigram_lines, stopwords, dedupe)


def _tables(spark: SparkSession, corpus_dir: str, dedupe: bool = False) -> C.CountTables:
    """Count tables written once to a fresh shared folder, for jobs that read several of them."""
    return C.materialized_count_tables(_kept(spark, corpus_dir, dedupe), new_output_dir(spark, "counts"))


def _pair_stats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return plan.pair_statistics(_tables(spark, corpus_dir))


def _scored(spark: SparkSession, corpus_dir: str, method: str = "log") -> DataFrame:
    return S.score_log_likelihood(_pair_stats(spark, corpus_dir), method)


# Reading and parsing -------------------------------------------------------

def union_corpora(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Both line inputs as one counting input (line_id, value)."""
    return L.union_corpora(*L.read_corpus_lines(spark, corpus_dir))


def parse_ngram_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All lines split into unigrams and bigrams by token count."""
    return P.parse_ngram_lines(_all_lines(spark, corpus_dir))


def read_typed_ngram_records(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All lines as typed records keeping occurrences, pages and books.

    Records are written once; those with a count that is not an integer lie in a folder of
    their own, malformed=true, with the line they come from, so that a supplier can be told.
    """
    out = new_output_dir(spark, "records")
    records = P.read_typed_ngram_records(_all_lines(spark, corpus_dir), keep=("corpus", "line_id", "value"))
    malformed = F.col("occurrences").isNull() | F.col("pages").isNull() | F.col("books").isNull()
    records = records.withColumn("malformed", malformed).withColumn("value", F.when(F.col("malformed"), F.col("value")))
    write_in_folders(records, out, "malformed", 2)
    return spark.read.schema(records.schema).parquet(out).select("gram", "year", "occurrences", "pages", "books")


def read_stopwords(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each stop list as a set of exact entries (list, word)."""
    return SW.read_stopwords(spark.read.parquet(table_path(corpus_dir, STOPWORDS_TABLE)))


def union_stopwords(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Both stop lists as one set of words."""
    return SW.union_stopwords(spark.read.parquet(table_path(corpus_dir, STOPWORDS_TABLE)))


def drop_unigram_stopwords(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Kept unigram lines, parsed after stop words are removed."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return P.drop_unigram_stopwords(L.tag_corpus(unigram_lines, bigram_lines), stopwords)


def drop_bigram_stopwords(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Kept bigram lines, parsed after stop words are removed."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return P.drop_bigram_stopwords(L.tag_corpus(unigram_lines, bigram_lines), stopwords)


def with_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every distinct year label of the lines with its decade label."""
    return P.with_decade(_all_lines(spark, corpus_dir))


# Counting ------------------------------------------------------------------

def count_unigrams(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Unigram occurrences per word and decade after stop-word removal."""
    return C.count_unigrams(_kept(spark, corpus_dir))


def count_bigrams(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bigram occurrences per ordered pair and decade after stop-word removal."""
    return C.count_bigrams(_kept(spark, corpus_dir))


def count_decade_totals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Corpus size per decade: all kept unigram occurrences."""
    return C.count_decade_totals(C.count_unigrams(_kept(spark, corpus_dir)))


# Joining and scoring -------------------------------------------------------

def join_right_count(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bigram counts with their right word's decade count, c2."""
    tables = _tables(spark, corpus_dir)
    return J.join_right_count(tables.bigrams, tables.unigrams).select("w1", "w2", "decade", "c12", "c2")


def with_probabilities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """P(w2), P(w2 after w1) and P(w2 after another word) per pair."""
    return S.with_probabilities(_pair_stats(spark, corpus_dir))


def score_log_likelihood(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every pair with its stable log-likelihood score (NULL for impossible counts)."""
    return _scored(spark, corpus_dir, "log")


def score_log_likelihood_product(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every pair scored with probabilities multiplied before the log."""
    return _scored(spark, corpus_dir, "product")


# Ranking and reports -------------------------------------------------------

def rank_within_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's scored pairs numbered from the strongest."""
    return R.rank_within_decade(_scored(spark, corpus_dir), "strongest")


def rank_within_decade_largest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's scored pairs numbered from the largest score."""
    return R.rank_within_decade(_scored(spark, corpus_dir), "largest")


def rank_within_decade_text(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's scored pairs numbered by the score's printed text."""
    return R.rank_within_decade(_scored(spark, corpus_dir), "text")


def top_k_per_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's first 100 scored pairs with their statistics."""
    return R.top_k_per_decade(_scored(spark, corpus_dir), plan.REPORT_SIZE)


def format_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The report's rows without rank: decade, bigram, log_lambda."""
    return R.format_report(R.top_k_per_decade(_scored(spark, corpus_dir), plan.REPORT_SIZE))


def _report(spark: SparkSession, corpus_dir: str, order: str = "strongest", method: str = "log",
            dedupe: bool = False) -> DataFrame:
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return plan.top_collocations(unigram_lines, bigram_lines, stopwords, order=order, method=method, dedupe=dedupe,
                                 work_dir=new_output_dir(spark, "report-run"))


def top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's 100 strongest collocations by log-likelihood ratio.

    The report is written as text, one decade per file region in rank
    order, and the returned rows are read back from it.
    """
    out = new_output_dir(spark, "report")
    stage.write_report(_report(spark, corpus_dir), out)
    return ST.read_report(spark, out)


def report_from_record_files(spark: SparkSession, unigram_files: str, bigram_files: str, stop_lists: list[str],
                             out: str) -> DataFrame:
    """The report from SequenceFiles of n-gram records and plain text stop lists, written to out as text."""
    # Records pass through Python one by one, so they are converted once and the report starts from columns.
    converted, lines = new_output_dir(spark, "record-lines"), []
    for name, files in (("unigrams", unigram_files), ("bigrams", bigram_files)):
        read_record_lines(spark, files).write.parquet(f"{converted}/{name}")
        lines.append(spark.read.parquet(f"{converted}/{name}"))
    words = SW.read_stopword_file(spark, stop_lists[0], stop_lists[0]) if stop_lists else spark.createDataFrame([], "list string, word string")
    for path in stop_lists[1:]:
        words = words.unionByName(SW.read_stopword_file(spark, path, path))
    stage.write_report(plan.top_collocations(*lines, words), out)
    return ST.read_report(spark, out)


def top_collocations_largest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's 100 pairs with the largest (nearest 0) scores."""
    return _report(spark, corpus_dir, order="largest")


def top_collocations_product(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The report scored in product form, strongest first, NaN last."""
    return _report(spark, corpus_dir, method="product")


def top_collocations_as_written(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Product-form scores ordered as text: the literal first 100 per decade."""
    return _report(spark, corpus_dir, order="text", method="product")


def top_collocations_deduplicated(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The report with records delivered twice counted once."""
    return _report(spark, corpus_dir, dedupe=True)


def dedupe_ngram_records(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Writes one row per distinct (corpus, line_id) of both line tables; returns what it wrote."""
    out = new_output_dir(spark, "records")
    L.dedupe_ngram_records(*L.read_corpus_lines(spark, corpus_dir)).write.partitionBy("corpus").parquet(out)
    return spark.read.parquet(out).select("corpus", "line_id", "shard", "value", "ingested_at")


def shard_ingest_summary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per shard: rows, records, repeats and arrival window."""
    return L.shard_ingest_summary(*L.read_corpus_lines(spark, corpus_dir))


def ghost_word_pairs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Bigram counts whose left or right word has no unigram count in the decade."""
    tables = _tables(spark, corpus_dir)
    return J.ghost_word_pairs(tables.bigrams, tables.unigrams)


def impossible_count_pairs(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pairs whose counts cannot form a contingency table, with the first reason."""
    return S.impossible_count_pairs(_pair_stats(spark, corpus_dir))


# Quality checks ------------------------------------------------------------

def quarantine_malformed_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Sets malformed lines aside in a side table and counts the rest without failing.

    Writes the quarantined lines (with their reason) and the count tables of
    the remaining lines; returns the side table.
    """
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    out = new_output_dir(spark, "quarantine")
    quarantined, _ = plan.quarantine_and_count(L.tag_corpus(unigram_lines, bigram_lines), stopwords, out)
    return quarantined


def line_category_summary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Lines and occurrences per (corpus, category) of what counting does with them."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return Q.line_category_summary(L.tag_corpus(unigram_lines, bigram_lines), stopwords)


def stopword_hit_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Raw lines each stop-list entry removes."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return Q.stopword_hit_counts(L.tag_corpus(unigram_lines, bigram_lines), stopwords)


def odd_decade_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Decade labels not made from a four-digit year, with the data they carry."""
    return Q.odd_decade_labels(_kept(spark, corpus_dir))


def stopword_mass_by_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, the unigram mass kept and removed by stop words."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return Q.stopword_mass_by_decade(L.tag_corpus(unigram_lines, bigram_lines), stopwords)


# Analyses ------------------------------------------------------------------

def top_unigrams_per_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each decade's 100 most frequent kept words."""
    return A.top_unigrams_per_decade(C.count_unigrams(_kept(spark, corpus_dir)))


def top_partners_of_word(spark: SparkSession, corpus_dir: str, word: str | None = None) -> DataFrame:
    """Per decade, the 100 strongest right-hand partners of a word.

    Without a word, the left word with the most bigram occurrences is used.
    """
    tables = _tables(spark, corpus_dir)
    if word is None:
        word = A.most_frequent_left_word(tables.bigrams)
    return A.top_partners_of_word(tables, word if word is not None else "")


def pair_score_trend(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every reported pair followed through all decades where it occurs."""
    tables = _tables(spark, corpus_dir)
    scored = S.score_log_likelihood(plan.pair_statistics(tables))
    top = R.top_k_per_decade(scored, plan.REPORT_SIZE).select("w1", "w2", "decade", "rank")
    # Written, so that the joins with it are planned by its true size.
    out = new_output_dir(spark, "reported-pairs")
    top.write.parquet(out)
    return A.pair_score_trend(tables, spark.read.schema(top.schema).parquet(out))


def new_top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report rows that were not in the previous decade's report."""
    return A.new_top_collocations(top_collocations(spark, corpus_dir))


def dropped_top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report rows whose bigram is not in the next decade's report."""
    return A.dropped_top_collocations(top_collocations(spark, corpus_dir))


def decade_summary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade: corpus size, vocabulary, distinct pairs and scorable pairs."""
    tables = _tables(spark, corpus_dir)
    return A.decade_summary(tables, S.score_log_likelihood(plan.pair_statistics(tables)))


def report_mode_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, how far the literal report agrees with the corrected one."""
    tables = _tables(spark, corpus_dir)
    stats = plan.pair_statistics(tables)
    default = plan.score_and_keep_top100(stats)
    written = plan.score_and_keep_top100(stats, order="text", method="product")
    return A.report_mode_overlap(default, written)


def word_partner_drift(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per word and decade, how alike its right-hand partners are to those of the decade before."""
    return A.word_partner_drift(_pair_stats(spark, corpus_dir))


def word_vectors_by_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """A vector of 50 numbers for each word and decade, learned from its partners, and how far it has moved."""
    return learn_word_vectors(A.partner_weights(_pair_stats(spark, corpus_dir)), new_output_dir(spark, "word-vectors"))


def _yearly_words(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Occurrences of every kept word by year, written once to a fresh shared folder."""
    words = _kept(spark, corpus_dir).where("arity = 1").groupBy(F.col("w1").alias("word"), "year")
    out = new_output_dir(spark, "yearly-counts")
    words.agg(F.sum("occurrences").alias("occurrences")).write.parquet(out)
    return spark.read.schema("word string, year string, occurrences long").parquet(out)


def word_frequency_trend(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each kept word's share of the corpus year by year, plain and smoothed over seven years."""
    return A.word_frequency_trend(_yearly_words(spark, corpus_dir))


def _recent_lines(spark: SparkSession, corpus_dir: str) -> tuple[DataFrame, DataFrame]:
    """The unigram and bigram lines of the folder's second, recent corpus."""
    return tuple(L.read_line_table(spark, table_path(corpus_dir, f"recent_{name}")) for name in L.LINE_TABLES.values())


def corpus_keywords_by_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, the 100 words whose frequency differs most between the main and the recent corpus."""
    stop = P.StopList(spark.read.parquet(table_path(corpus_dir, STOPWORDS_TABLE)))
    recent = plan.corpus_kept_ngrams(*_recent_lines(spark, corpus_dir), stop)
    main = plan.corpus_kept_ngrams(*L.read_corpus_lines(spark, corpus_dir), stop)
    words = A.compare_word_counts(C.count_unigrams(main), C.count_unigrams(recent))
    out = new_output_dir(spark, "compared-words")
    words.write.parquet(out)
    return A.corpus_keywords(spark.read.schema(words.schema).parquet(out))


def rank_within_decade_at_scale(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The recent corpus's scored pairs numbered from the strongest; one decade holds over a third of them."""
    stopwords = spark.read.parquet(table_path(corpus_dir, STOPWORDS_TABLE))
    kept = plan.corpus_kept_ngrams(*_recent_lines(spark, corpus_dir), stopwords)
    tables = C.materialized_count_tables(kept, new_output_dir(spark, "counts"))
    return R.rank_within_decade(S.score_log_likelihood(plan.pair_statistics(tables)), "strongest")


def top_collocations_in_sliding_decades(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 100 strongest collocations of every ten-year span."""
    return sliding.top_collocations_in_sliding_decades(_kept(spark, corpus_dir), new_output_dir(spark, "sliding-report"))


def word_bursts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The periods in which a kept word was used far more than usual."""
    return find_bursts(_yearly_words(spark, corpus_dir))


def merge_spelling_variants(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every kept word with the form that its spellings and misreadings are counted under."""
    words = _kept(spark, corpus_dir).where("arity = 1").groupBy(F.col("w1").alias("word")).agg(F.sum("occurrences").alias("occurrences"))
    return merge_variants(words, new_output_dir(spark, "spellings"))


def next_word_model_across_corpora(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, how well a next-word model of the main corpus predicts the recent one."""
    pairs, tested = (L.tag_corpus(*lines) for lines in (L.read_corpus_lines(spark, corpus_dir), _recent_lines(spark, corpus_dir)))
    out = new_output_dir(spark, "next-word")
    for name, table in (("pairs", next_word.pair_counts(pairs)), ("tested", next_word.pair_counts(tested))):
        table.write.parquet(f"{out}/{name}")
    next_word.train_next_word(spark.read.parquet(f"{out}/pairs")).write.parquet(f"{out}/model")
    return next_word.perplexity_by_decade(spark.read.parquet(f"{out}/tested"), spark.read.parquet(f"{out}/model"))


# Approximate statistics ----------------------------------------------------

def approx_decade_vocabulary(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, estimated distinct kept words and word pairs."""
    return X.approx_decade_vocabulary(_kept(spark, corpus_dir))


def approx_frequent_bigrams(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, the pairs above a 0.1% share of its bigram mass."""
    return X.approx_frequent_bigrams(_tables(spark, corpus_dir).bigrams)


def approx_score_quantiles(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Per decade, approximate quantiles of the scores."""
    return X.approx_score_quantiles(_scored(spark, corpus_dir))


def approx_top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The report, with pairs left out as soon as a bound on their score shows that they cannot be in it."""
    return pruned_top_collocations(_tables(spark, corpus_dir), new_output_dir(spark, "pruned-report"))


# Stage tables and written outputs --------------------------------------------

def _counts_stage(spark: SparkSession, corpus_dir: str) -> str:
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    out = new_output_dir(spark, "counts")
    kept = plan.corpus_kept_ngrams(unigram_lines, bigram_lines, stopwords)
    ST.write_count_tables(C.count_ngrams_by_decade(kept), out)
    return out


def count_ngrams_by_decade(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The counting job: writes the three count tables and returns them as one."""
    tables = ST.read_count_tables(spark, _counts_stage(spark, corpus_dir))
    null = F.lit(None).cast("string")
    return (
        tables.unigrams.select(F.lit("unigram").alias("kind"), F.col("word").alias("w1"), null.alias("w2"),
                               "decade", "occurrences")
        .unionByName(tables.bigrams.select(F.lit("bigram").alias("kind"), "w1", "w2", "decade",
                                           F.col("c12").alias("occurrences")))
        .unionByName(tables.totals.select(F.lit("decade").alias("kind"), null.alias("w1"), null.alias("w2"),
                                          "decade", F.col("n").alias("occurrences")))
    )


def _pairs_left_stage(spark: SparkSession, counts_path: str) -> str:
    tables = ST.read_count_tables(spark, counts_path)
    out = new_output_dir(spark, "pairs_left")
    stage.write_stage_table(J.attach_left_counts(tables.bigrams, tables.unigrams), out)
    return out


def _pair_stats_stage(spark: SparkSession, corpus_dir: str) -> str:
    counts_path = _counts_stage(spark, corpus_dir)
    pairs_left = stage.read_stage_table(spark, _pairs_left_stage(spark, counts_path), "pairs_left")
    tables = ST.read_count_tables(spark, counts_path)
    out = new_output_dir(spark, "pair_stats")
    stats = J.attach_right_counts_and_totals(pairs_left, tables.unigrams, tables.totals,
                                             ST.totals_row_count(tables))
    stage.write_stage_table(stats, out)
    return out


def attach_left_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Reads the written count tables, joins c1 and writes the pairs as text."""
    pairs_left = _pairs_left_stage(spark, _counts_stage(spark, corpus_dir))
    return stage.read_stage_table(spark, pairs_left, "pairs_left")


def attach_right_counts_and_totals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Reads pairs with left counts, joins c2 and n and writes pair statistics as text."""
    return stage.read_stage_table(spark, _pair_stats_stage(spark, corpus_dir), "pair_stats")


def attach_decade_totals(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The standalone total join, written as text."""
    return ST.write_decade_total_join(spark, _counts_stage(spark, corpus_dir), new_output_dir(spark, "totals_join"))


def write_stage_table(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Writes pair statistics as TAB-separated text; returns the written lines."""
    return stage.read_text_lines(spark, _pair_stats_stage(spark, corpus_dir))


def score_and_keep_top100(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ranking job over written pair statistics; writes and returns the report."""
    stats = stage.read_stage_table(spark, _pair_stats_stage(spark, corpus_dir), "pair_stats")
    out = new_output_dir(spark, "report")
    stage.write_report(plan.score_and_keep_top100(stats), out)
    return ST.read_report(spark, out)


def write_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Writes the report as text; returns each written line with its decade and rank."""
    out = new_output_dir(spark, "report")
    stage.write_report(_report(spark, corpus_dir), out)
    return stage.report_lines(ST.read_report(spark, out))


def run_all_stages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The full chained run: every stage table, then the report."""
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, corpus_dir)
    return ST.run_stages(spark, unigram_lines, bigram_lines, stopwords, new_output_dir(spark, "stages"))


def convert_ngram_records(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Converts both raw record stores to one columnar table of lines."""
    unigram_lines, bigram_lines = L.read_corpus_lines(spark, corpus_dir)
    return L.convert_ngram_records(unigram_lines, bigram_lines, new_output_dir(spark, "lines"))
