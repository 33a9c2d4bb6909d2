"""The collocation report: from raw yearly lines to each decade's top pairs.

One lazy plan: tokenise, drop stop words, total by decade, attach c1, c2 and
n, score, keep the k strongest pairs per decade.  Catalyst fuses the narrow
steps into whole-stage code; the plan shuffles once for the counts, once
per word join, and once on decade for only k rows per decade and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.operators.counts import CountTables, count_tables, materialized_count_tables
from colloscope.operators.joins import attach_left_counts, attach_right_counts_and_totals
from colloscope.operators.parsing import StopList, as_stop_list, kept_ngrams
from colloscope.operators.quality import classify_lines, clean_kept_ngrams
from colloscope.operators.ranking import rank_within_decade, report_rows
from colloscope.operators.scoring import score_log_likelihood
from colloscope.session import new_output_dir
from colloscope.sources.lines import tag_corpus

REPORT_SIZE = 100


def corpus_kept_ngrams(unigram_lines: DataFrame, bigram_lines: DataFrame, stopwords: DataFrame | StopList,
                       dedupe: bool = False) -> DataFrame:
    """Kept n-grams of both line tables (arity, w1, w2, year, decade, occurrences)."""
    lines = tag_corpus(unigram_lines, bigram_lines)
    return kept_ngrams(lines, stopwords, keep=[], dedupe=dedupe)


def kept_count_tables(kept: DataFrame, work_dir: str | None = None, materialize: bool = True) -> CountTables:
    """The count tables of kept n-grams.

    By default the counts are computed once and written to work_dir, or to
    a fresh folder under the session's shared root (see
    materialized_count_tables); with materialize=False they stay one lazy
    plan, which Spark evaluates once per consumer.
    """
    if not materialize:
        return count_tables(kept)
    root = work_dir if work_dir is not None else new_output_dir(kept.sparkSession, "collocations")
    return materialized_count_tables(kept, f"{root.rstrip('/')}/counts")


def corpus_count_tables(unigram_lines: DataFrame, bigram_lines: DataFrame, stopwords: DataFrame | StopList,
                        dedupe: bool = False, work_dir: str | None = None, materialize: bool = True) -> CountTables:
    """The count tables of both line tables (see kept_count_tables)."""
    kept = corpus_kept_ngrams(unigram_lines, bigram_lines, stopwords, dedupe)
    return kept_count_tables(kept, work_dir, materialize)


def pair_statistics(tables: CountTables, totals_rows: int | None = None) -> DataFrame:
    """(w1, w2, decade, c12, c1, c2, n) for every decade bigram count."""
    pairs_left = attach_left_counts(tables.bigrams, tables.unigrams)
    rows = totals_rows if totals_rows is not None else tables.totals_rows
    return attach_right_counts_and_totals(pairs_left, tables.unigrams, tables.totals, rows)


def score_and_keep_top100(pair_stats: DataFrame, k: int = REPORT_SIZE, order: str = "strongest",
                          method: str = "log", digits: int | None = 6) -> DataFrame:
    """Score pair statistics and keep each decade's first k: decade, bigram, log_lambda, rank."""
    scored = score_log_likelihood(pair_stats, method, digits)
    return report_rows(rank_within_decade(scored, order, k))


def top_collocations_from_counts(tables: CountTables, k: int = REPORT_SIZE, order: str = "strongest",
                                 method: str = "log", totals_rows: int | None = None) -> DataFrame:
    return score_and_keep_top100(pair_statistics(tables, totals_rows), k, order, method)


def top_collocations_from_ngrams(kept: DataFrame, k: int = REPORT_SIZE, order: str = "strongest",
                                 method: str = "log", work_dir: str | None = None,
                                 materialize: bool = True) -> DataFrame:
    """The report from already typed, stop-word-free n-grams with a decade column."""
    return top_collocations_from_counts(kept_count_tables(kept, work_dir, materialize), k, order, method)


def top_collocations(unigram_lines: DataFrame, bigram_lines: DataFrame, stopwords: DataFrame | StopList,
                     k: int = REPORT_SIZE, order: str = "strongest", method: str = "log",
                     dedupe: bool = False, work_dir: str | None = None, materialize: bool = True) -> DataFrame:
    """Each decade's k strongest collocations by log-likelihood ratio.

    order: 'strongest' (default), 'largest' or 'text'; method: 'log'
    (default, stable) or 'product'; dedupe counts records delivered twice
    once; the counts are written once to work_dir (a shared folder, by
    default a fresh one under the checkpoint folder) unless materialize is
    False.  Columns: decade, bigram, log_lambda, rank.
    """
    tables = corpus_count_tables(unigram_lines, bigram_lines, stopwords, dedupe, work_dir, materialize)
    return top_collocations_from_counts(tables, k, order, method)


def quarantine_and_count(lines: DataFrame, stopwords: DataFrame | StopList, out: str) -> tuple[DataFrame, CountTables]:
    """Set malformed lines aside and count the rest; returns the lines set aside and the counts.

    Input: corpus, line_id, value.  Lines are tokenised and classified once and written to
    out/lines, malformed ones in a folder of their own; the counts of the others come from
    there and go to out/counts.  Counting never fails on a quarantined line.
    """
    root = out.rstrip("/")
    set_aside = F.col("reason").isNotNull()
    classified = (classify_lines(lines, as_stop_list(stopwords)).where(set_aside | ~F.col("is_stop"))
                  .withColumn("value", F.when(set_aside, F.col("value"))).withColumn("set_aside", set_aside))
    classified.write.mode("errorifexists").partitionBy("set_aside").parquet(f"{root}/lines")
    written = lines.sparkSession.read.schema(classified.schema).parquet(f"{root}/lines")
    quarantined = written.where("set_aside").select("corpus", "line_id", "value", "reason")
    return quarantined, materialized_count_tables(clean_kept_ngrams(written.where("not set_aside")), f"{root}/counts")
