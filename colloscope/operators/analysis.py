"""Analyses built on the count tables and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloscope.functions.decades import is_regular_decade, next_decade, previous_decade
from colloscope.operators.counts import CountTables
from colloscope.operators.joins import (
    PAIR_STATS_COLUMNS,
    attach_decade_totals,
    attach_left_counts,
    attach_right_counts_and_totals,
    broadcast_if_small,
    join_right_count,
)
from colloscope.operators.ranking import rank_within_decade
from colloscope.operators.scoring import score_log_likelihood

def top_unigrams_per_decade(unigrams: DataFrame, k: int = 100) -> DataFrame:
    """Each decade's k most frequent kept words, ties by word."""
    window = Window.partitionBy("decade").orderBy(F.col("occurrences").desc(), "word")
    ranked = unigrams.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= k)
    return ranked.select("decade", "word", "occurrences", F.col("rank").cast("long").alias("rank"))


def top_partners_of_word(tables: CountTables, word: str, k: int = 100) -> DataFrame:
    """Per decade, the k strongest right-hand partners of one word, ties by w2.

    Only the word's own bigram counts and the unigram counts of the word
    and its partners are joined and scored, not every pair of the corpus;
    the partner set is joined as adaptive execution sizes it.
    """
    own = tables.bigrams.where(F.col("w1") == F.lit(word))
    words = own.select(F.col("w2").alias("word")).union(own.select(F.col("w1").alias("word"))).distinct()
    unigrams = tables.unigrams.join(words, "word", "left_semi")
    # The word's own counts, one row per decade, go to every task: joined by key, a
    # frequent word's pairs would meet in one task per decade.
    counts = broadcast_if_small(unigrams.where(F.col("word") == F.lit(word)).select("decade", F.col("occurrences").alias("c1")))
    left = own.join(counts, "decade", "left").withColumn("c1", F.coalesce("c1", F.lit(0).cast("long")))
    stats = attach_decade_totals(join_right_count(left, unigrams), tables.totals, tables.totals_rows).select(*PAIR_STATS_COLUMNS)
    ranked = rank_within_decade(score_log_likelihood(stats), "strongest", k, ties=("w2",))
    return ranked.select("decade", "w2", "c12", "log_lambda", "rank")


def most_frequent_left_word(bigrams: DataFrame) -> str | None:
    """The left word with the most bigram occurrences over all decades, ties by word."""
    row = (bigrams.groupBy("w1").agg(F.sum("c12").alias("total"))
           .orderBy(F.col("total").desc(), "w1").select("w1").first())
    return None if row is None else row.w1


def pair_score_trend(tables: CountTables, ranked_top: DataFrame) -> DataFrame:
    """Every reported pair followed over all decades where it has a bigram count.

    ranked_top holds each decade's top rows with w1, w2, decade and rank.
    The reported pairs (at most k per decade) and their words are a small,
    measured set: the count tables are cut down to them before the joins,
    so following the pairs costs joins over those rows only, not over
    every pair of the corpus.
    """
    pairs = ranked_top.select("w1", "w2").distinct()
    words = pairs.select(F.col("w1").alias("word")).union(pairs.select(F.col("w2").alias("word"))).distinct()
    pairs, words = broadcast_if_small(pairs), broadcast_if_small(words)
    followed = CountTables(
        unigrams=tables.unigrams.join(words, "word", "left_semi"),
        bigrams=tables.bigrams.join(pairs, ["w1", "w2"], "left_semi"),
        totals=tables.totals,
        totals_rows=tables.totals_rows,
    )
    left = attach_left_counts(followed.bigrams, followed.unigrams)
    stats = attach_right_counts_and_totals(left, followed.unigrams, followed.totals, followed.totals_rows)
    scored = score_log_likelihood(stats)
    ranks = ranked_top.select("w1", "w2", "decade", "rank")
    return scored.join(ranks, ["w1", "w2", "decade"], "left").select(
        "w1", "w2", "decade", "c12", "log_lambda", "rank")


def new_top_collocations(report: DataFrame) -> DataFrame:
    """Report rows of regular decades whose bigram was not in the previous decade's report."""
    current = report.where(is_regular_decade(F.col("decade")))
    previous = report.select(F.col("decade").alias("prev_decade"), F.col("bigram").alias("prev_bigram"))
    joined = current.join(
        previous,
        (previous_decade(F.col("decade")) == F.col("prev_decade")) & (F.col("bigram") == F.col("prev_bigram")),
        "left_anti",
    )
    return joined.select("decade", "bigram", "log_lambda", "rank")


def dropped_top_collocations(report: DataFrame) -> DataFrame:
    """Report rows of regular decades whose bigram leaves the report in the next decade.

    Only decades whose next decade has a report take part, so the last
    decade of a corpus does not report every row as dropped.
    """
    current = report.where(is_regular_decade(F.col("decade")))
    following = report.select(F.col("decade").alias("next_decade"), F.col("bigram").alias("next_bigram"))
    reported = following.select("next_decade").distinct()
    with_next = current.join(reported, next_decade(F.col("decade")) == F.col("next_decade"), "left_semi")
    dropped = with_next.join(
        following,
        (next_decade(F.col("decade")) == F.col("next_decade")) & (F.col("bigram") == F.col("next_bigram")),
        "left_anti",
    )
    return dropped.select("decade", "bigram", "log_lambda", "rank")


def decade_summary(tables: CountTables, scored: DataFrame) -> DataFrame:
    """Per decade: n, distinct words, distinct pairs, bigram mass and scorable pairs."""
    words = tables.unigrams.groupBy("decade").agg(
        F.count(F.lit(1)).cast("long").alias("words"), F.sum("occurrences").alias("n"))
    pairs = scored.groupBy("decade").agg(
        F.count(F.lit(1)).cast("long").alias("pairs"),
        F.sum("c12").alias("bigram_occurrences"),
        F.count("log_lambda").cast("long").alias("scored_pairs"),
    )
    joined = words.join(pairs, "decade", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "decade", F.col("n").cast("long").alias("n"),
        F.coalesce("words", zero).alias("words"),
        F.coalesce("pairs", zero).alias("pairs"),
        F.coalesce("bigram_occurrences", zero).cast("long").alias("bigram_occurrences"),
        F.coalesce("scored_pairs", zero).alias("scored_pairs"),
        (F.coalesce("pairs", zero) - F.coalesce("scored_pairs", zero)).alias("null_pairs"),
    )


def report_mode_overlap(default_report: DataFrame, written_report: DataFrame) -> DataFrame:
    """Per decade: rows in each report and bigrams present in both."""
    a = default_report.select("decade", "bigram", F.lit(1).alias("in_default"))
    b = written_report.select("decade", "bigram", F.lit(1).alias("in_written"))
    both = a.join(b, ["decade", "bigram"], "full")
    return both.groupBy("decade").agg(
        F.count("in_default").cast("long").alias("default_rows"),
        F.count("in_written").cast("long").alias("written_rows"),
        F.count_if(F.col("in_default").isNotNull() & F.col("in_written").isNotNull()).cast("long").alias("shared_rows"),
    )


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Bigrams that stand in only one of two reports: 'entered' the later one or 'left' the earlier.

    Score and rank come from the report that has the bigram.
    """
    key = ["decade", "bigram"]
    columns = [*key, "change", "log_lambda", "rank"]
    entered = after.join(before, key, "left_anti").withColumn("change", F.lit("entered"))
    left = before.join(after, key, "left_anti").withColumn("change", F.lit("left"))
    return entered.select(*columns).unionByName(left.select(*columns))


def compare_word_counts(main: DataFrame, recent: DataFrame) -> DataFrame:
    """Both corpora's unigram counts side by side: word, decade, main_occurrences, recent_occurrences."""
    zero = F.lit(0).cast("long")
    sides = (main.select("word", "decade", F.col("occurrences").alias("main_occurrences"), zero.alias("recent_occurrences"))
             .unionByName(recent.select("word", "decade", zero.alias("main_occurrences"),
                                        F.col("occurrences").alias("recent_occurrences"))))
    return sides.groupBy("word", "decade").agg(
        F.sum("main_occurrences").alias("main_occurrences"), F.sum("recent_occurrences").alias("recent_occurrences"))


def corpus_keywords(words: DataFrame, k: int = 100) -> DataFrame:
    """Per decade, the k words whose frequency differs most between two corpora.

    Takes the rows of compare_word_counts.  The score is the log-likelihood ratio of a word
    against the corpus it stands in; 0 means equally frequent.  Only decades in which both
    corpora have words take part.  more_in names the corpus where the word is more frequent.
    """
    a, b, n1, n2 = (F.col(c) for c in ("main_occurrences", "recent_occurrences", "n1", "n2"))
    totals = words.groupBy("decade").agg(F.sum(a).alias("n1"), F.sum(b).alias("n2")).where((n1 > 0) & (n2 > 0))
    counted = words.join(broadcast_if_small(totals), "decade").select(
        "*", a.alias("c12"), n1.alias("c1"), (a + b).alias("c2"), (n1 + n2).alias("n"))
    ranked = rank_within_decade(score_log_likelihood(counted), "strongest", k, ties=("word",))
    # Products of two counts can exceed 64 bits.
    main_share, recent_share = (x.cast("decimal(19,0)") * y.cast("decimal(19,0)") for x, y in ((a, n2), (b, n1)))
    more_in = F.when(main_share > recent_share, F.lit("main")).when(main_share < recent_share, F.lit("recent"))
    return ranked.select("decade", "word", a, b, more_in.alias("more_in"), "log_lambda", "rank")


def partner_weights(pair_stats: DataFrame) -> DataFrame:
    """The right-hand partners of each word in regular decades: w1, w2, decade, weight.

    Partners are the words seen after it more often than chance, weighted by the logarithm
    of how much more often.
    """
    c12, c1, c2, n = (F.col(c) for c in ("c12", "c1", "c2", "n"))
    exact = lambda x, y: x.cast("decimal(19,0)") * y.cast("decimal(19,0)")
    partners = pair_stats.where(is_regular_decade(F.col("decade")) & (c1 > 0) & (c2 > 0) & (n > 0)
                                & (exact(c12, n) > exact(c1, c2)))
    return partners.select("w1", "w2", "decade", F.log(c12.cast("double") * n / (c1.cast("double") * c2)).alias("weight"))


def word_partner_drift(pair_stats: DataFrame) -> DataFrame:
    """How alike each word's right-hand partners are in a decade and in the one before.

    Similarity is the cosine of the two decades' partner weights.  Words with partners in both
    decades get a row.
    """
    # Each partner counts in its own decade and as a previous one in the next.
    none = F.lit(None).cast("double")
    placed = partner_weights(pair_stats).select(
        F.col("w1").alias("word"), "w2", F.inline(F.array(
            F.struct("decade", F.col("weight").alias("now"), none.alias("before")),
            F.struct(next_decade(F.col("decade")).alias("decade"), none.alias("now"), F.col("weight").alias("before")))))
    merged = placed.groupBy("word", "decade", "w2").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    now, before = F.col("now"), F.col("before")
    sums = merged.groupBy("word", "decade").agg(
        F.count(now).alias("partners"), F.count(before).alias("previous_partners"), F.count(now * before).alias("shared_partners"),
        F.coalesce(F.sum(now * before), F.lit(0.0)).alias("dot"), F.sqrt(F.sum(now * now) * F.sum(before * before)).alias("norms"))
    return sums.where("partners > 0 and previous_partners > 0").select(
        "word", "decade", "partners", "previous_partners", "shared_partners",
        F.least(F.lit(1.0), F.col("dot") / F.col("norms")).alias("similarity"))


def word_frequency_trend(words: DataFrame, around: int = 3) -> DataFrame:
    """Each word's share of a year's text, and its mean over the years up to `around` away.

    Takes occurrences summed by word and year.  Only four-digit years with a positive total
    take part; a year of the corpus without the word counts as 0 in the mean.
    """
    words = words.where(F.col("year").rlike(r"\A[0-9]{4}\z"))
    year = F.col("year").cast("int")
    # Four digits allow 10,000 years at most, so these tables are always small.
    totals = words.groupBy("year").agg(F.sum("occurrences").alias("total")).where("total > 0")
    other = totals.select(year.alias("other"))
    near = totals.select("year", "total", F.explode(F.sequence(year - around, year + around)).alias("other")).join(
        F.broadcast(other), "other").groupBy("year", "total").agg(F.count("*").alias("years"))
    shares = words.join(F.broadcast(near), "year").withColumn("share", F.col("occurrences") / F.col("total"))
    window = Window.partitionBy("word").orderBy(year).rangeBetween(-around, around)
    return shares.select("word", "year", "occurrences", "share",
                         (F.sum("share").over(window) / F.col("years")).alias("smoothed_share"))
