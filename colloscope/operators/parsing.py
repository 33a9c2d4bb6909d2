"""Splitting raw lines into n-grams and removing stop words.

A line's tokens are its maximal runs free of whitespace.  Five tokens make a
unigram (word, year, occurrences, pages, books) and six a bigram (w1, w2,
year, occurrences, pages, books), whichever table delivered the line; any
other line is dropped.  Stop words are removed before a count is parsed, so
a junk count on a dropped line is harmless, while a malformed count on a
kept line fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.functions.decades import decade_of
from colloscope.functions.tokens import parse_count, try_parse_count, with_tokens
from colloscope.sources.stopwords import union_stopwords

UNIGRAM_TOKENS = 5
BIGRAM_TOKENS = 6

# Stop lists up to this many distinct entries are applied as an in-memory
# hash set inside the scan (Spark's InSet); longer lists use anti joins.
MAX_INLINE_STOPWORDS = 10_000


def split_ngrams(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Tokenise lines and keep the 5- and 6-token ones as unparsed n-grams.

    Output: keep columns, arity (1 or 2), w1, w2 (NULL for a unigram), year,
    and occurrences_text, the occurrence token still as text.
    """
    keep = ["line_id"] if keep is None else keep
    t = F.col("t")
    n = F.size(t)
    tokenised = with_tokens(lines, *keep)
    return tokenised.where(n.isin(UNIGRAM_TOKENS, BIGRAM_TOKENS)).select(
        *keep,
        F.when(n == UNIGRAM_TOKENS, F.lit(1)).otherwise(F.lit(2)).alias("arity"),
        F.get(t, 0).alias("w1"),
        F.when(n == BIGRAM_TOKENS, F.get(t, 1)).alias("w2"),
        F.when(n == UNIGRAM_TOKENS, F.get(t, 1)).otherwise(F.get(t, 2)).alias("year"),
        F.when(n == UNIGRAM_TOKENS, F.get(t, 2)).otherwise(F.get(t, 3)).alias("occurrences_text"),
    )


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Lines as (line_id, arity, w1, w2, year, occurrences); no stop words removed.

    Only the occurrence count is parsed; pages and books are not read.  A count
    that is not a 64-bit integer gives NULL, as its line may be a stop word's.
    """
    split = split_ngrams(lines)
    return split.select(
        "line_id", "arity", "w1", "w2", "year",
        try_parse_count(F.col("occurrences_text")).alias("occurrences"),
    )


def read_typed_ngram_records(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The kept columns and each line as a typed record with all three counts.

    gram is the word, or the two words joined by TAB; year is text.  Of
    occurrences, pages and books, one that is not a 64-bit integer is NULL.
    """
    t = F.col("t")
    n = F.size(t)
    is_uni = n == UNIGRAM_TOKENS
    tokenised = with_tokens(lines, *keep).where(n.isin(UNIGRAM_TOKENS, BIGRAM_TOKENS))
    return tokenised.select(
        *keep,
        F.when(is_uni, F.get(t, 0)).otherwise(F.concat_ws("\t", F.get(t, 0), F.get(t, 1))).alias("gram"),
        F.when(is_uni, F.get(t, 1)).otherwise(F.get(t, 2)).alias("year"),
        try_parse_count(F.get(t, n - 3)).alias("occurrences"),
        try_parse_count(F.get(t, n - 2)).alias("pages"),
        try_parse_count(F.get(t, n - 1)).alias("books"),
    )


class StopList:
    """A stop list ready to filter n-grams: exact, case-sensitive, untrimmed.

    The list is measured first.  A list of bounded size is applied as a set
    literal, which Spark evaluates inside the scan with no join; a longer
    one is applied with anti joins, which Spark broadcasts or shuffles by
    its measured size.
    """

    def __init__(self, stopwords: DataFrame, max_inline: int = MAX_INLINE_STOPWORDS):
        self.words_df = union_stopwords(stopwords)
        # At most max_inline + 1 entries ever reach the driver, whatever the list's size.
        head = [r.word for r in self.words_df.limit(max_inline + 1).collect()]
        self.words = head if len(head) <= max_inline else None

    def is_stop(self, word: F.Column) -> F.Column:
        """True when the word equals an entry; needs the inline form."""
        if self.words is None:
            raise ValueError("stop list too long for an inline test")
        return word.isin(self.words)

    def with_stop_flag(self, ngrams: DataFrame, name: str = "is_stop") -> DataFrame:
        """Adds a boolean column: true when w1 or w2 (if any) is on the list."""
        w1, w2 = F.col("w1"), F.col("w2")
        if self.words is not None:
            return ngrams.withColumn(name, w1.isin(self.words) | (w2.isNotNull() & w2.isin(self.words)))
        stop = self.words_df
        flagged = ngrams.join(stop.select(F.col("word").alias("w1"), F.lit(True).alias("_s1")), "w1", "left")
        flagged = flagged.join(stop.select(F.col("word").alias("w2"), F.lit(True).alias("_s2")), "w2", "left")
        return flagged.withColumn(name, F.col("_s1").isNotNull() | F.col("_s2").isNotNull()).select(
            *ngrams.columns, name)

    def drop_ngrams(self, ngrams: DataFrame) -> DataFrame:
        """Drop n-grams with any word on the list; no new pair forms across a gap."""
        if self.words is not None:
            w1, w2 = F.col("w1"), F.col("w2")
            return ngrams.where(~w1.isin(self.words) & (w2.isNull() | ~w2.isin(self.words)))
        stop = self.words_df
        kept = ngrams.join(stop.withColumnRenamed("word", "w1"), "w1", "left_anti")
        return kept.join(stop.withColumnRenamed("word", "w2"), "w2", "left_anti").select(*ngrams.columns)


def as_stop_list(stopwords: DataFrame | StopList) -> StopList:
    return stopwords if isinstance(stopwords, StopList) else StopList(stopwords)


def kept_ngrams(lines: DataFrame, stopwords: DataFrame | StopList, keep: list[str] | None = None,
                dedupe: bool = False) -> DataFrame:
    """Stop-word-free n-grams with parsed occurrences and their decade.

    Output: keep columns, arity, w1, w2, year, decade, occurrences.  With
    dedupe, lines sharing (corpus, line_id) count once; copies are removed
    after the stop filter so the shuffle carries only kept lines.
    """
    keep = ["line_id"] if keep is None else keep
    split_keep = list(dict.fromkeys(keep + (["corpus", "line_id"] if dedupe else [])))
    kept = as_stop_list(stopwords).drop_ngrams(split_ngrams(lines, split_keep))
    if dedupe:
        kept = kept.dropDuplicates(["corpus", "line_id"])
    return kept.select(
        *keep, "arity", "w1", "w2", "year",
        decade_of(F.col("year")).alias("decade"),
        parse_count(F.col("occurrences_text")).alias("occurrences"),
    )


def drop_unigram_stopwords(lines: DataFrame, stopwords: DataFrame | StopList) -> DataFrame:
    """Kept unigram lines as (line_id, word, year, occurrences)."""
    unigrams = split_ngrams(lines).where(F.col("arity") == 1)
    kept = as_stop_list(stopwords).drop_ngrams(unigrams)
    return kept.select(
        "line_id", F.col("w1").alias("word"), "year",
        parse_count(F.col("occurrences_text")).alias("occurrences"),
    )


def drop_bigram_stopwords(lines: DataFrame, stopwords: DataFrame | StopList) -> DataFrame:
    """Kept bigram lines as (line_id, w1, w2, year, occurrences)."""
    bigrams = split_ngrams(lines).where(F.col("arity") == 2)
    kept = as_stop_list(stopwords).drop_ngrams(bigrams)
    return kept.select(
        "line_id", "w1", "w2", "year",
        parse_count(F.col("occurrences_text")).alias("occurrences"),
    )


def with_decade(lines: DataFrame) -> DataFrame:
    """Each distinct year label of the lines with its decade label."""
    years = split_ngrams(lines, keep=[]).select("year").distinct()
    return years.select("year", decade_of(F.col("year")).alias("decade"))


def kept_from_records(ngrams: DataFrame, stopwords: DataFrame | StopList) -> DataFrame:
    """Stop-word-free typed n-grams with their decade.

    Input: arity, w1, w2 (NULL for unigrams), year and occurrences already
    parsed, as produced by another tokeniser; output as kept_ngrams.
    """
    kept = as_stop_list(stopwords).drop_ngrams(ngrams)
    return kept.select("arity", "w1", "w2", "year", decade_of(F.col("year")).alias("decade"),
                       F.col("occurrences").cast("long").alias("occurrences"))
