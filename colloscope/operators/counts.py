"""Decade count tables: unigram counts, bigram counts and corpus totals.

All three come from one scan and one shuffle.  Sums run partial then final,
so a hot word is pre-aggregated on every map task before it is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.session import write_in_folders

# Given when counts are read back, as a corpus without kept n-grams leaves no files.
COUNT_SCHEMA = "w1 string, w2 string, decade string, occurrences long, kind string"


@dataclass
class CountTables:
    """The three decade count tables of one corpus.

    totals_rows is the measured row count of totals when known; it bounds
    the broadcast of the totals in the pair join.
    """

    unigrams: DataFrame  # word, decade, occurrences
    bigrams: DataFrame  # w1, w2, decade, c12
    totals: DataFrame  # decade, n
    totals_rows: int | None = None


def count_ngrams_by_decade(kept: DataFrame, with_lines: bool = False) -> DataFrame:
    """All counts as one table (kind, w1, w2, decade, occurrences).

    kind is 'unigram' (w2 NULL), 'bigram' or 'decade' (w1 and w2 NULL, the
    sum of the decade's kept unigram occurrences).  Bigrams add nothing to
    a decade row.  One aggregation over grouping sets computes the n-gram
    sums and the decade subtotals together: one scan, one shuffle, and the
    subtotals collapse to one row per decade in every map task's partial sum.
    with_lines adds `lines`, the number of n-grams behind each sum.
    """
    sums = kept.groupingSets(
        [["arity", "w1", "w2", "decade"], ["arity", "decade"]], "arity", "w1", "w2", "decade"
    ).agg(F.sum("occurrences").alias("occurrences"), F.count(F.lit(1)).alias("lines"), F.grouping("w1").alias("subtotal"))
    subtotal = F.col("subtotal") == 1
    unigram = F.col("arity") == 1
    kind = F.when(subtotal, F.lit("decade")).when(unigram, F.lit("unigram")).otherwise(F.lit("bigram"))
    # The subtotal of bigrams per decade is not a count table; it is dropped.
    columns = ["w1", "w2", "decade", "occurrences"] + (["lines"] if with_lines else [])
    return sums.where(~subtotal | unigram).select(kind.alias("kind"), *columns)


def split_count_table(counts: DataFrame) -> CountTables:
    """The three tables of a combined count table."""
    kind = F.col("kind")
    return CountTables(
        unigrams=counts.where(kind == "unigram").select(F.col("w1").alias("word"), "decade", "occurrences"),
        bigrams=counts.where(kind == "bigram").select("w1", "w2", "decade", F.col("occurrences").alias("c12")),
        totals=counts.where(kind == "decade").select("decade", F.col("occurrences").alias("n")),
    )


def count_tables(kept: DataFrame) -> CountTables:
    """The three count tables as lazy plans over one aggregation."""
    return split_count_table(count_ngrams_by_decade(kept))


def count_unigrams(kept: DataFrame) -> DataFrame:
    """(word, decade, occurrences) summed over kept unigrams."""
    return (
        kept.where(F.col("arity") == 1)
        .groupBy(F.col("w1").alias("word"), "decade")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def count_bigrams(kept: DataFrame) -> DataFrame:
    """(w1, w2, decade, c12) summed over kept bigrams; pairs are ordered."""
    return (
        kept.where(F.col("arity") == 2)
        .groupBy("w1", "w2", "decade")
        .agg(F.sum("occurrences").alias("c12"))
    )


def count_decade_totals(unigram_counts: DataFrame) -> DataFrame:
    """(decade, n): the sum of a decade's kept unigram occurrences."""
    return unigram_counts.groupBy("decade").agg(F.sum("occurrences").alias("n"))


def write_count_table(counts: DataFrame, path: str) -> None:
    """Write a combined count table as Parquet, one folder per kind."""
    write_in_folders(counts, path, "kind", 3)


def read_count_table(spark, path: str) -> CountTables:
    """The three tables of a written count table; each read prunes to its kind.

    The decade totals are measured here (a metadata count of one small
    folder), so the pair join can broadcast them only when they are small.
    """
    tables = split_count_table(spark.read.schema(COUNT_SCHEMA).parquet(path))
    tables.totals_rows = tables.totals.count()
    return tables


def materialized_count_tables(kept: DataFrame, path: str) -> CountTables:
    """Count once, write the counts, and read the three tables back.

    The unigram counts feed the left-word join, the right-word join and the
    totals.  Writing them once means one scan and one shuffle of the input
    however many consumers read them, and a lost executor later never
    re-runs the counting.
    """
    write_count_table(count_ngrams_by_decade(kept), path)
    return read_count_table(kept.sparkSession, path)
