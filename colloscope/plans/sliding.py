"""The collocation report of every ten-year span, whatever year it ends with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.operators.counts import CountTables, count_decade_totals
from colloscope.plans.collocations import REPORT_SIZE, top_collocations_from_counts
from colloscope.session import write_in_folders

# Yearly counts that one task spreads over their spans, about.
YEARLY_ROWS = 250_000


def in_sliding_spans(yearly: DataFrame, span: int = 10) -> DataFrame:
    """Each yearly count once for every span that holds its year, with the span's last year as `decade`.

    Takes arity, w1, w2, year (four digits) and occurrences.  Spans end with the years that occur.
    """
    # Four digits allow 10,000 years at most, so this table is always small.
    ends = yearly.select(F.col("year").alias("decade")).distinct().withColumn("end", F.col("decade").cast("int"))
    year = F.col("year").cast("int")
    spread = yearly.select("arity", "w1", "w2", "occurrences", F.explode(F.sequence(year, year + (span - 1))).alias("end"))
    return spread.join(F.broadcast(ends), "end").drop("end")


def top_collocations_in_sliding_decades(kept: DataFrame, work_dir: str, k: int = REPORT_SIZE) -> DataFrame:
    """For each year of the kept n-grams, the k strongest collocations of the ten years that end with it.

    Only years of four digits take part.  Counts are first summed by year and written to a new
    folder in `work_dir`, so that the copies for the spans are made of sums, not of lines.
    Columns: last_year, bigram, log_lambda, rank.
    """
    path = f"{work_dir.rstrip('/')}/yearly"
    yearly = (kept.where(F.col("year").rlike(r"\A[0-9]{4}\z")).groupBy("arity", "w1", "w2", "year")
              .agg(F.sum("occurrences").alias("occurrences")))
    yearly.write.parquet(path)
    spark = kept.sparkSession
    stored = spark.read.schema(yearly.schema).parquet(path)
    # All years of an n-gram lie in one of many small tasks, which sums its spans without another shuffle.
    tasks = max(spark.sparkContext.defaultParallelism, stored.count() // YEARLY_ROWS)
    spans = (in_sliding_spans(stored.repartition(tasks, "arity", "w1", "w2")).groupBy("arity", "w1", "w2", "decade")
             .agg(F.sum("occurrences").alias("occurrences")))
    counts = f"{work_dir.rstrip('/')}/counts"
    write_in_folders(spans, counts, "arity", 2)
    summed = spark.read.schema(spans.schema).parquet(counts)
    unigrams = summed.where("arity = 1").select(F.col("w1").alias("word"), "decade", "occurrences")
    bigrams = summed.where("arity = 2").select("w1", "w2", "decade", F.col("occurrences").alias("c12"))
    # Years of four digits allow 10,000 totals at most.
    tables = CountTables(unigrams, bigrams, count_decade_totals(unigrams), totals_rows=10_000)
    return top_collocations_from_counts(tables, k).withColumnRenamed("decade", "last_year")
