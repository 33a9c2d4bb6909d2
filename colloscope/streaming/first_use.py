"""Alerts for new words, and for words attested earlier than was known, as n-gram records arrive.

A word's earliest attested year can only fall, and the earliest of two years is the same however
often and in whatever order they are seen.  So nothing is kept for each record: every micro-batch
writes the words whose earliest year it lowers, with the day of arrival, and what is known is the
union of these tables.  A batch that runs again after a stop replaces its own table, compares with
the batches before it only, and so raises the same alerts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colloscope.operators.parsing import StopList, as_stop_list, kept_ngrams
from colloscope.sources.lines import BIGRAM_CORPUS, UNIGRAM_CORPUS
from colloscope.streaming.counts import (
    BASES,
    CHECKPOINT,
    DELTAS,
    batch_number,
    line_stream,
    live_tables,
    new_attempt,
)

FIRST_USE_SCHEMA = "word string, arrived_on date, first_year string"


def attested_years(lines: DataFrame, stopwords: DataFrame | StopList) -> DataFrame:
    """The earliest year of every word by the UTC day its records arrived: word, arrived_on, first_year.

    A kept unigram or bigram with occurrences attests its words in a year of four digits.  Records
    without a time of arrival give a row without a day.
    """
    kept = kept_ngrams(lines, stopwords, keep=["ingested_at"]).where((F.col("occurrences") > 0) & F.col("year").rlike(r"\A[0-9]{4}\z"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int"))
    words = kept.select(F.explode(F.array_compact(F.array("w1", "w2"))).alias("word"), day.alias("arrived_on"), "year")
    return words.groupBy("word", "arrived_on").agg(F.min("year").alias("first_year"))


def earlier_uses(uses: DataFrame) -> DataFrame:
    """The rows of `uses` that lower a word's earliest year, with the year known before (previous_first_year).

    Rows without a day come before all others.
    """
    daily = uses.groupBy("word", "arrived_on").agg(F.min("first_year").alias("first_year"))
    before = Window.partitionBy("word").orderBy(F.asc_nulls_first("arrived_on")).rowsBetween(Window.unboundedPreceding, -1)
    known = daily.withColumn("previous_first_year", F.min("first_year").over(before))
    return known.where("previous_first_year is null or first_year < previous_first_year")


def _known_uses(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame:
    # A base holds its batches' earliest years, which a batch that runs again may meet once more without harm.
    paths = [p for p in live_tables(spark, root) if before_batch is None or "/batch=" not in p or batch_number(p) < before_batch]
    return spark.read.schema(FIRST_USE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], FIRST_USE_SCHEMA)


def first_use_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts so far: word, arrived_on, first_year, previous_first_year (null for a new word).

    One row for each word and day of arrival that lowered the word's earliest year.  If records of an
    earlier day arrive after those of a later one, the alerts are those of the days in their order.
    """
    return earlier_uses(_known_uses(spark, root)).where("arrived_on is not null")


class _FirstUseWriter:
    """foreachBatch handler: write the words whose earliest year a micro-batch lowers."""

    def __init__(self, root: str, stop: StopList, max_live_deltas: int):
        self.root, self.stop, self.max_live_deltas = root, stop, max_live_deltas

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = _known_uses(spark, self.root, batch_id).withColumn("is_new", F.lit(False))
        seen = attested_years(batch, self.stop).withColumn("is_new", F.lit(True))
        # A row is news unless a known one of the same day or an earlier one has a year as early.
        upto = Window.partitionBy("word").orderBy(F.asc_nulls_first("arrived_on")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        earliest_known = F.min(F.when(~F.col("is_new"), F.col("first_year"))).over(upto)
        news = known.unionByName(seen).withColumn("known", earliest_known).where("is_new and (known is null or first_year < known)")
        news.select("word", "arrived_on", "first_year").write.parquet(new_attempt(f"{self.root}/{DELTAS}", batch_id))
        if len(live_tables(spark, self.root)) > self.max_live_deltas:
            base = f"{self.root}/{BASES}/base-upto-{batch_id:09d}-{uuid.uuid4().hex[:8]}"
            earlier_uses(_known_uses(spark, self.root)).drop("previous_first_year").write.parquet(base)


def start_first_use_stream(spark: SparkSession, unigram_source: str, bigram_source: str, stopwords: DataFrame | StopList,
                           root: str, *, available_now: bool = True, processing_time: str = "1 minute",
                           max_files_per_trigger: int | None = None, max_live_deltas: int = 64) -> StreamingQuery:
    """Start to watch both line streams for first uses; returns the running query.

    With available_now the query processes what has arrived and stops; otherwise it runs at every
    processing_time.  Restarting with the same root resumes from the saved progress.  Once more
    than max_live_deltas batches have piled up, one folds them into a single table.
    """
    lines = [line_stream(spark, source, corpus, max_files_per_trigger, keep=("ingested_at",))
             for source, corpus in ((unigram_source, UNIGRAM_CORPUS), (bigram_source, BIGRAM_CORPUS))]
    writer = (lines[0].unionByName(lines[1]).writeStream
              .foreachBatch(_FirstUseWriter(root, as_stop_list(stopwords), max_live_deltas))
              .option("checkpointLocation", f"{root}/{CHECKPOINT}"))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
