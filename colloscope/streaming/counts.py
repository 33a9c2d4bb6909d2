"""Counting n-gram records as they arrive, each record exactly once.

Both line tables arrive as streams of Parquet files.  A streaming
de-duplication on (corpus, line_id) keeps the key of every record that is
not a stop word's in Spark's state store, so a record delivered again,
however late, is never counted twice;
nothing is dropped for lateness because decades are not arrival times.
Each micro-batch is counted with the batch operators and its counts are
written as one delta table per batch; the current counts are the sum of
all deltas.

Exactly once: the stream's checkpoint logs each batch's input before it
runs, so a restarted stream replays an unfinished batch with the same
batch id and data.  Every write of a batch goes to a new attempt folder,
complete once Spark commits its _SUCCESS marker; readers take the newest
complete attempt of each batch and ignore partial ones, so a replay
replaces an interrupted batch's output instead of adding to it.

The record keys grow with the corpus, so unless the session names another
state store, they are kept in RocksDB: on local disk, with incremental
checkpoints, rather than in executor memory.  Every part of the keys is
opened and committed in every batch, however little arrives, so there are
about as many parts as tasks that run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from colloscope.operators.counts import count_ngrams_by_decade, split_count_table
from colloscope.operators.parsing import StopList, as_stop_list, kept_ngrams
from colloscope.operators.quality import classify_lines, clean_kept_ngrams
from colloscope.plans.collocations import REPORT_SIZE, top_collocations_from_counts
from colloscope.plans.stages import read_report
from colloscope.session import default_conf, held_conf, list_dirs, path_exists
from colloscope.sources.lines import BIGRAM_CORPUS, UNIGRAM_CORPUS
from colloscope.sources.stage import write_report

LINE_SCHEMA = StructType([
    StructField("line_id", LongType(), True),
    StructField("shard", StringType(), True),
    StructField("value", StringType(), True),
    StructField("ingested_at", TimestampType(), True),
])

# Applied to a stream where the session sets nothing else.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Executors may still be joining when a stream starts, and its number of parts is final.
MIN_STATE_PARTITIONS = 12

COUNT_KEY = ["kind", "w1", "w2", "decade"]
DELTAS, BASES, QUARANTINE, REPORTS, CHECKPOINT = "deltas", "bases", "quarantine", "reports", "checkpoint"


def line_stream(spark: SparkSession, source_dir: str, corpus: str, max_files_per_trigger: int | None = None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """A stream of one line table's Parquet files, oldest first, tagged with its corpus."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir).select(F.lit(corpus).alias("corpus"), "line_id", "value", *keep)


def complete_attempts(spark: SparkSession, folder: str) -> list[str]:
    """Newest complete attempt folder of every batch under folder/batch=N."""
    paths = []
    for batch in list_dirs(spark, folder):
        done = [a for a in list_dirs(spark, batch) if path_exists(spark, f"{a}/_SUCCESS")]
        if done:
            paths.append(done[-1])
    return paths


def new_attempt(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id:09d}/attempt-{uuid.uuid4().hex[:12]}"


def batch_number(path: str) -> int:
    return int(path.rstrip("/").rsplit("batch=", 1)[1].split("/", 1)[0])


def live_tables(spark: SparkSession, root: str) -> list[str]:
    """The newest committed base, if any, and every batch delta after the batches it folds."""
    bases = [b for b in list_dirs(spark, f"{root}/{BASES}") if path_exists(spark, f"{b}/_SUCCESS")]
    deltas = complete_attempts(spark, f"{root}/{DELTAS}")
    if not bases:
        return deltas
    upto = int(bases[-1].rsplit("upto-", 1)[1].split("-", 1)[0])
    return [bases[-1]] + [d for d in deltas if batch_number(d) > upto]


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The running count table: the per-key sum of the base and every later batch's delta."""
    paths = live_tables(spark, root)
    if not paths:
        return spark.createDataFrame([], "kind string, w1 string, w2 string, decade string, occurrences bigint")
    deltas = spark.read.parquet(*paths)
    return deltas.groupBy(*COUNT_KEY).agg(F.sum("occurrences").alias("occurrences"))


def compact_counts(spark: SparkSession, root: str) -> None:
    """Fold every committed batch delta into one base, so reads stop growing with batches.

    Safe beside a running stream: only batches committed when the base is
    started are folded, and a later replay of a folded batch is skipped by
    its batch number.
    """
    deltas = complete_attempts(spark, f"{root}/{DELTAS}")
    if len(deltas) <= 1:
        return
    upto = max(batch_number(d) for d in deltas)
    folded = [p for p in live_tables(spark, root) if "/batch=" not in p or batch_number(p) <= upto]
    counts = spark.read.parquet(*folded).groupBy(*COUNT_KEY).agg(F.sum("occurrences").alias("occurrences"))
    counts.write.parquet(f"{root}/{BASES}/base-upto-{upto:09d}-{uuid.uuid4().hex[:8]}")


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines set aside so far: corpus, line_id, value, reason."""
    paths = complete_attempts(spark, f"{root}/{QUARANTINE}")
    if not paths:
        return spark.createDataFrame([], "corpus string, line_id bigint, value string, reason string")
    return spark.read.parquet(*paths)


def current_report(spark: SparkSession, root: str) -> DataFrame:
    """The report rewritten after the latest batch, as (decade, bigram, log_lambda, rank)."""
    paths = complete_attempts(spark, f"{root}/{REPORTS}")
    if not paths:
        return spark.createDataFrame([], "decade string, bigram string, log_lambda double, rank bigint")
    return read_report(spark, paths[-1])


class _BatchWriter:
    """foreachBatch handler: count the new records of one micro-batch."""

    def __init__(self, root: str, quarantine: bool, report: bool, k: int, max_live_deltas: int):
        self.root, self.quarantine, self.report, self.k = root, quarantine, report, k
        self.max_live_deltas = max_live_deltas

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.quarantine:
            # The side table and the counts both read the persisted records.
            batch = batch.persist()
            (batch.where(F.col("reason").isNotNull()).select("corpus", "line_id", "value", "reason")
             .write.parquet(new_attempt(f"{self.root}/{QUARANTINE}", batch_id)))
        delta_path = new_attempt(f"{self.root}/{DELTAS}", batch_id)
        count_ngrams_by_decade(clean_kept_ngrams(batch) if self.quarantine else batch).write.parquet(delta_path)
        if self.quarantine:
            batch.unpersist()
        if len(live_tables(spark, self.root)) > self.max_live_deltas:
            compact_counts(spark, self.root)
        if self.report:
            write_report(self._refreshed_report(spark, batch_id), new_attempt(f"{self.root}/{REPORTS}", batch_id))

    def _refreshed_report(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The report after this batch: decades counted since the last report are re-ranked, the rest carried over.

        A pair's statistics depend only on its own decade's counts, so a
        decade without new counts keeps exactly its previous rows.  Batches
        may have run without a report in between; theirs count as new.
        """
        counts = current_counts(spark, self.root)
        previous = [r for r in complete_attempts(spark, f"{self.root}/{REPORTS}") if batch_number(r) < batch_id]
        if not previous:
            tables = split_count_table(counts)
            return top_collocations_from_counts(tables, self.k, totals_rows=tables.totals.count())
        new = [d for d in complete_attempts(spark, f"{self.root}/{DELTAS}") if batch_number(d) > batch_number(previous[-1])]
        touched = spark.read.parquet(*new).select("decade").distinct()
        tables = split_count_table(counts.join(touched, "decade", "left_semi"))
        fresh = top_collocations_from_counts(tables, self.k, totals_rows=tables.totals.count())
        carried = read_report(spark, previous[-1]).join(touched, "decade", "left_anti")
        return fresh.unionByName(carried.select(*fresh.columns))


def new_records(lines: DataFrame, stop: StopList, quarantine: bool) -> DataFrame:
    """Each kept n-gram of a stream of lines once, or with quarantine each classified line that is kept or set aside.

    Stop-word lines are dropped before copies are looked for, so that their keys are never stored.
    """
    if not quarantine:
        return kept_ngrams(lines, stop, keep=[], dedupe=True)
    set_aside = F.col("reason").isNotNull()
    classified = classify_lines(lines, stop).where(~F.col("is_stop") | set_aside)
    return classified.withColumn("value", F.when(set_aside, F.col("value"))).dropDuplicates(["corpus", "line_id"])


def start_count_stream(spark: SparkSession, unigram_source: str, bigram_source: str,
                       stopwords: DataFrame | StopList, root: str, *, quarantine: bool = False,
                       report: bool = False, k: int = REPORT_SIZE, available_now: bool = True,
                       processing_time: str | None = None, max_files_per_trigger: int | None = None,
                       max_live_deltas: int = 64, state_partitions: int | None = None) -> StreamingQuery:
    """Start counting both line streams into root; returns the running query.

    quarantine sets malformed lines aside instead of failing on them;
    report rewrites the collocation report after every batch.  With
    available_now the query processes what has arrived and stops; otherwise
    it runs on the processing-time trigger.  Restarting with the same root
    resumes from the saved progress.  Once more than max_live_deltas batch
    deltas have piled up, a batch folds them into a base.  The record keys
    are dealt into state_partitions parts, by default one for each core of
    the session (at least MIN_STATE_PARTITIONS); a restart keeps their number.
    """
    parts = state_partitions or max(MIN_STATE_PARTITIONS, spark.sparkContext.defaultParallelism)
    stop = as_stop_list(stopwords)
    lines = line_stream(spark, unigram_source, UNIGRAM_CORPUS, max_files_per_trigger).unionByName(
        line_stream(spark, bigram_source, BIGRAM_CORPUS, max_files_per_trigger))
    records = new_records(lines, stop, quarantine)
    writer = (records.writeStream.foreachBatch(_BatchWriter(root, quarantine, report, k, max_live_deltas))
              .option("checkpointLocation", f"{root}/{CHECKPOINT}").outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A stream keeps the settings it starts with.
    with default_conf(spark, STATE_STORE_CONF), held_conf(spark, {"spark.sql.shuffle.partitions": str(parts)}):
        return writer.start()


def run_count_stream(spark: SparkSession, unigram_source: str, bigram_source: str,
                     stopwords: DataFrame | StopList, root: str, **options) -> DataFrame:
    """Process everything that has arrived, then return the running counts."""
    query = start_count_stream(spark, unigram_source, bigram_source, stopwords, root, **options)
    query.awaitTermination()
    return current_counts(spark, root)
