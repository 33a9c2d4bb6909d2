"""The chained run: every intermediate table written as text, then the report.

Stages, in order: the count tables (decade totals, unigram counts and bigram
counts, three folders written by one job), pairs with left counts, pair
statistics, and the report.  Each stage reads the text its predecessor
wrote, so a failed run can resume from the stages already written, and the
written tables cut the lineage: a lost executor never recomputes earlier
stages.

Every stage write goes to a new attempt folder, <root>/<stage>/<attempt>,
whose name begins with its run.  An attempt is complete once Spark's commit
has written its _SUCCESS marker.  Resuming continues the newest run: it
reuses that run's newest complete attempt of each stage, never an older
run's, and writes a new attempt for the first incomplete stage and all
after it.  A partial attempt is left in place and never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colloscope.operators.counts import CountTables, count_ngrams_by_decade
from colloscope.operators.joins import attach_decade_totals, attach_left_counts, attach_right_counts_and_totals
from colloscope.operators.parsing import StopList
from colloscope.plans.collocations import REPORT_SIZE, corpus_kept_ngrams, score_and_keep_top100
from colloscope.session import hadoop_fs, list_dirs, path_exists
from colloscope.sources.stage import (
    read_delimited,
    read_stage_table,
    read_text_lines,
    write_report,
    write_stage_table,
)

COUNTS = "counts"
PAIRS_LEFT = "pairs_left"
PAIR_STATS = "pair_stats"
REPORT = "report"
RUNS = "runs"
STAGE_ORDER = (COUNTS, PAIRS_LEFT, PAIR_STATS, REPORT)

# Sub-folders of the counts stage, one per count table.
COUNT_FOLDERS = {"decade": "decade_totals", "unigram": "unigram_counts", "bigram": "bigram_counts"}


def write_count_tables(counts: DataFrame, path: str) -> None:
    """Write one combined count table as three text folders in one pass.

    decade_totals/ holds decade TAB n, unigram_counts/ word TAB decade TAB
    count and bigram_counts/ w1 TAB w2 TAB decade TAB count.
    """
    kind = F.col("kind")
    occ = F.col("occurrences").cast("string")
    line = (
        F.when(kind == "decade", F.concat_ws("\t", "decade", occ))
        .when(kind == "unigram", F.concat_ws("\t", "w1", "decade", occ))
        .otherwise(F.concat_ws("\t", "w1", "w2", "decade", occ))
    )
    folder = F.create_map(*(x for k, v in COUNT_FOLDERS.items() for x in (F.lit(k), F.lit(v))))[kind]
    (counts.select(folder.alias("table"), line.alias("line"))
     .write.mode("errorifexists").partitionBy("table").text(path))
    # A kind without rows gets an empty folder, so that it reads back as an empty table.
    for name in COUNT_FOLDERS.values():
        fs, folder_path = hadoop_fs(counts.sparkSession, f"{path}/table={name}")
        fs.mkdirs(folder_path)


def read_count_tables(spark: SparkSession, path: str) -> CountTables:
    """The three typed count tables of a counts stage folder."""
    def part(kind: str) -> str:
        return f"{path}/table={COUNT_FOLDERS[kind]}"

    return CountTables(
        unigrams=read_stage_table(spark, part("unigram"), "unigram_counts"),
        bigrams=read_stage_table(spark, part("bigram"), "bigram_counts"),
        totals=read_stage_table(spark, part("decade"), "decade_totals"),
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a written report back as (decade, bigram, log_lambda, rank).

    The rank is renumbered from the rows themselves, strongest first with
    ties by bigram words, which is the order the report was written in.
    """
    fields = F.split(F.col("line"), "\t", 3)
    rows = read_text_lines(spark, path).select(
        fields[0].alias("decade"), fields[1].alias("bigram"), fields[2].cast("double").alias("log_lambda"))
    words = F.split(F.col("bigram"), " ", 2)
    window = Window.partitionBy("decade").orderBy("log_lambda", words[0], words[1])
    return rows.withColumn("rank", F.row_number().over(window).cast("long"))


def totals_row_count(tables: CountTables) -> int:
    """Rows of a written decade total table: a cheap scan that bounds the broadcast."""
    return tables.totals.count()


class StageRun:
    """The stage folders of one chained run under a root folder: the newest run, or a new one."""

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        known = [d.rsplit("/", 1)[1].split("-")[0] for stage in (RUNS, *STAGE_ORDER) for d in list_dirs(spark, f"{self.root}/{stage}")]
        if known and not new:
            self.run = max(known)
        else:
            self.run = f"{int(time.time() * 1000):013d}.{uuid.uuid4().hex[:8]}"
            # The run exists from here on, even if it stops before it has written anything.
            fs, path = hadoop_fs(spark, f"{self.root}/{RUNS}/{self.run}")
            fs.mkdirs(path)

    def complete_attempt(self, stage: str) -> str | None:
        own = [d for d in list_dirs(self.spark, f"{self.root}/{stage}") if f"/{self.run}-" in d]
        done = [d for d in own if path_exists(self.spark, f"{d}/_SUCCESS")]
        return done[-1] if done else None

    def new_attempt(self, stage: str) -> str:
        return f"{self.root}/{stage}/{self.run}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def run_stages(spark: SparkSession, unigram_lines: DataFrame, bigram_lines: DataFrame,
               stopwords: DataFrame | StopList, root: str, resume: bool = False, k: int = REPORT_SIZE) -> DataFrame:
    """Run (or resume) every stage under root and return the report read back.

    Without resume every stage is written afresh.  With resume, complete
    stages are reused until the first incomplete one; it and every later
    stage are written again.
    """
    run = StageRun(spark, root, new=not resume)
    redo = not resume
    paths = {}
    for stage in STAGE_ORDER:
        existing = None if redo else run.complete_attempt(stage)
        if existing is not None:
            paths[stage] = existing
            continue
        redo = True
        out = run.new_attempt(stage)
        if stage == COUNTS:
            kept = corpus_kept_ngrams(unigram_lines, bigram_lines, stopwords)
            write_count_tables(count_ngrams_by_decade(kept), out)
        elif stage == PAIRS_LEFT:
            tables = read_count_tables(spark, paths[COUNTS])
            write_stage_table(attach_left_counts(tables.bigrams, tables.unigrams), out)
        elif stage == PAIR_STATS:
            tables = read_count_tables(spark, paths[COUNTS])
            pairs_left = read_stage_table(spark, paths[PAIRS_LEFT], "pairs_left")
            stats = attach_right_counts_and_totals(pairs_left, tables.unigrams, tables.totals,
                                                   totals_row_count(tables))
            write_stage_table(stats, out)
        else:
            stats = read_stage_table(spark, paths[PAIR_STATS], "pair_stats")
            write_report(score_and_keep_top100(stats, k), out)
        paths[stage] = out
    return read_report(spark, paths[REPORT])


# The standalone total join's rows on disk: w1, w2, decade, c12, n.
TOTAL_JOIN_COLUMNS = [("w1", "string"), ("w2", "string"), ("decade", "string"), ("c12", "long"), ("n", "long")]


def write_decade_total_join(spark: SparkSession, counts_path: str, out: str) -> DataFrame:
    """The standalone total join over a counts stage, written as text and read back."""
    tables = read_count_tables(spark, counts_path)
    joined = attach_decade_totals(tables.bigrams, tables.totals, totals_row_count(tables))
    write_stage_table(joined, out)
    return read_delimited(spark, out, TOTAL_JOIN_COLUMNS)
