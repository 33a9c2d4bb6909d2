"""Raw n-gram line tables.

A line table holds one delivered record per row: line_id (the record key),
shard (the delivered file), value (the record text) and ingested_at (arrival
time).  Unigram and bigram deliveries are separate tables; a corpus folder
holds them as unigram_lines.parquet and bigram_lines.parquet beside
stopwords.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.operators.parsing import read_typed_ngram_records

UNIGRAM_CORPUS = "1gram"
BIGRAM_CORPUS = "2gram"

LINE_TABLES = {UNIGRAM_CORPUS: "unigram_lines", BIGRAM_CORPUS: "bigram_lines"}
STOPWORDS_TABLE = "stopwords"


def table_path(corpus_dir: str, table: str) -> str:
    return f"{corpus_dir.rstrip('/')}/{table}.parquet"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one delivered line table (line_id, shard, value, ingested_at)."""
    return spark.read.parquet(path)


def read_corpus_lines(spark: SparkSession, corpus_dir: str) -> tuple[DataFrame, DataFrame]:
    """The unigram and bigram line tables of a corpus folder."""
    return (
        read_line_table(spark, table_path(corpus_dir, LINE_TABLES[UNIGRAM_CORPUS])),
        read_line_table(spark, table_path(corpus_dir, LINE_TABLES[BIGRAM_CORPUS])),
    )


def spread_small_input(df: DataFrame, key: str = "line_id") -> DataFrame:
    """Spread an input read as fewer partitions than the cluster has cores.

    Parsing is CPU-bound and a Parquet row group cannot be split, so a few
    large row groups would leave most cores idle.  Only then are the rows
    hashed on their record key over the default parallelism (hashing, unlike
    round-robin, needs no sort to stay deterministic on retry); an input
    already read as enough partitions, as any corpus-sized one is, is left
    as it is and costs no shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, key)
    return df


def tag_corpus(unigram_lines: DataFrame, bigram_lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Both line tables as one, with corpus '1gram' or '2gram' in front.

    Only the named columns travel on, so the scans read nothing else.
    """
    columns = columns or ["line_id", "value"]
    return spread_small_input(unigram_lines.select(F.lit(UNIGRAM_CORPUS).alias("corpus"), *columns).unionByName(
        bigram_lines.select(F.lit(BIGRAM_CORPUS).alias("corpus"), *columns)
    ))


def union_corpora(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """All rows of both line inputs as one counting input (line_id, value).

    The counting job tells unigrams from bigrams by token count, not by
    source, so the union keeps every row, repeats included, unchanged.
    """
    return unigram_lines.select("line_id", "value").unionByName(bigram_lines.select("line_id", "value"))


def dedupe_records(lines: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keep one row per record key; rows sharing a key are identical copies.

    The shuffle hashes on the record key, which is spread evenly, so no
    hot word or shard lands on a single task.
    """
    return lines.dropDuplicates(key or ["corpus", "line_id"])


def dedupe_ngram_records(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """One row per distinct (corpus, line_id) with its shard, value and arrival."""
    tagged = tag_corpus(unigram_lines, bigram_lines, ["line_id", "shard", "value", "ingested_at"])
    return dedupe_records(tagged)


def convert_ngram_records(unigram_lines: DataFrame, bigram_lines: DataFrame, path: str) -> DataFrame:
    """Write both raw record stores once as one columnar table of lines.

    The table is partitioned by corpus, so a later run that needs only one
    corpus reads only its files.  Returns the written table.
    """
    tagged = tag_corpus(unigram_lines, bigram_lines)
    tagged.write.mode("errorifexists").partitionBy("corpus").parquet(path)
    spark = unigram_lines.sparkSession
    return spark.read.parquet(path).select("corpus", "line_id", "value")


def shard_ingest_summary(unigram_lines: DataFrame, bigram_lines: DataFrame) -> DataFrame:
    """Per delivered shard: rows, distinct records, repeats and arrival window."""
    tagged = tag_corpus(unigram_lines, bigram_lines, ["shard", "line_id", "ingested_at"])
    # Count distinct records in two steps so no (shard) group is held in one
    # set: first collapse copies per (shard, line_id), then count per shard.
    per_record = tagged.groupBy("corpus", "shard", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingested_at").alias("first_arrival"),
        F.max("ingested_at").alias("last_arrival"),
        F.count_if(F.col("ingested_at").isNull()).alias("null_arrivals"),
    )
    return per_record.groupBy("corpus", "shard").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("repeats"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
        F.sum("null_arrivals").cast("long").alias("null_arrivals"),
    )


def read_ngram_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan plain-text n-gram files into typed records (gram, year, occurrences, pages, books).

    Lines follow the same token rule as the counting job: five tokens make a
    unigram and six a bigram (gram = the two words joined by TAB), an
    indented or ragged line reads like any other, and other lines are
    dropped.  A malformed count is NULL.
    """
    return read_typed_ngram_records(spark.read.option("lineSep", "\n").text(path))
