"""Stage tables and reports as headerless, TAB-separated text.

Stage tables are the durable hand-off between the steps of a chained run.
Fields are joined by single TABs with no quoting or escaping, so words with
quotes or backslashes survive; a reader tells tables apart by field count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.functions.scores import score_text
from colloscope.functions.tokens import parse_count, with_tokens

# Stage tables by field count: name and (column, type) in on-disk order.
STAGE_TABLES = {
    2: ("decade_totals", [("decade", "string"), ("n", "long")]),
    3: ("unigram_counts", [("word", "string"), ("decade", "string"), ("occurrences", "long")]),
    4: ("bigram_counts", [("w1", "string"), ("w2", "string"), ("decade", "string"), ("c12", "long")]),
    5: ("pairs_left", [("w1", "string"), ("w2", "string"), ("decade", "string"), ("c12", "long"), ("c1", "long")]),
    7: ("pair_stats", [("w1", "string"), ("w2", "string"), ("decade", "string"), ("c12", "long"),
                       ("c1", "long"), ("c2", "long"), ("n", "long")]),
}
FIELDS_OF = {name: fields for fields, (name, _) in STAGE_TABLES.items()}


def stage_lines(df: DataFrame) -> DataFrame:
    """One text column, line: every field in column order joined by TAB."""
    return df.select(F.concat_ws("\t", *(F.col(c).cast("string") for c in df.columns)).alias("line"))


def write_stage_table(df: DataFrame, path: str) -> None:
    """Write a table as headerless TAB-separated text lines."""
    stage_lines(df).write.mode("errorifexists").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder, unchanged, as column line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_delimited(spark: SparkSession, path: str, columns: list[tuple[str, str]]) -> DataFrame:
    """Read whitespace-delimited lines with exactly len(columns) fields as typed columns.

    Fields are the whitespace-free tokens of a line; 'long' fields are parsed
    as 64-bit integers and a malformed one fails the job.
    """
    t = F.col("t")
    lines = with_tokens(spark.read.option("lineSep", "\n").text(path))
    return lines.where(F.size(t) == len(columns)).select(*(
        (F.get(t, i) if kind == "string" else parse_count(F.get(t, i), name)).alias(name)
        for i, (name, kind) in enumerate(columns)
    ))


def read_stage_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stage folder back into its typed table.

    The table is told by field count (2 decade totals, 3 unigram counts,
    4 bigram counts, 5 pairs with left counts, 7 pair statistics); only
    lines with the table's field count are read, so one folder may mix tables.
    """
    _, columns = STAGE_TABLES[FIELDS_OF[table]]
    return read_delimited(spark, path, columns)


def report_lines(report: DataFrame) -> DataFrame:
    """Report rows as text: decade TAB w1 SP w2 TAB score, with decade and rank."""
    line = F.concat_ws("\t", F.col("decade"), F.col("bigram"), score_text(F.col("log_lambda")))
    return report.select("decade", "rank", line.alias("line"))


def write_report(report: DataFrame, path: str) -> None:
    """Write ranked report rows; each decade's lines lie together, in rank order, in one file.

    Hashing on decade puts each decade in one output file; the sort within
    each file keeps its decades contiguous and in rank order.
    """
    lines = report_lines(report)
    (lines.repartition("decade").sortWithinPartitions("decade", "rank")
     .select("line").write.mode("errorifexists").text(path))
