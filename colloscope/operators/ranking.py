"""Ranking scored pairs within each decade and shaping the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloscope.functions.scores import score_text
from colloscope.operators.joins import broadcast_if_small
from colloscope.session import shared_root

ORDERS = ("strongest", "largest", "text")


def order_keys(order: str, score: str = "log_lambda") -> list[Column]:
    """Sort keys for one decade's scores.

    'strongest': ascending, most negative (strongest evidence) first; NaN
    sorts after every number.  'largest': descending, values nearest 0
    first, NaN still last.  'text': the printed score compared as a string.
    """
    s = F.col(score)
    if order == "strongest":
        return [s.asc()]
    if order == "largest":
        return [F.isnan(s).asc(), s.desc()]
    if order == "text":
        return [score_text(s).asc()]
    raise ValueError(f"order must be one of {ORDERS}, not {order!r}")


def rank_within_decade(scored: DataFrame, order: str = "strongest", k: int | None = None,
                       score: str = "log_lambda", ties: tuple[str, ...] = ("w1", "w2"),
                       partition: tuple[str, ...] = ("decade",)) -> DataFrame:
    """Number each decade's non-NULL scores from 1, ties broken by words.

    With k, only ranks up to k are kept.  Spark then limits each decade to k
    rows on every map task before the shuffle on decade, so the shuffle
    carries at most k rows per decade and task whatever the corpus size.
    Without k every row is ranked by rank_all_within (no decade in one task).
    """
    if k is None:
        return rank_all_within(scored, order, score, ties, partition)
    window = Window.partitionBy(*partition).orderBy(*order_keys(order, score), *ties)
    ranked = scored.where(F.col(score).isNotNull()).withColumn("rank", F.row_number().over(window))
    ranked = ranked.where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("long"))


def rank_all_within(scored: DataFrame, order: str = "strongest", score: str = "log_lambda",
                    ties: tuple[str, ...] = ("w1", "w2"), partition: tuple[str, ...] = ("decade",)) -> DataFrame:
    """Rank every row within its group without putting a group in one task.

    A window partitioned by decade sorts a whole decade in one task, and one
    decade may hold a third of all pairs.  Instead the rows are range-
    partitioned on (group, sort keys) -- Spark samples the keys so a large
    group spreads over many partitions -- sorted within partitions and
    checkpointed, which fixes every row's partition and position.  A small
    aggregate then counts each group's rows per partition, a window over
    that small table turns the counts into starting offsets, and each row's
    rank is its group's offset in its partition plus its position there.
    """
    shared_root(scored.sparkSession)
    keys = [F.col(c) for c in partition] + order_keys(order, score) + [F.col(c) for c in ties]
    ordered = (scored.where(F.col(score).isNotNull()).repartitionByRange(*keys)
               .sortWithinPartitions(*keys).checkpoint())
    placed = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    groups = [*partition]
    starts = placed.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    ranked = placed.join(broadcast_if_small(offsets), ["_part", *groups])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    return ranked.select(*scored.columns, rank.alias("rank"))


def top_k_per_decade(scored: DataFrame, k: int = 100, order: str = "strongest") -> DataFrame:
    """Each decade's first k pairs in rank order, cutting through ties."""
    return rank_within_decade(scored, order, k)


def format_report(ranked: DataFrame) -> DataFrame:
    """Report rows: decade, the two words joined by one space, the score."""
    return ranked.select("decade", F.concat_ws(" ", "w1", "w2").alias("bigram"), "log_lambda")


def report_rows(ranked: DataFrame) -> DataFrame:
    """Report rows with their rank: decade, bigram, log_lambda, rank."""
    return ranked.select("decade", F.concat_ws(" ", "w1", "w2").alias("bigram"), "log_lambda", "rank")
