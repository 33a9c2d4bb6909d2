"""Stop lists.

A stop list is a set of exact entries: matching is case-sensitive and
untrimmed, so an entry that ends in a blank or CR matches no token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.session import path_exists


def read_stopwords(stopwords: DataFrame) -> DataFrame:
    """Each list as a set: one row per distinct (list, word), entries untouched."""
    return stopwords.select("list", "word").distinct()


def read_stopword_file(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """Load a plain text stop list, one untrimmed entry per line, as (list, word).

    Lines end at LF, CR or CR LF.  A list that does not exist is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], "list string, word string")
    return (
        spark.read.text(path)
        .select(F.lit(list_name).alias("list"), F.col("value").alias("word"))
        .distinct()
    )


def union_stopwords(stopwords: DataFrame) -> DataFrame:
    """All lists as one set of words, applied whatever the corpus language."""
    return stopwords.select("word").distinct()
