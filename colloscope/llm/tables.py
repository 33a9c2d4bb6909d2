"""Intermediate tables that several steps of one job read again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from colloscope.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the folder all executors share, and read it back.

    Later steps then start from files that survive a lost executor, and see the
    same rows however often they are run.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
