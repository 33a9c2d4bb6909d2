"""Columns computed once per row, whatever filters follow them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """df with column name = value, evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter it pushes
    below the projection, so a later filter on an expensive column computes
    it again in the same generated code, which can also grow past the size
    the JIT compiles.  Emitting the value through a one-element explode
    makes it a generator output that cannot be inlined.
    """
    keep = [c for c in df.columns if c != name]
    return df.select(*keep, F.explode(F.array(value)).alias(name))
