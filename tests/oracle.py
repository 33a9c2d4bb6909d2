"""Running the DuckDB reference SQL and comparing its rows with a Spark result."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb

TABLES = ("unigram_lines", "bigram_lines", "recent_unigram_lines", "recent_bigram_lines", "stopwords", "documents")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 5))
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("t", v.astimezone(timezone.utc).isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the SQL's rows as multisets, by column name."""
    cols, expected = duckdb_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    if sorted(spark_df.columns) != sorted(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    a, b = normalised(got), normalised(expected)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_spark = [r for r in a if r not in sb][:3]
    only_sql = [r for r in b if r not in sa][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark {only_spark}; only sql {only_sql}"
