"""Exact duplicates by two passes over text hashes and a counting Bloom filter.

The first pass counts, up to two, how many hashes fall on each position of a bit table.
The second finds hashes all of whose positions were hit at least twice: only these can
be repeated, and only their rows are shuffled to be grouped.  All other rows pass
straight through.  The table's size is bounded; on a corpus that outgrows it more rows
take the shuffle, and results stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored

SEGMENT_BITS = 19
_SEGMENT = "segment long, once binary, twice binary"


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Two table positions of each 64-bit hash."""
    hashes = hashes.astype(np.uint64)
    mask = np.uint64((1 << bits) - 1)
    return np.concatenate([hashes & mask, (hashes >> np.uint64(32)) & mask]).reshape(2, -1)


def _segments(parts: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for segment, (once, twice) in parts.items():
        yield pa.RecordBatch.from_pydict({"segment": [segment], "once": [once.tobytes()], "twice": [twice.tobytes()]})


def _repeat_filter(hashes: DataFrame, bits: int) -> np.ndarray:
    """One bit for each table position, set where at least two of the hashes fall."""
    segment_bits = min(bits, SEGMENT_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for positions in _positions(batch.column("hash").to_numpy(), bits):
                found, n = np.unique(positions, return_counts=True)
                hits[found] = np.minimum(2, hits[found] + np.minimum(n, 2))
        parts = hits.reshape(-1, 1 << segment_bits)
        yield from _segments({i: [np.packbits(p >= 1), np.packbits(p >= 2)] for i, p in enumerate(parts) if p.any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
                if row["segment"] in parts:
                    seen = parts[row["segment"]]
                    parts[row["segment"]] = [seen[0] | once, seen[1] | twice | (seen[0] & once)]
                else:
                    parts[row["segment"]] = [once, twice]
        yield from _segments(parts)

    counted = hashes.select("hash").mapInArrow(count, _SEGMENT)
    merged = counted.repartition("segment").mapInArrow(merge, _SEGMENT).select("segment", "twice")
    table = np.zeros((1 << (bits - segment_bits), 1 << (segment_bits - 3)), np.uint8)
    for row in merged.toLocalIterator():
        table[row.segment] = np.frombuffer(row.twice, np.uint8)
    return table.reshape(-1)


def exact_duplicates(docs: DataFrame, bits_per_row: int = 16, max_table_mb: int = 32) -> DataFrame:
    """For each row of `docs` (doc_id, text), the row that stays of those with an equal text.

    Returns doc_id, keep_id (the largest doc_id with that text), group_size (rows with that
    text), kept, text_sha256.  Texts are compared as they are; null counts as empty.  Of rows
    that repeat both text and doc_id, one is kept.  A null doc_id sorts below any other.
    Other columns are ignored.  An empty table gives no rows.  The bit table takes about
    `bits_per_row` bits for each row, and `max_table_mb` MB at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
                  .withColumn("hash", F.xxhash64("text_sha256")), "text-hashes")
    wanted = max(1, rows.count() * bits_per_row - 1).bit_length()
    bits = min(max(wanted, 16), (max_table_mb << 23).bit_length() - 1)
    table = docs.sparkSession.sparkContext.broadcast(_repeat_filter(rows, bits))

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        positions = _positions(hashes.to_numpy(), bits)
        found = table.value[positions >> np.uint64(3)] >> (7 - (positions & np.uint64(7)).astype(np.uint8)) & 1
        return pd.Series(found.all(axis=0))

    marked = rows.withColumn("maybe_repeated", maybe_repeated("hash"))
    single = marked.where("not maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")

    same = marked.where("maybe_repeated").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("copies"))
    # Stored, so that the join below can split a text that fills a large part of the corpus.
    groups = stored(marked.where("maybe_repeated").groupBy("text_sha256")
                    .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "text-groups")
    repeated = same.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", "text_sha256", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return single.unionByName(repeated.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text) that `exact_duplicates` keeps, with all their columns.

    Of rows that repeat text and doc_id but differ in other columns, any one stays.
    """
    row_id = F.xxhash64("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    marked = (exact_duplicates(docs).groupBy(F.xxhash64("doc_id", "text_sha256").alias("marked_id"))
              .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies")))
    marked = stored(marked.where("not kept or copies > 1"), "marked-copies")
    same_row = row_id == marked["marked_id"]
    kept = docs.join(marked, same_row, "left_anti")
    repeated = marked.where("kept")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, same_row, "left_semi").dropDuplicates(["doc_id", "text"]))
