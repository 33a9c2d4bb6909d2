"""Exact nearest vectors by tiled matrix products.

Queries are taken in blocks of bounded size.  For a block, every task multiplies its
vectors tile by tile with all queries, keeps each query's best of the tile, and merges
them into its best so far; the tasks' short lists are then merged by query.  Only these
lists are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloscope.llm.tables import stored
from colloscope.session import new_output_dir

TILE_ROWS = 2048


def _matrix(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scaled, floored vectors (one a row), by id."""
    ids = batch.column("vec_id").to_numpy()
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.floor(flat.reshape(len(ids), -1) * scale)[order]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row, ties to the smaller id."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


def top_k_search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 4096) -> DataFrame:
    """For each query the k rows of `vectors` (vec_id, embedding) with the highest inner product.

    Components x count as floor(scale * x).  Queries are the rows where `is_query` holds, once
    for each vec_id; candidates are all rows with vectors of the query's length but those with
    its own vec_id.  Returns query_id, rank (from 1), vec_id, score; ties go to the smaller
    vec_id, and with fewer than k candidates all are returned.  Rows whose vec_id or embedding
    is null, whose embedding is empty, or that hold a null, infinite or NaN component take no
    part; nor do other columns.  Scores are exact below 2^41.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    used = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"))
    spark, path = vectors.sparkSession, new_output_dir(vectors.sparkSession, "nearest")
    lists = "query_id long, vec_id long, score long"
    spark.createDataFrame([], lists).write.parquet(path)

    # Stored, so that an id with several vectors is the same query for every length.
    queries = stored(used.where("is_query").dropDuplicates(["vec_id"]).select("vec_id", "vector"), "nearest-queries")
    for (length,) in queries.select(F.size("vector")).distinct().collect():
        equally_long = F.size("vector") == length
        candidates = used.where(equally_long)
        block: list = []
        for row in queries.where(equally_long).toLocalIterator():
            block.append(row)
            if len(block) == block_rows:
                _search_block(candidates, block, k, scale, lists).write.mode("append").parquet(path)
                block = []
        if block:
            _search_block(candidates, block, k, scale, lists).write.mode("append").parquet(path)

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(lists).parquet(path).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _search_block(used: DataFrame, block: list, k: int, scale: int, lists: str) -> DataFrame:
    """Each task's best rows for each query of a block."""
    queries = used.sparkSession.sparkContext.broadcast(
        (np.array([r.vec_id for r in block]), np.floor(np.array([r.vector for r in block]) * scale)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, query_matrix = queries.value
        best_scores = np.full((len(query_ids), k), -np.inf)
        best_ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                ids, tile = _matrix(batch.slice(start, TILE_ROWS), scale)
                scores = query_matrix @ tile.T
                scores[query_ids[:, None] == ids] = -np.inf
                keys = scores * len(ids) - np.arange(len(ids))  # a tile is in order of its ids: ties to the first
                kept = np.argpartition(-keys, min(k, len(ids)) - 1, axis=1)[:, :k]
                best_scores, best_ids = _best(np.hstack([best_scores, np.take_along_axis(scores, kept, axis=1)]),
                                              np.hstack([best_ids, ids[kept]]), k)
        found = np.isfinite(best_scores)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(query_ids, found.sum(axis=1))), pa.array(best_ids[found]),
             pa.array(best_scores[found].astype(np.int64))], names=["query_id", "vec_id", "score"])

    return used.select("vec_id", "vector").mapInArrow(search, lists)
