"""Short word vectors for each decade, learned from the words' partners.

A decade is a matrix with a row for each word, a column for each partner and the weight of each pair.
Its best approximation of low rank comes from a randomized subspace iteration (Halko, Martinsson and
Tropp 2011): random columns are multiplied by the matrix and its transpose in turn, until they span the
directions that explain most.  Every product is one join and one sum over the pairs of all decades;
only matrices as wide as the vectors are long pass through the driver, one for each decade.

Vectors are unique up to a rotation, so each decade is turned onto the one before it (orthogonal
Procrustes), which makes a word's vectors comparable over time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloscope.functions.decades import next_decade, previous_decade

# Columns beyond the wanted ones, for a better fit; hashes of 64 bits give the random signs.
EXTRA_COLUMNS = 12
MAX_COLUMNS = 64


def _rows(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(matrix.ravel()))


def _products(vectors: DataFrame, left: str, right: str) -> dict[str, np.ndarray]:
    """For each decade the sum, over its rows, of the outer product of two list columns.

    Regular decades are 1,000 at most, so the matrices take some 30 MB at most.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            decades, a, b = batch.column("decade").to_numpy(zero_copy_only=False), _rows(batch, left), _rows(batch, right)
            for decade in set(decades):
                rows = decades == decade
                sums[decade] = sums.get(decade, 0) + a[rows].T @ b[rows]
        for decade, product in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([decade]), _lists(product.reshape(1, -1))], names=["decade", "product"])

    def total(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), _lists(sum(_rows(t, "product").sum(axis=0) for t in tables).reshape(1, -1))],
                                         names=["decade", "product"])

    schema = "decade string, product array<double>"
    columns = list(dict.fromkeys(["decade", left, right]))
    summed = vectors.select(*columns).mapInArrow(partial, schema).groupBy("decade").applyInArrow(total, schema)
    return {r.decade: np.array(r.product).reshape(int(len(r.product) ** 0.5), -1) for r in summed.toLocalIterator()}


def _turned(vectors: DataFrame, turns: dict[str, np.ndarray]) -> DataFrame:
    """Every row's vector multiplied by the matrix of its decade."""
    shared = vectors.sparkSession.sparkContext.broadcast(turns)
    width = next(iter(turns.values())).shape[1] if turns else 0

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decades, rows = batch.column("decade").to_numpy(zero_copy_only=False), _rows(batch, "vector")
            turned = np.zeros((batch.num_rows, width))
            for decade in set(decades):
                turned[decades == decade] = rows[decades == decade] @ shared.value[decade]
            yield batch.set_column(batch.schema.get_field_index("vector"), "vector", _lists(turned))

    return vectors.mapInArrow(turn, vectors.schema)


def _multiplied(pairs: DataFrame, word: str, vector: Callable[[int], Column], columns: int) -> DataFrame:
    """For each word of a decade, taken from column `word`, the weighted sum of its partners' vectors."""
    sums = pairs.groupBy("decade", word).agg(*[F.sum(F.col("weight") * vector(i)).alias(f"v{i}") for i in range(columns)])
    return sums.select("decade", F.col(word).alias("word"), F.array(*[f"v{i}" for i in range(columns)]).alias("vector"))


def _spanning(gram: np.ndarray) -> np.ndarray:
    """The matrix that makes columns with these inner products orthonormal; dependent ones become 0."""
    values, directions = np.linalg.eigh(gram)
    kept = values > values[-1] * 1e-13
    return directions * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)


def word_vectors_by_decade(pairs: DataFrame, work_dir: str, size: int = 50, tolerance: float = 0.02, max_rounds: int = 30) -> DataFrame:
    """The vector of each word and decade of `pairs` (w1, w2, decade, weight): decade, word, vector, shift.

    The dot products of a decade's vectors are those of a matrix of rank `size` that explains nearly as
    much of the squared weights as the best one.  Rounds go on until what all later ones could still
    add, at the slowest pace of convergence, is below `tolerance` of it.

    shift is 1 - cosine of the word's vectors in this decade and in the one before, null if it has
    none there or one is all 0.  Pairs must be unique and decades regular.  Tables are written to new folders under work_dir.
    """
    spark, columns = pairs.sparkSession, min(size + EXTRA_COLUMNS, MAX_COLUMNS)

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(table.schema).parquet(f"{work_dir}/{name}")

    pairs = stored(pairs, "pairs")
    rows = _multiplied(pairs.withColumn("signs", F.xxhash64("w2")), "w1",
                       lambda i: 1.0 - 2.0 * F.shiftrightunsigned("signs", i).bitwiseAND(F.lit(1)), columns)
    explained: dict[str, float] = {}
    for number in range(1, max_rounds + 1):
        # From words to partners and back; the columns are made orthonormal on the partners' side.
        for word, partner in (("w2", "w1"), ("w1", "w2")):
            joined = pairs.join(rows.withColumnRenamed("word", partner), ["decade", partner])
            rows = _multiplied(joined, word, lambda i: F.col("vector")[i], columns)
            if word == "w2":
                rows = stored(rows, f"partners-{number}")
                grams = _products(rows, "vector", "vector")
                rows = _turned(rows, {decade: _spanning(gram) for decade, gram in grams.items()})
        earlier, explained = explained, {decade: np.sqrt(np.linalg.eigvalsh(gram).clip(0))[-size:].sum() for decade, gram in grams.items()}
        # In the slowest case the gain falls with the square of the number of rounds.  The first two
        # rounds do not count, as the random columns are not orthonormal.
        if number > 2 and all(number * (total - earlier[decade]) <= tolerance * total for decade, total in explained.items()):
            break
    rows = stored(rows, "words")
    # The directions that explain most come last.
    found = {decade: np.linalg.eigh(gram) for decade, gram in _products(rows, "vector", "vector").items()}
    vectors = stored(_turned(rows, {decade: directions[:, ::-1][:, :size] for decade, (_, directions) in found.items()}), "vectors")
    return _aligned(vectors, stored, size)


def _aligned(vectors: DataFrame, stored: Callable[[DataFrame, str], DataFrame], size: int) -> DataFrame:
    """Turn each decade's vectors onto those of the decade before, and measure how far each word has moved."""
    before = vectors.select(next_decade(F.col("decade")).alias("decade"), "word", F.col("vector").alias("before"))
    common = _products(vectors.join(before, ["decade", "word"]), "vector", "before")
    labels = vectors.select("decade").distinct().withColumn("previous", previous_decade(F.col("decade"))).orderBy("decade").collect()
    turns: dict[str, np.ndarray] = {}
    for decade, previous in labels:
        turns[decade] = np.eye(size)
        if decade in common:
            u, _, v = np.linalg.svd(common[decade] @ turns[previous])
            turns[decade] = u @ v
    turned = stored(_turned(vectors, turns), "turned")
    before = turned.select(next_decade(F.col("decade")).alias("decade"), "word", F.col("vector").alias("before"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    norms = F.sqrt(dot("vector", "vector")) * F.sqrt(dot("before", "before"))
    shift = F.when(norms > 0, 1 - F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot("vector", "before") / norms)))
    return turned.join(before, ["decade", "word"], "left").select("decade", "word", "vector", shift.alias("shift"))
