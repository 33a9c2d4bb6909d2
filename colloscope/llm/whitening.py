"""Whitens embeddings: projects them on their principal components, each scaled to variance 1.

The spectrum of the covariance is built up without ever forming the covariance.  Every task
condenses its vectors, block by block, to as many rows as they have dimensions, and adds these
to its spectrum one at a time.  Each such rank-one update finds the new eigenvalues as the roots
of a secular equation, after setting aside the directions that the update leaves alone.  The
tasks' spectra are merged by the same updates, a few at a time, and a last pass over all vectors
refines the result by the Rayleigh-Ritz method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colloscope.llm.tables import stored

# Numbers in the vectors of one block: 32 MB.
BLOCK_VALUES = 1 << 22
MERGED_AT_ONCE = 16
_PART = "numbers binary"


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """poles[i] - root[j] for all roots of 1 + sum(weights / (poles - x)) = 0; poles are rising, weights above 0."""
    gaps = np.append(np.diff(poles), weights.sum())
    at_middle = 1 + (weights[:, None] / (poles[:, None] - (poles + gaps / 2))).sum(axis=0)
    # Each root is sought as its distance from the nearer pole, which keeps small distances exact.
    upper = at_middle < 0
    upper[-1] = False
    distances = poles[:, None] - poles[np.arange(len(poles)) + upper]
    side = np.where(upper, -1.0, 1.0)
    high = np.append(gaps[:-1] / 2, gaps[-1])
    low = high * 1e-40
    for _ in range(64):
        # Halve the range of magnitudes first, then the range itself.
        middle = np.where(high > 4 * low, np.sqrt(low) * np.sqrt(high), (low + high) / 2)
        is_low = (1 + (weights[:, None] / (distances - side * middle)).sum(axis=0) < 0) != upper
        low, high = np.where(is_low, middle, low), np.where(is_low, high, middle)
    return distances - side * (low + high) / 2


class Spectrum:
    """Number, mean, and the eigenvalues and eigenvectors (columns) of the scatter of some vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in n more vectors, given by their mean and by rows with the same scatter around it."""
        total = self.n + n
        shift = (mean - self.mean) * np.sqrt(self.n * n / total)
        for row in (*rows, shift):
            self._update(row)
        self.mean = self.mean + (mean - self.mean) * (n / total)
        self.n = total

    def add_vectors(self, block: np.ndarray) -> None:
        mean = block.mean(axis=0)
        self.add(len(block), mean, np.linalg.qr(block - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, (other.vectors * np.sqrt(other.values)).T)

    def _update(self, row: np.ndarray) -> None:
        """Add the outer product of a row with itself to the scatter."""
        if row @ row <= np.finfo(float).eps ** 2 * self.values[-1] + np.finfo(float).tiny * 1e20:
            return  # too small to change any digit, or to be squared
        parts = self.vectors.T @ row
        least = 8 * np.finfo(float).eps * max(self.values[-1], row @ row)
        # Of directions with equal eigenvalues, turn one towards the row; the others are left alone.
        clusters = np.concatenate([[0], np.flatnonzero(np.diff(self.values) > least) + 1, [len(parts)]])
        for first, end in zip(clusters[:-1], clusters[1:]):
            length = np.linalg.norm(parts[first:end])
            if end - first > 1 and length > 0:
                mirror = parts[first:end].copy()
                mirror[0] += np.copysign(length, mirror[0])
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, first:end] -= 2 * np.outer(self.vectors[:, first:end] @ mirror, mirror)
                parts[first], parts[first + 1 : end] = -np.copysign(length, parts[first]), 0
        changed = np.flatnonzero(np.abs(parts) * np.linalg.norm(row) > least)
        if len(changed):
            poles, part = self.values[changed], parts[changed]
            differences = _roots(poles, part**2)
            # The parts for which these roots are exact: they keep the new eigenvectors orthogonal.
            between = np.abs(poles[:, None] - poles) + np.eye(len(poles))
            exact = np.exp((np.log(np.abs(differences)).sum(axis=1) - np.log(between).sum(axis=1)) / 2)
            turned = np.copysign(exact, part)[:, None] / differences
            self.vectors[:, changed] = self.vectors[:, changed] @ (turned / np.linalg.norm(turned, axis=0))
            self.values[changed] = poles - np.diagonal(differences)
            order = np.argsort(self.values, kind="stable")
            self.values, self.vectors = self.values[order], self.vectors[:, order]

    def to_numbers(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    @classmethod
    def from_numbers(cls, numbers: np.ndarray, dimensions: int) -> Spectrum:
        n, mean, values, vectors = np.split(numbers.copy(), np.cumsum([1, dimensions, dimensions]))
        return cls(int(n[0]), mean, values, vectors.reshape(dimensions, dimensions))


class Whitener(NamedTuple):
    """Mean, principal components (columns, the strongest first), their variances, and the variance in all."""

    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _part(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"numbers": [numbers.tobytes()]})


def _merged(parts: DataFrame, merge: Callable[[list[np.ndarray]], np.ndarray], name: str) -> np.ndarray:
    """The numbers of all parts merged into one, a few parts to a task at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = None
        for batch in batches:
            for numbers in batch.column("numbers"):
                part = np.frombuffer(numbers.as_py())
                merged = part if merged is None else merge([merged, part])
        if merged is not None:
            yield _part(merged)

    parts = stored(parts, name)
    while (n := parts.count()) > 1:
        parts = stored(parts.repartition(-(-n // MERGED_AT_ONCE)).mapInArrow(run, _PART), name)
    return np.frombuffer(parts.first()[0])


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitener | None:
    """The strongest principal components of the column `vector` (array<double>), fitted on all rows.

    All vectors must be finite and of one length.  Directions without variance are no
    components, so there may be fewer, and none if all vectors are equal; None for an empty table.
    """
    vectors = vectors.select("vector")
    sizes = vectors.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not sizes[0]:
        return None
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have between {sizes[0]} and {sizes[1]} dimensions; whiten those of one length at a time")
    dimensions = sizes[0]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, block, n = Spectrum.empty(dimensions), [], 0
        for batch in batches:
            block.append(_matrix(batch.column("vector")))
            n += block[-1].size
            if n >= BLOCK_VALUES:
                spectrum.add_vectors(np.concatenate(block))
                block, n = [], 0
        if n:
            spectrum.add_vectors(np.concatenate(block))
        if spectrum.n:
            yield _part(spectrum.to_numbers())

    def merge(numbers: list[np.ndarray]) -> np.ndarray:
        first, second = (Spectrum.from_numbers(n, dimensions) for n in numbers)
        first.merge(second)
        return first.to_numbers()

    spectrum = Spectrum.from_numbers(_merged(vectors.mapInArrow(build, _PART), merge, "spectra"), dimensions)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(dimensions), np.zeros((dimensions, dimensions))
        for batch in batches:
            projected = (_matrix(batch.column("vector")) - spectrum.mean) @ spectrum.vectors
            sums += projected.sum(axis=0)
            products += projected.T @ projected
        yield _part(np.concatenate([sums, products.ravel()]))

    totals = _merged(vectors.mapInArrow(project, _PART), sum, "projections") / spectrum.n
    rest, products = totals[:dimensions], totals[dimensions:].reshape(dimensions, dimensions)
    variances, turned = np.linalg.eigh(products - np.outer(rest, rest))
    strongest = np.argsort(-variances)[:components]
    strongest = strongest[variances[strongest] > 1e-12 * max(variances.sum(), 0)]
    return Whitener(spectrum.mean + spectrum.vectors @ rest, (spectrum.vectors @ turned)[:, strongest], variances[strongest], variances.sum())


def whiten(vectors: DataFrame, model: Whitener) -> DataFrame:
    """Every row of `vectors` (vector and any other columns) with whitened, an array with one number for each component.

    Vectors are those that the model was fitted on, or others of their length.  Rows keep their
    columns, but for one named whitened, which is replaced.
    """
    vectors = vectors.drop("whitened")
    scaled = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                projected = (_matrix(batch.column("vector")) - model.mean) @ scaled
                cuts = np.arange(len(projected) + 1, dtype=np.int32) * projected.shape[1]
                yield batch.append_column("whitened", pa.ListArray.from_arrays(cuts, projected.ravel()))

    return vectors.mapInArrow(run, T.StructType([*vectors.schema, T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of the column `whitened` and the identity."""
    at = [F.col("whitened")[i] for i in range(components)]
    found = whitened.agg(*[F.covar_pop(at[i], at[j]) - int(i == j) for i in range(components) for j in range(i + 1)]).first()
    return max(map(abs, found))
