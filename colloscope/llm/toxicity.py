"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the first letters of its words, hashed to a fixed
number of buckets.  The model adds a weight for each term present and, for each pair
of terms, the product of their factor vectors, so that it can learn combinations that
are toxic only together.  It is trained on a bounded sample of labelled texts; texts
are scored where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.text_arrays import NOT_ALPHANUMERIC, SpanHasher, byte_table, split_words, text_chunks

BUCKET_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7, 8)
# Terms whose pairs are counted by one matrix product.
PAIR_TILE = 1024
# Terms of the sample that are looked at together while training, so that no copy of all is made.
TERM_SLICE = 1 << 20
_LETTERS = byte_table(NOT_ALPHANUMERIC)


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every term, repeats included."""
    words = split_words(texts, _LETTERS)
    hashes = SpanHasher(words.data)
    rows, terms = [words.rows], [hashes(words.starts, words.ends)]
    for size in PREFIX_BYTES:
        long = words.ends - words.starts > size
        rows.append(words.rows[long])
        terms.append(hashes(words.starts[long], words.starts[long] + size))
    return np.concatenate(rows), (np.concatenate(terms) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """A trained factorization machine: `slots` gives each bucket's place among the terms it uses, or -1."""

    slots: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability, 0 to 1, that each text is toxic."""
        rows, buckets = _terms(texts)
        slots = self.slots[buckets]
        present = np.zeros((len(texts), len(self.weights)), np.float32)
        present[rows[slots >= 0], slots[slots >= 0]] = 1
        return _probability(_margin(present, self.bias, self.weights, self.factors)[0])


def _margin(present: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
    """The model's log-odds; `present` is 0 or 1, so it equals its own square."""
    sums = present @ factors
    return bias + present @ weights + 0.5 * ((sums**2).sum(1) - present @ (factors**2).sum(1)), sums


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit(present: np.ndarray, labels: np.ndarray, n_factors: int, steps: int, decay: float):
    """Full-batch Adam on the logistic loss with weight decay."""
    rng = np.random.default_rng(1)
    n, n_terms = present.shape
    params = [np.zeros(1, np.float32), np.zeros(n_terms, np.float32),
              rng.normal(0, 0.01, (n_terms, n_factors)).astype(np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        bias, weights, factors = params
        margin, sums = _margin(present, bias[0], weights, factors)
        error = ((_probability(margin) - labels) / n).astype(np.float32)
        by_term = present.T @ error
        gradients = [error.sum(keepdims=True), by_term + decay * weights,
                     present.T @ (error[:, None] * sums) - by_term[:, None] * factors + 10 * decay * factors]
        for p, g, m, v in zip(params, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return float(params[0][0]), params[1], params[2]


def train_toxicity(docs: DataFrame, labels: DataFrame, max_per_class: int = 4000, n_terms: int = 1024,
                   n_factors: int = 8, steps: int = 300, prior: float = 0.3, min_spread: float = 25.0) -> ToxicityModel:
    """Train on documents (doc_id, text) with labels (doc_id, toxic 0 or 1).

    At most `max_per_class` labelled documents of each class are used, drawn by a hash of
    their id.  The `n_terms` terms that separate the classes best (chi-squared on document
    counts, at least `min_spread`), alone or in a pair with any other term, enter the model;
    `prior` is the strength of the pull of its weights towards 0.  Rows with a null id or label are not used.  Without any
    labelled text the model gives every text 0.5; with one class it leans to that class.
    """
    drawn = None
    for toxic in (0, 1):
        chosen = (labels.where(F.col("toxic") == toxic).where("doc_id is not null")
                  .select("doc_id", F.lit(toxic).alias("toxic"))
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class))
        drawn = chosen if drawn is None else drawn.union(chosen)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("toxic", "text")

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, chunk in text_chunks(batch.column("text")):
                rows, buckets = _terms(chunk)
                pairs = np.unique(rows.astype(np.int64) << BUCKET_BITS | buckets)
                cuts = np.searchsorted(pairs, np.arange(len(chunk) + 1) << BUCKET_BITS)
                values = (pairs & ((1 << BUCKET_BITS) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(first, len(chunk)), pa.ListArray.from_arrays(cuts.astype(np.int32), values)],
                    names=["toxic", "terms"])

    sample = texts.mapInArrow(terms, "toxic int, terms array<int>").toArrow()
    toxic = sample.column("toxic").to_numpy().astype(np.float32)
    rows = np.repeat(np.arange(len(toxic), dtype=np.int32), pc.list_value_length(sample.column("terms")).to_numpy())
    buckets = (np.concatenate([c.flatten().to_numpy() for c in sample.column("terms").chunks])
               if len(rows) else np.zeros(0, np.int32))
    del sample
    return _model(rows, buckets, toxic, n_terms, min_spread, n_factors, steps, prior)


def _slices(rows: np.ndarray, buckets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for i in range(0, len(rows), TERM_SLICE):
        yield rows[i : i + TERM_SLICE], buckets[i : i + TERM_SLICE]


def _pair_spread(rows: np.ndarray, buckets: np.ndarray, toxic: np.ndarray, in_all: np.ndarray, in_toxic: np.ndarray,
                 min_spread: float) -> np.ndarray:
    """For each bucket, how far its best pair separates the classes beyond what both terms do by themselves.

    This is the likelihood ratio of the texts that hold both, against the nearest toxic share
    that the terms explain alone or added up, less an allowance for the number of pairs tried.
    Values under `min_spread` may be left at 0: terms in too few texts for more are not paired.
    """
    best, share = np.zeros(len(in_all)), float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return best
    # The most that a pair can reach if all texts of one class that hold the term hold the pair, and none of the other.
    in_toxic_only, in_clean_only = -2 * np.log(share), -2 * np.log(1 - share)
    reach = np.maximum(in_toxic * in_toxic_only, (in_all - in_toxic) * in_clean_only)
    allowance = 2 * np.log(max(1, (reach >= min_spread).sum()))
    needed = min_spread + allowance
    terms = np.flatnonzero(reach >= needed)
    places = np.full(len(in_all), -1, np.int32)
    places[terms] = np.arange(len(terms))
    # Toxic texts come first, so that both classes are parts of one table and not copies.
    position, n_toxic_texts = np.argsort(np.argsort(-toxic, kind="stable")), int((toxic == 1).sum())
    present = np.zeros((len(toxic), len(terms)), bool)
    for some_rows, some_buckets in _slices(rows, buckets):
        used = places[some_buckets] >= 0
        present[position[some_rows[used]], places[some_buckets[used]]] = True
    classes = present[:n_toxic_texts], present[n_toxic_texts:]
    alone = (in_toxic[terms] + share) / (in_all[terms] + 1)
    odds, base = np.log(alone / (1 - alone)), np.log(share / (1 - share))

    found = np.zeros(len(terms))
    for i in range(0, len(terms), PAIR_TILE):
        left = [c[:, i : i + PAIR_TILE].T.astype(np.float32) for c in classes]
        for j in range(i, len(terms), PAIR_TILE):
            toxic_both, clean_both = (a @ c[:, j : j + PAIR_TILE].astype(np.float32) for a, c in zip(left, classes))
            a, b = np.nonzero((toxic_both * in_toxic_only >= needed) | (clean_both * in_clean_only >= needed))
            n_toxic, n_clean = toxic_both[a, b].astype(float), clean_both[a, b].astype(float)
            a, b = a + i, b + j
            explained = np.stack([np.full(len(a), share), alone[a], alone[b], _probability(odds[a] + odds[b] - base)])
            actual = n_toxic / (n_toxic + n_clean)
            nearest = np.clip(actual, explained.min(axis=0), explained.max(axis=0))
            ratio = 2 * (n_toxic * np.log(np.maximum(actual, 1e-12) / nearest)
                         + n_clean * np.log(np.maximum(1 - actual, 1e-12) / (1 - nearest)))
            np.maximum.at(found, a, ratio)
            np.maximum.at(found, b, ratio)
    best[terms] = np.maximum(found - allowance, 0)
    return best


def _model(rows, buckets, toxic, n_terms, min_spread, n_factors, steps, prior) -> ToxicityModel:
    slots = np.full(1 << BUCKET_BITS, -1, np.int16)
    n = max(1, len(toxic))
    in_all, in_toxic = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS)
    for some_rows, some_buckets in _slices(rows, buckets):
        in_all += np.bincount(some_buckets, minlength=1 << BUCKET_BITS)
        in_toxic += np.bincount(some_buckets, weights=toxic[some_rows], minlength=1 << BUCKET_BITS)
    share = toxic.mean() if len(toxic) else 0.5
    expected = in_all * share
    spread = (in_toxic - expected) ** 2 / np.maximum(expected * (1 - share) * (1 - in_all / (n + 1)), 1e-9)
    spread[in_all < 3] = 0
    spread = np.maximum(spread, _pair_spread(rows, buckets, toxic, in_all, in_toxic, min_spread))
    best = np.argsort(-spread, kind="stable")[:n_terms]
    best = best[spread[best] >= min_spread]
    slots[best] = np.arange(len(best))
    if not len(toxic):
        return ToxicityModel(slots, 0.0, np.zeros(0, np.float32), np.zeros((0, n_factors), np.float32))
    present = np.zeros((len(toxic), len(best)), np.float32)
    for some_rows, some_buckets in _slices(rows, buckets):
        used = slots[some_buckets] >= 0
        present[some_rows[used], slots[some_buckets[used]]] = 1
    return ToxicityModel(slots, *_fit(present, toxic, n_factors, steps, prior / n))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Every row of `docs` with one more column: the probability that its text is toxic.

    A null or empty text has no terms and gets the model's base rate.  A column of that name
    is replaced.  Rows, repeated ones too, stay as they are.
    """
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [shared.value.score(chunk) for _, chunk in text_chunks(texts)]
        return pa.array(np.concatenate([*scores, []]), pa.float64())

    return docs.withColumn(column, score("text"))
