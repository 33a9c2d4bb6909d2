"""Samples a corpus so that its sources, languages and topics have target shares of the tokens.

Iterative proportional fitting rakes the tokens drawn from all (source, language, topic) cells:
each margin's values in turn get the factor that brings them to their share.  The product of a
cell's three factors is the probability with which its documents are drawn, at most 1.  Where a
value has too few tokens for its share, the whole sample gets smaller until all shares can be met.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored

MARGINS = ("source", "lang", "topic")
_NONE = "(none)"
# A sample that cannot have its shares is tried anew at this part of its size, so many times.
SHRINK, ROUNDS = 0.9, 40


def word_hashing() -> HashingTF:
    """Counts the words of a text by their hashes (words: array<string>, none empty)."""
    return HashingTF(inputCol="words", outputCol="counts", numFeatures=1 << 10)


def learn_topics(texts: DataFrame, topics: int, seed: int = 1) -> PipelineModel:
    """Topics as clusters of the weighted words of all rows (words, or the counts that `word_hashing` made of them)."""
    hashing = word_hashing()
    # Every pass of the clustering reads the counts, so the words are hashed once.
    counts = texts if "counts" in texts.columns else stored(hashing.transform(texts).select("counts"), "mixture-words")
    learned = Pipeline(stages=[
        IDF(inputCol="counts", outputCol="weights"), Normalizer(inputCol="weights", outputCol="features"),
        BisectingKMeans(k=topics, seed=seed, predictionCol="cluster"),
    ]).fit(counts)
    return PipelineModel([hashing, *learned.stages])


def flattened(shares: np.ndarray, power: float) -> np.ndarray:
    """Shares in which the largest are lowered towards shares**power, and the others keep their proportions."""
    wanted = shares**power
    lowered = np.minimum(shares, wanted / wanted.sum())
    return lowered / lowered.sum()


def calibrate(cells: pd.DataFrame, shares: dict[str, pd.Series], budget: float = 1.0,
              steps: int = 30, tolerance: float = 1e-3) -> np.ndarray:
    """The probability of each row of `cells` (a column for each margin, n_tokens) at which the drawn tokens have the shares.

    Many tokens are drawn, but at most the share `budget` of all.  A larger sample may exist, but only
    with next to nothing drawn from some cells: fitting it takes more than `steps` steps, so the sample gets
    smaller until they suffice.  Targets that contradict each other are met as nearly as the last of them allows.
    """
    tokens = cells["n_tokens"].to_numpy(float) / cells["n_tokens"].sum()
    codes = {m: s.index.get_indexer(cells[m]) for m, s in shares.items()}
    wanted = {m: s.to_numpy(float) / s.sum() for m, s in shares.items()}

    def drawn(margin: str, factors: dict[str, np.ndarray]) -> np.ndarray:
        rates = np.minimum(1, math.prod(factors[m][codes[m]] for m in codes))
        return np.bincount(codes[margin], tokens * rates, len(wanted[margin]))

    whole = {m: np.ones(len(w)) for m, w in wanted.items()}
    largest = min(budget, *(np.min(drawn(m, whole)[w > 0] / w[w > 0]) for m, w in wanted.items()))
    first = None
    for size in largest * SHRINK ** np.arange(ROUNDS):
        factors = {m: f.copy() for m, f in whole.items()}
        for _ in range(steps):
            for margin, share in wanted.items():
                found = drawn(margin, factors)
                factors[margin] *= np.divide(size * share, found, out=np.zeros_like(share), where=found > 0)
            error = max(np.abs(drawn(m, factors) - size * w).max() / size for m, w in wanted.items())
            if error < tolerance:
                break
        rates = np.minimum(1, math.prod(factors[m][codes[m]] for m in codes))
        if error < tolerance:
            return rates
        first = rates if first is None else first
    return first


def _calibrate_table(cells: DataFrame, targets: dict[str, dict[str, float]], flatten: float, budget: float,
                     steps: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """What `calibrate` does, for a table of cells of any size: the cells with their sample_probability."""
    spark, total = cells.sparkSession, float(cells.agg(F.sum("n_tokens")).first()[0])
    tables, size = {}, budget
    for margin in MARGINS:
        values = cells.groupBy(margin).agg((F.sum("n_tokens") / total).alias("actual"))
        if margin in targets:
            given = spark.createDataFrame([(v, float(s)) for v, s in targets[margin].items()], f"{margin} string, share double")
            values = values.join(given, margin, "left").na.fill(0.0, ["share"])
        else:
            whole = values.agg(F.sum(F.pow("actual", F.lit(flatten)))).first()[0]
            values = values.withColumn("share", F.least("actual", F.pow("actual", F.lit(flatten)) / whole))
        values = stored(values, "mixture-targets")
        values = values.withColumn("share", F.col("share") / values.agg(F.sum("share")).first()[0]).withColumn("factor", F.lit(1.0))
        size = min(size, values.where("share > 0").agg(F.min(F.col("actual") / F.col("share"))).first()[0])
        tables[margin] = values

    def rated(factors: dict[str, DataFrame]) -> DataFrame:
        table, rate = cells, F.lit(1.0)
        for margin in MARGINS:
            table = table.join(factors[margin].select(margin, F.col("factor").alias(f"{margin}_factor")), margin)
            rate = rate * F.col(f"{margin}_factor")
        return table.select(*MARGINS, "n_tokens", F.least(F.lit(1.0), rate).alias("sample_probability"))

    first = None
    for size in [size * SHRINK**i for i in range(ROUNDS)]:
        factors = dict(tables)
        for _ in range(steps):
            error = 0.0
            for margin in MARGINS:
                found = rated(factors).groupBy(margin).agg(F.sum(F.col("n_tokens") * F.col("sample_probability") / total).alias("found"))
                change = F.when(F.col("found") > 0, F.col("share") * size / F.col("found")).otherwise(0.0)
                factors[margin] = stored(factors[margin].join(found.withColumnRenamed(margin, "value"), F.col(margin) == F.col("value")).select(
                    margin, "share", (F.col("factor") * change).alias("factor"), F.abs(F.col("found") / size - F.col("share")).alias("error")), "mixture-factors")
                error = max(error, factors[margin].agg(F.max("error")).first()[0])
                factors[margin] = factors[margin].drop("error")
            if error < tolerance:
                return rated(factors)
        first = first or rated(factors)
    return first


def mixture_probabilities(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, flatten: float = 0.7,
                          budget: float = 1.0, topics: int = 16, driver_cells: int = 100_000) -> DataFrame:
    """Every row of `docs` (text, source, lang) with topic, n_tokens and sample_probability.

    `targets` gives the wanted share of the drawn tokens for each value of a margin; values without
    one get none.  A margin without targets is flattened: its largest values are lowered
    towards their share to the power `flatten`.  The drawn tokens have these shares on average; they
    are as many as that allows, and at most the share `budget` of all.  So a corpus that has its
    target shares is kept whole.  Topics are `topics` clusters of words, learned from all
    texts.  Up to `driver_cells` combinations of values are fitted on the driver, more as
    tables, by the same rule.  Null is a value of its own, named (none).  Tokens are white-space-separated
    words; a text without any counts as one.  Columns of these names are replaced, rows stay as they
    are, and an empty table stays empty.
    """
    targets = targets or {}
    names = [c for c in docs.columns if c not in ("topic", "n_tokens", "sample_probability")]
    n_tokens = F.greatest(F.lit(1), F.size(F.array_remove("words", ""))).cast("long")
    # The whole row travels as one column, so that no name of its own is in the way.
    rows = docs.select(F.struct(*names).alias("row"), F.split(F.coalesce("text", F.lit("")), r"\s+").alias("words"),
                       *[F.coalesce(F.col(m).cast("string"), F.lit(_NONE)).alias(m) for m in MARGINS[:2]])
    if docs.isEmpty():
        return rows.select("row.*", F.lit("").alias("topic"), F.lit(1).cast("long").alias("n_tokens"), F.lit(1.0).alias("sample_probability"))
    # Stored, as hashing the words takes longest, and learning, counting and drawing all need it.
    rows = stored(word_hashing().transform(rows).select("row", *MARGINS[:2], n_tokens.alias("n_tokens"), "counts"), "mixture-words")
    clusters = PipelineModel(learn_topics(rows.select("counts"), topics).stages[1:])
    rows = clusters.transform(rows).select("row", *MARGINS[:2], F.concat(F.lit("topic "), F.col("cluster").cast("string")).alias("topic"), "n_tokens")
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n_tokens")), "mixture-cells")
    if cells.count() <= driver_cells:
        found = cells.toPandas()
        shares = {}
        for margin in MARGINS:
            actual = found.groupby(margin)["n_tokens"].sum() / found["n_tokens"].sum()
            given = pd.Series(targets.get(margin, {}), dtype=float).reindex(actual.index).fillna(0.0)
            shares[margin] = given if margin in targets else pd.Series(flattened(actual.to_numpy(), flatten), actual.index)
        found["sample_probability"] = calibrate(found, shares, budget)
        rates = F.broadcast(docs.sparkSession.createDataFrame(found.drop(columns="n_tokens")))
    else:
        rates = stored(_calibrate_table(cells, targets, flatten, budget).drop("n_tokens"), "mixture-rates")
    return rows.join(rates, list(MARGINS), "left").select("row.*", "topic", "n_tokens", "sample_probability")


def is_sampled(seed: int = 0) -> Column:
    """Whether a row is drawn: decided by a hash of its doc_id and text, so equal on every run."""
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    return draw < F.col("sample_probability")
