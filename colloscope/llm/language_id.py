"""The languages of a text as a mixture, inferred by expectation-maximisation.

Each language is a distribution over hashed letter trigrams, counted over all training
texts.  A word's likelihood in a language is the product of its trigrams'.  For each text,
expectation-maximisation finds the proportions of the languages that make its words likeliest.
Starting from its best single language, the next language joins while the gain in
log-likelihood exceeds a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.text_arrays import Words, byte_table, split_words, text_chunks

BUCKET_BITS = 16
UNDETERMINED = "und"
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the three bytes around each byte of each word, and where each word begins among them."""
    data = words.data.astype(np.uint32)
    inside = np.flatnonzero(data)
    before = np.where(inside > 0, data[inside - 1], 0)
    codes = before << 16 | data[inside] << 8 | data[inside + 1]
    lengths = words.ends - words.starts
    return codes * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS), np.cumsum(lengths) - lengths


@dataclass
class LanguageModel:
    """Log-probabilities of trigram buckets (rows) in each language (columns)."""

    languages: list[str]
    log_probs: np.ndarray

    def infer(self, texts: list[bytes], steps: int = 8, penalty: float = 2.0) -> np.ndarray:
        """For each text the proportion of each language; all 0 without words."""
        words = split_words(texts, _LETTERS)
        n_words = np.bincount(words.rows, minlength=len(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        if not len(words.rows) or not self.languages:
            return shares
        buckets, begins = _trigrams(words)
        logs = np.add.reduceat(self.log_probs[buckets], begins, axis=0)
        top = logs.max(axis=1, keepdims=True)
        likelihood = np.exp(logs - top)
        texts_with_words = np.flatnonzero(n_words)
        firsts = np.searchsorted(words.rows, texts_with_words)

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Proportions within each text's allowed languages, and the log-likelihood."""
            share = allowed / allowed.sum(axis=1, keepdims=True)
            counts = n_words[texts_with_words]
            for _ in range(steps):
                joint = likelihood * np.repeat(share, counts, axis=0) + 1e-300
                joint /= joint.sum(axis=1, keepdims=True)
                share = np.add.reduceat(joint, firsts, axis=0) / counts[:, None] * allowed
                share /= share.sum(axis=1, keepdims=True)
            mixed = np.log((likelihood * np.repeat(share, counts, axis=0)).sum(axis=1) + 1e-300)
            return share, np.add.reduceat(mixed, firsts)

        every, _ = fit(np.ones((len(firsts), len(self.languages))))
        order = np.argsort(-every, axis=1, kind="stable")
        chosen = np.zeros_like(every)
        best_fit = None
        growing = np.ones(len(firsts), bool)
        for size in range(len(self.languages)):
            allowed = chosen.copy()
            allowed[np.arange(len(firsts)), order[:, size]] = 1
            share, value = fit(allowed)
            value = value - penalty * size * np.log(n_words[texts_with_words] + 1)
            if best_fit is None:
                best, best_fit = share, value
            else:
                growing &= value > best_fit
                best[growing], best_fit[growing] = share[growing], value[growing]
            chosen[growing] = allowed[growing]
            if not growing.any():
                break
        shares[texts_with_words] = best
        return shares


def train_languages(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of all texts of `docs` (text, lang) by language.

    Rows with a null lang or text are not used.  What reaches the driver is at most
    2^BUCKET_BITS counts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for first, texts in text_chunks(batch.column("text")):
                words = split_words(texts, _LETTERS)
                if not len(words.rows):
                    continue
                buckets, _ = _trigrams(words)
                rows = np.repeat(words.rows, words.ends - words.starts)
                of_row = langs[first : first + len(texts)]
                for lang in set(of_row):
                    counts = np.bincount(buckets[(of_row == lang)[rows]], minlength=1 << BUCKET_BITS)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found), pa.array(counts[found])],
                                             names=["lang", "bucket", "n"])

    counted = (docs.where("lang is not null and text is not null").select("lang", "text")
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.full((1 << BUCKET_BITS, len(languages)), smoothing)
    counts[counted["bucket"].to_numpy(np.int64), pd.Categorical(counted["lang"], languages).codes] += counted["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Every row of `docs` with three more columns: languages, lang_pred and score.

    lang_pred is the language with the largest proportion, score that proportion, and
    languages an array of all chosen languages with their proportions, largest first.  A text
    that is null or has no letter gets `und`, 0 and an empty array.  Columns of these names
    are replaced; rows stay as they are, repeated ones too.  Ties go to the first language
    by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<lang:string,share:double>>")
    def infer(texts: pa.Array) -> pa.Array:
        names, found = shared.value.languages, []
        for _, chunk in text_chunks(texts):
            for share in shared.value.infer(chunk):
                order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                found.append([{"lang": names[i], "share": min(1.0, share[i])} for i in order])
        return pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))

    # Signs beyond ASCII are part of words, so a text of nothing but such signs is told apart here.
    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    first = F.get("languages", F.lit(0))
    return docs.withColumn("languages", infer(lettered)).withColumns({
        "lang_pred": F.coalesce(first["lang"], F.lit(UNDETERMINED)), "score": F.coalesce(first["share"], F.lit(0.0))})
