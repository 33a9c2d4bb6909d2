"""Prepares a corpus for training: from raw documents to packed sequences, stage by stage.

Every stage reads what the one before it wrote, so that a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.llm.exact_dedup import drop_exact_duplicates
from colloscope.llm.mixing import is_sampled, mixture_probabilities
from colloscope.llm.ngram_jaccard import drop_near_duplicates
from colloscope.llm.packing import pack_documents
from colloscope.llm.queries import TOXIC_FROM, in_fold, read_table
from colloscope.llm.tables import stored
from colloscope.llm.toxicity import score_toxicity, train_toxicity


# Whole texts differ much in length, so batches of them for Python are bounded by bytes and not by rows alone.
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """From now on, texts of this session reach Python in batches of about BATCH_BYTES, unless it sets another size.

    A batch lies in the memory of the executor and of its Python worker at once.  Spark reads the
    setting when a stage's result is written, so it has to outlast the stage's function.
    """
    if spark.conf.get(BATCH_CONF, None) is None:
        spark.conf.set(BATCH_CONF, str(BATCH_BYTES))


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not score as toxic."""
    bound_batches(spark)
    labels = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 3, 1))
    # The whole row travels as one column, so that no name of its own is replaced.
    rows = docs.select("text", F.struct("*").alias("document"))
    scored = score_toxicity(rows, train_toxicity(docs, labels), "toxicity")
    return scored.where(F.col("toxicity") < TOXIC_FROM).select("document.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh less."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("document"))
    return mixture_probabilities(rows).where(is_sampled()).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    # The workers still hold memory of the stages before, so fewer words are remembered.
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", cached_words=400_000)


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
