"""The corpus operators over whole tables: each function takes (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.llm.chat_format import format_chats, read_back
from colloscope.llm.exact_dedup import exact_duplicates
from colloscope.llm.language_id import identify_languages, train_languages
from colloscope.llm.licenses import scan_licenses
from colloscope.llm.line_dedup import remove_boilerplate
from colloscope.llm.mixing import is_sampled, mixture_probabilities
from colloscope.llm.packing import pack_documents
from colloscope.llm.periodic_runs import collapse_periodic_runs
from colloscope.llm.repeated_passages import remove_repeated_passages
from colloscope.llm.tables import stored
from colloscope.llm.top_k_search import top_k_search
from colloscope.llm.toxicity import score_toxicity, train_toxicity
from colloscope.llm.whitening import fit_whitening, identity_error, whiten

# Texts with this score or a higher one count as toxic.
TOXIC_FROM = 0.7


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to one of several folds dealt by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity; a third of the labels is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 3, 1)
    model = train_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find license notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with an equal text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = train_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens of the word tokenizer."""
    return pack_documents(read_table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k_search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def mixture_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its sampling probability in a flatter mixture, and whether it is drawn."""
    docs = mixture_probabilities(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "source", "lang", "topic", "n_tokens", "sample_probability", is_sampled().alias("sampled"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that stand in ten sources or more."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What a trainer reads of each conversation in the formatted tree, as counts and checksums."""
    turns = F.col("turns")
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    spoken = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter(turns, lambda t: t["trained"]), lambda t: t["text"]), "")
    return read_back(format_chats(conversations)).select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), digest(spoken).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), digest(trained).alias("loss_sha256"),
        F.aggregate(turns, F.lit(0).cast("long"), lambda total, t: total + t["length"]).alias("formatted_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document its longest periodic run, and checksums of all its runs and of its collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    digest = lambda column: F.sha2(column.cast("binary"), 256)
    return collapse_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", (-F.col("longest.length")).alias("length"), "longest.period",
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        digest(F.array_join(F.transform("runs", line), "")).alias("runs_sha256"), digest(F.col("collapsed")).alias("collapsed_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the number of words that earlier documents hold in a row too, and a checksum of the others."""
    cleaned = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, r: total + r["length"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """All embeddings, as whole numbers of 1/1024, whitened: one row for each vector and component."""
    # Components that are not finite become null before any arithmetic, which would overflow.
    finite = lambda x: F.when(F.abs(x) < float("inf"), x.cast("double"))
    scaled = F.transform("embedding", lambda x: F.floor(1024 * finite(x)) + 100_000)
    vectors = (read_table(spark, tables_dir, "embeddings").select("vec_id", scaled.alias("x"))
               .where((F.size("x") > 0) & F.forall("x", lambda x: x.isNotNull())))
    doubles = F.col("x").cast("array<double>").alias("vector")
    model = fit_whitening(vectors.select(doubles), components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    sums = vectors.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    n, total = F.lit(sums[0].n), F.array(*[F.lit(row["sum"]) for row in sums])
    squares = F.zip_with("x", total, lambda x, s: (n * x - s) * (n * x - s))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, b: a + b).alias("deviation")
    # Stored, as the error is measured on the very rows that are returned.
    whitened = stored(whiten(vectors.select("vec_id", deviation, doubles), model).drop("vector"), "whitened")
    error = identity_error(whitened, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), n.cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))
