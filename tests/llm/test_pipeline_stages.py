"""The filtering stages keep every column of a document, whatever its name."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import BATCH_BYTES, BATCH_CONF, drop_copies, drop_near_copies, mix_sources, reject_toxic

EXTRA = ["toxicity", "topic", "n_tokens", "sample_probability", "dropped_id", "marked_id", "kept", "cell_lang", "document"]


@pytest.fixture
def tables(spark, tmp_path):
    """Invented documents whose extra columns bear names that the stages use themselves."""
    names = ["doc_id long", "text string", "lang string", "source string", *[f"{name} string" for name in EXTRA]]
    texts = [None, "", "one two three four five six seven", "one two three four five six seven", "a quiet walk by the sea"]
    rows = [(i, text, None if i == 2 else "en", "web", *["own"] * len(EXTRA)) for i, text in enumerate(texts)]
    spark.createDataFrame([(1, 0), (4, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return spark.createDataFrame(rows, ", ".join(names)), str(tmp_path)


@pytest.mark.parametrize("stage", [reject_toxic, drop_copies, drop_near_copies, mix_sources])
def test_stages_keep_columns_whose_names_they_use(spark, tables, stage):
    docs, folder = tables
    kept = stage(spark, docs, folder)
    assert kept.columns == docs.columns
    assert all(row[name] == "own" for row in kept.collect() for name in EXTRA)
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_copies_leave_one_document_each(spark, tables):
    docs, folder = tables
    assert sorted(row.doc_id for row in drop_copies(spark, docs, folder).collect()) == [1, 3, 4]


def test_texts_reach_python_in_small_batches(spark, tables):
    docs, folder = tables
    long_texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("word "), 100_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    try:
        reject_toxic(spark, docs, folder)
        read = [row.size for row in long_texts.mapInArrow(sizes, "size long").collect()]
    finally:
        spark.conf.unset(BATCH_CONF)
    assert sum(read) >= 40 * 500_000
    assert max(read) < 2 * BATCH_BYTES
