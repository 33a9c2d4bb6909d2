import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from colloscope.llm.packing import best_fit, pack_documents
from colloscope.llm.top_k_search import top_k_search


def test_best_fit_fills_bins():
    bins, offsets = best_fit(np.array([6, 5, 5, 4]), 10)
    assert len(set(bins)) == 2 and sorted(offsets) == [0, 0, 5, 6]


def test_packed_ids_are_the_tokenizers(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    draw = random.Random(5)
    parts = ["Hello,", "it's", "WORLD.", "caf\u00e9,", "e\u0301a", "\u03a3\u0391\u03a3", "a\u00a0b", "x\x1cy", "...", "?!.", "42", "<|endoftext|>", "\u4f60\u597d.", "word,word", "\n\n"]
    texts = [(i, " ".join(draw.choices(parts, k=draw.randrange(90)))) for i in range(60)] + [(60, None), (61, ""), (1, "again")]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), path, capacity=64, per_task=5).collect()
    expected, tokenizer = [], Tokenizer.from_file(path)
    for i, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(i, j, s, len(ids[s : s + 64]), zlib.crc32(ids[s : s + 64].tobytes())) for j, s in enumerate(range(0, len(ids), 64))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(120, 6)).round(1).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = list(enumerate(vectors)) + [(200, None), (210, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (220, [float("nan")] * 6), (230, [float("inf")] * 6), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in top_k_search(table, F.col("vec_id") % 10 == 0, block_rows=5).orderBy("query_id", "rank").collect()]
    whole = np.floor(np.array(vectors) * 256).astype(int)
    expected = []
    for query in range(0, 120, 10):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:5]
        expected += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(best)]
    assert found == expected
    assert top_k_search(table.where("vec_id < 2"), F.col("vec_id") == 0).count() == 1
    assert top_k_search(table.where("false"), F.lit(True)).count() == 0


def test_search_among_vectors_of_equal_length(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (4, [1.0, 0.0, 9.0]), (5, [1.0, 0.0, 1.0]), (6, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k_search(table, F.col("vec_id").isin(1, 4, 6), scale=1).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in found] == [(1, 1, 3, 3), (1, 2, 2, 2), (4, 1, 5, 10)]
