"""Every corpus query and the whole pipeline over small invented tables, against plain searches."""

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from colloscope.llm import queries

DOCS = "doc_id long, text string, lang string, source string, kept string, topic string, score string"
SHARED = " ".join(f"shared{i}" for i in range(40))


def _documents():
    """Invented prose with copies, near copies, a passage that several texts hold, odd texts and one long one."""
    draw = random.Random(7)
    words = {lang: [f"{stem}{i}" for i in range(60)] for lang, stem in (("en", "walk"), ("de", "über"))}
    texts = []
    for i in range(60):
        lang = ("en", "de")[i % 2]
        texts.append((" ".join(draw.choices(words[lang], k=draw.randint(5, 80))) + (" vile scum" if i % 5 == 0 else ""), lang))
    texts += [texts[3], texts[3], (texts[10][0] + " end", "en"), (f"{texts[4][0]} {SHARED}", "en"), (f"{texts[6][0]} {SHARED} x", None),
              (None, None), ("", "en"), (" \t\n", "de"), ("one two", "en"), ("One TWO", "en"), ("1 2 3", None),
              (" ".join(draw.choices(words["en"], k=30_000)), "en"),
              ("Under the MIT license; not under the mit licenses. CC-BY-NC, cc by nc", "en")]
    return [(i, text, lang, f"s{i % 3}" if i % 7 else None, "own", "own", "own") for i, (text, lang) in enumerate(texts)]


ROWS = _documents()
WORDS = {doc_id: re.findall(r"[^\x20\x09-\x0D]+", text or "") for doc_id, text, *_ in ROWS}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, draw = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(5)
    spark.createDataFrame(ROWS, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("vile" in (text or ""))) for i, text, *_ in ROWS if i % 9]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    vectors = [(i, [float(np.float32(x)) for x in draw.normal(size=12)]) for i in range(120)]
    vectors += [(120, None), (121, [math.nan] * 12), (122, [None] * 12), (123, [math.inf] * 12), (124, vectors[7][1]), (150, vectors[7][1])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _by_id(found):
    rows = {row.doc_id: row for row in found.collect()}
    assert sorted(rows) == [row[0] for row in ROWS] and found.count() == len(ROWS)
    return rows


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_toxicity_holds_out_a_third_and_marks_from_the_threshold(spark, tables):
    rows = _by_id(queries.toxicity_scores(spark, tables))
    for doc_id, row in rows.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)
    assert all(row.predicted == ("vile" in (text or "")) for (_, text, *_), row in zip(ROWS, map(rows.get, sorted(rows))) if len(text or "") > 20)


def test_languages_hold_out_a_fifth(spark, tables):
    rows = _by_id(queries.document_languages(spark, tables))
    for doc_id, text, lang, *_ in ROWS:
        assert rows[doc_id].held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert (rows[doc_id].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        if doc_id < 60:
            assert rows[doc_id].lang_pred == lang


def test_exact_copies_equal_a_search(spark, tables):
    rows = _by_id(queries.exact_copies(spark, tables))
    for doc_id, text, *_ in ROWS:
        copies = [other for other, same, *_ in ROWS if (same or "") == (text or "")]
        assert (rows[doc_id].keep_id, rows[doc_id].group_size, rows[doc_id].kept) == (max(copies), len(copies), doc_id == max(copies))
        assert rows[doc_id].text_sha256 == _digest(text or "")


def test_repeats_equal_a_search(spark, tables):
    rows, first = _by_id(queries.documents_without_repeats(spark, tables)), {}
    for doc_id, words in WORDS.items():
        windows = [tuple(words[i : i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, window in enumerate(windows) if first.get(window, doc_id) < doc_id for j in range(13)}
        for window in windows:
            first.setdefault(window, doc_id)
        kept = " ".join(word for i, word in enumerate(words) if i not in gone)
        assert (rows[doc_id].n_words, rows[doc_id].n_removed, rows[doc_id].kept_sha256) == (len(words), len(gone), _digest(kept))


def test_license_phrases_equal_a_search(spark, tables):
    rows = _by_id(queries.license_scan(spark, tables))
    assert all(row.n_base == 0 and row.base_labels == "" for doc_id, row in rows.items() if doc_id != ROWS[-1][0])
    found = rows[ROWS[-1][0]]
    assert (found.n_words, found.n_base, found.first_word, found.last_word, found.base_labels) == (15, 3, 0, 12, "cc-by-nc,mit")


def test_packed_sequences_are_gapless_and_hold_every_document(spark, tables):
    pieces, places = {}, {}
    for row in queries.packed_documents(spark, tables).collect():
        pieces.setdefault(row.doc_id, []).append((row.piece, row.start, row.length))
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert set(pieces) == {row[0] for row in ROWS}
    for parts, at in [(sorted((start, length) for _, start, length in p), "document") for p in pieces.values()] + [(sorted(p), "sequence") for p in places.values()]:
        assert [start for start, _ in parts] == [sum(length for _, length in parts[:i]) for i in range(len(parts))]
        assert at == "document" or sum(length for _, length in parts) <= 4096
    total = sum(length for parts in places.values() for _, length in parts)
    assert len(places) == math.ceil(total / 4096)


def _finite_vectors(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    return {r.vec_id: np.array(r.embedding) for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}


def test_nearest_vectors_equal_all_products(spark, tables):
    vectors = {i: np.floor(256 * v).astype(int) for i, v in _finite_vectors(spark, tables).items()}
    expected = []
    for query in (0, 50, 100, 150):
        best = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)[:5]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, tables).collect())) == expected


def test_whitened_embeddings_equal_an_exact_decomposition(spark, tables):
    vectors = {i: np.floor(1024 * v) + 100_000 for i, v in _finite_vectors(spark, tables).items()}
    rows = queries.whitened_embeddings(spark, tables).collect()
    x = np.stack(list(vectors.values()))
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 8 * len(vectors) and {row.vec_id for row in rows} == set(vectors)
    for row in rows:
        exact = (vectors[row.vec_id] - x.mean(axis=0)) @ directions[:, -row.component] / math.sqrt(values[-row.component])
        assert abs(row.whitened) == pytest.approx(abs(exact), abs=1e-6)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-4) and row.identity_error < 1e-4


def test_mixture_and_boilerplate_keep_a_row_for_each_document(spark, tables):
    assert all(0 <= row.sample_probability <= 1 for row in _by_id(queries.mixture_sample(spark, tables)).values())
    _by_id(queries.documents_without_boilerplate(spark, tables))


def test_pipeline_packs_clean_documents_once(spark, tables):
    packed = {row.doc_id for row in corpus_pipeline.run(spark, tables).collect()}
    toxic = {i for i, text, *_ in ROWS if "vile" in (text or "")}
    assert packed and not packed & toxic
    assert len(packed & {3, 60, 61}) <= 1 and packed <= {row[0] for row in ROWS}
