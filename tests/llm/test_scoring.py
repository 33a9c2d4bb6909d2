"""Texts here are made up for the tests."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from colloscope.llm.language_id import identify_languages, train_languages
from colloscope.llm.license_texts import LICENSE_TEXTS
from colloscope.llm.licenses import NOTICES, PHRASES, K, scan_licenses
from colloscope.llm.mixing import calibrate, is_sampled, learn_topics, mixture_probabilities
from colloscope.llm.toxicity import score_toxicity, train_toxicity

CLEAN = [f"word{i}" for i in range(300)]


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choices(CLEAN, k=40) + (["blockhead,"] if i % 4 == 0 else [])), "old") for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = train_toxicity(table, labels)
    scored = score_toxicity(table, model).where("doc_id >= 200").collect()
    assert all((r.toxicity >= 0.7) == (r.doc_id % 4 == 0) for r in scored)
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (3, "x " * 100_000)], "doc_id long, text string")
    assert all(0 <= r.toxicity < 0.7 for r in score_toxicity(odd, model).collect())
    untrained = train_toxicity(table, labels.where("false"))
    assert {r.toxicity for r in score_toxicity(odd, untrained).collect()} == {0.5}
    assert score_toxicity(odd.where("false"), model).count() == 0


def test_words_that_are_toxic_only_together(spark):
    draw = random.Random(6)
    # Each of the two words stands in a tenth of the toxic and a tenth of the clean texts.
    kinds = [["lantern", "herring"], *[["blockhead"]] * 9, ["lantern"], ["herring"], *[[]] * 8]
    docs = [(i, " ".join(draw.sample(draw.choices(CLEAN, k=30) + kinds[i % 20], k=30 + len(kinds[i % 20])))) for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 < 10)) for i in range(2000)], "doc_id long, toxic int")
    scored = score_toxicity(table, train_toxicity(table, labels)).where("doc_id >= 2000").collect()
    wrong = [r.doc_id % 20 for r in scored if (r.toxicity >= 0.7) != (r.doc_id % 20 < 10)]
    assert not wrong


def test_languages_of_pure_mixed_and_odd_texts(spark):
    french, german = "le chat est dans la maison avec les enfants", "der hund ist nicht auf der strasse mit kindern"
    train = spark.createDataFrame([(french, "fr"), (german, "de"), ("zzz", None), (None, "fr")], "text string, lang string")
    model = train_languages(train)
    texts = [(1, "les chats dans la maison"), (2, "die hunde auf der strasse"), (3, None), (4, "12 !"), (5, f"{french} {german} " * 5),
             (6, "\u2026 \u2013 12 \u20ac"), (7, "\u00e9")]
    rows = {r.doc_id: r for r in identify_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [rows[i].lang_pred for i in range(1, 5)] == ["fr", "de", "und", "und"]
    assert rows[3].score == 0 and rows[3].languages == []
    assert rows[6].lang_pred == "und" and rows[7].lang_pred in ("de", "fr")
    assert {x.lang for x in rows[5].languages} == {"fr", "de"}
    assert sum(x.share for x in rows[5].languages) == pytest.approx(1)


def test_license_places_labels_and_altered_notices(spark):
    altered = "Redistribution and use, in all source and binary forms with or without any modification, are permitted"
    texts = [(1, "x Under the MIT License. under the mit license"), (2, altered), (3, None), (4, "cc by"), (5, "CC-BY-NC"), (5, "CC-BY-NC")]
    found = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
                   for r in scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert found[0] == (1, 9, 2, 1, 5, "mit", "mit")
    assert found[1][2:] == (0, None, None, "", "bsd")
    assert [f[1:3] for f in found[2:4]] == [(0, 0), (2, 0)]
    assert found[4:] == [(5, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc")] * 2
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("budget", [1.0, 0.3])
def test_drawn_tokens_have_all_target_shares(budget):
    draw = np.random.default_rng(3)
    cells = pd.MultiIndex.from_product([list("abcd"), list("xyz"), list("12")], names=["source", "lang", "topic"]).to_frame(index=False)
    cells["n_tokens"] = draw.integers(1, 100, len(cells)) ** 2
    shares = {"source": pd.Series({"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}), "lang": pd.Series({"x": 0.5, "y": 0.3, "z": 0.2}),
              "topic": pd.Series({"1": 0.5, "2": 0.5})}
    rates = calibrate(cells, shares, budget)
    drawn = cells["n_tokens"] * rates
    assert 0 < rates.min() and rates.max() <= 1 and drawn.sum() <= budget * cells["n_tokens"].sum() * 1.001
    for margin, share in shares.items():
        assert np.allclose(drawn.groupby(cells[margin]).sum() / drawn.sum(), share, atol=1e-3)


@pytest.mark.parametrize("budget, kept", [(1.0, 0.2), (0.5, 0.2), (0.1, 0.1)])
def test_small_sources_reach_their_share(spark, budget, kept):
    docs = [(i, "one two three", "big" if i % 10 else "small", None, "own", "own") for i in range(1000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, words string, cell_lang string")
    rates = mixture_probabilities(table, {"source": {"big": 0.5, "small": 0.5}}, budget=budget)
    assert rates.columns[:6] == table.columns
    drawn = {r.source: r.drawn for r in rates.groupBy("source").agg((F.sum(F.col("n_tokens") * F.col("sample_probability")) / 3000).alias("drawn")).collect()}
    assert drawn == {"big": pytest.approx(kept / 2, rel=0.01), "small": pytest.approx(kept / 2, rel=0.01)}


def test_mixture_lowers_the_largest_source(spark):
    docs = [(i, f"text number {i}", "big" if i % 10 else "small", None) for i in range(2000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    drawn = mixture_probabilities(table, {"source": {"big": 0.8, "small": 0.2}}, budget=0.5).where(is_sampled()).groupBy("source").count()
    counts = {r["source"]: r["count"] for r in drawn.collect()}
    assert abs(counts["big"] - 800) < 80 and counts["small"] == 200
    assert mixture_probabilities(table.where("false")).count() == 0


def test_each_of_many_sources_has_its_own_share(spark):
    docs = [(i, "one two", "big" if i < 300 else f"small{i % 300}", "en") for i in range(900)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    targets = {"source": {"big": 0.5} | {f"small{i}": 0.5 / 300 * (1 + i % 2) for i in range(299)}}
    for wanted in (None, targets):
        found = [{r.source: r.sample_probability for r in mixture_probabilities(table, wanted, driver_cells=n).collect()}
                 for n in (100_000, 0)]
        assert found[0] == pytest.approx(found[1], abs=1e-6)
        if wanted is None:
            assert len({round(p, 6) for source, p in found[0].items() if source != "big"}) == 1
            assert found[0]["big"] < found[0]["small7"]
        else:
            assert found[0]["small299"] == 0 and all(p > 0 for source, p in found[0].items() if source != "small299")
            assert found[0]["small1"] > found[0]["small2"]


def test_a_corpus_at_its_target_shares_is_kept_whole(spark):
    docs = [(i, "one two", f"source{i % 4}", "en") for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    assert mixture_probabilities(table).where(is_sampled()).count() == 400


def labels_by_search(text, max_shift=3, min_cover=0.6, max_stretch=1.5):
    """License labels and score by comparing every place of a text with every place of every template."""
    words, labels, score = re.findall("[a-z0-9]+", text.lower()), set(), 0.0
    for template, label in [*PHRASES.items(), *NOTICES.items()]:
        parts = template.split()
        diagonals = {}
        for at in range(len(words) - K + 1):
            for place in range(len(parts) - K + 1):
                if words[at : at + K] == parts[place : place + K]:
                    diagonals.setdefault(at - place, []).append((at, place))
        spans, last = [], None
        for diagonal in sorted(diagonals):
            matches = diagonals[diagonal]
            apart = last is None or template in PHRASES or diagonal - last[0] > max_shift or matches[0][0] - last[1] > K + max_shift
            spans += [[]] if apart else []
            spans[-1] += matches
            last = diagonal, matches[-1][0]
        for span in spans:
            places, ats = {place for _, place in span}, [at for at, _ in span]
            cover = len(places) / (len(parts) - K + 1) * min(1.0, len(parts) * max_stretch / (max(ats) - min(ats) + K))
            score = max(score, cover)
            if cover >= (1 if template in PHRASES else min_cover):
                labels.add(label)
    return ",".join(sorted(labels)), score


def test_license_labels_equal_a_search_of_all_places(spark):
    draw = random.Random(6)
    texts = ["permission is hereby " * 12, "the gnu general " * 12, *(text for _, text in LICENSE_TEXTS)]
    for _ in range(60):
        words = []
        for _ in range(draw.randint(1, 4)):
            part = draw.choice([*PHRASES, *NOTICES]).split()
            start = draw.choice([0, 0, draw.randrange(len(part))])
            part = part[start : start + draw.choice([4, 12, 400])]
            words += [draw.choice(CLEAN) for _ in range(draw.randrange(6))]
            words += [w for w in part for w in draw.choice([[w]] * 20 + [[], [w, "extra"]])]
        texts.append(" ".join(words))
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.labels, pytest.approx(r.score)) for r in rows}
    assert found == {i: labels_by_search(text) for i, text in enumerate(texts)}
    assert found[0][0] == found[1][0] == "" and all(label in found[i][0].split(",") for i, (label, _) in enumerate(LICENSE_TEXTS, 2))


def test_topics_are_learned_from_every_text(spark):
    words = spark.range(6000).selectExpr("array(concat('word', id % 7), concat('word', id % 5)) as words")
    assert learn_topics(words, 2).stages[1].numDocs == 6000


def test_words_are_hashed_once_for_learning_and_drawing(spark):
    docs = spark.createDataFrame([(i, f"w{i % 2} v{i % 2}", "s", "en") for i in range(20)], "doc_id long, text string, source string, lang string")
    found = mixture_probabilities(docs, topics=2)
    assert {r.n_tokens for r in found.collect()} == {2}
    # The texts come back from the table that holds their hashed words.
    assert any("mixture-words" in path for path in found.inputFiles())
