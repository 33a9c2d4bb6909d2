"""Texts here are made up for the tests."""

import random

import pytest

from colloscope.llm import repeated_passages
from colloscope.llm.periodic_runs import collapse_periodic_runs
from colloscope.llm.repeated_passages import remove_repeated_passages

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, runs string, found string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], SCHEMA)


def runs_by_search(words, min_length):
    """Every stretch that is equal to itself one period on, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


@pytest.mark.parametrize("min_length", [12, 3])
def test_periodic_runs_equal_a_search_of_all_periods(spark, min_length):
    draw = random.Random(min_length)
    texts = [(None, None), (1, ""), (2, "a " * 40), (2, "a " * 40), (3, " \t\n"), (4, "A a " * 9), (5, "one word a\0b " * 7)]
    for i in range(6, 120):
        words = [f"w{draw.randrange(draw.choice([2, 3, 40]))}" for _ in range(draw.choice([5, 12, 13, 60, 150]))]
        if draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.randint(2, 9)
            words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
        texts.append((i, draw.choice([" ", "\r\n"]).join(words)))
    found = collapse_periodic_runs(table(spark, texts), min_length).collect()
    ours = sorted(((r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found), key=str)
    expected = []
    for i, text in texts:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = runs_by_search(words, min_length)
        expected.append((i, len(words), runs, collapsed(words, runs)))
    assert ours == sorted(expected, key=str)


def test_periodic_runs_of_a_very_long_text_and_of_none(spark):
    loop = " ".join(f"word{i}" for i in range(1000))
    row = collapse_periodic_runs(table(spark, [(1, f"start {loop} " + f"{loop} " * 200)])).first()
    assert [tuple(r) for r in row.runs] == [(1, 201_000, 1000)] and row.collapsed == f"start {loop}"
    assert collapse_periodic_runs(table(spark, [])).count() == 0


def passages_by_search(texts, size):
    """Every passage's smallest document, by listing all passages."""
    smallest, rows = {}, [(-1 if i is None else i, (t or "").encode().split()) for i, t in texts]
    for i, words in rows:
        for start in range(len(words) - size + 1):
            passage = tuple(words[start : start + size])
            smallest[passage] = min(smallest.get(passage, i), i)
    cleaned = []
    for i, words in rows:
        gone = {at for start in range(len(words) - size + 1) if smallest[tuple(words[start : start + size])] < i for at in range(start, start + size)}
        cleaned.append((i, len(words), len(gone), b" ".join(w for at, w in enumerate(words) if at not in gone).decode()))
    return sorted(cleaned)


@pytest.mark.parametrize("size, batch", [(13, 1_000_000), (13, 200), (7, 200)])
def test_repeated_passages_equal_a_search_of_all_passages(spark, monkeypatch, size, batch):
    monkeypatch.setattr(repeated_passages, "BATCH_PASSAGES", batch)
    draw = random.Random(size)
    texts = [(None, "a b c " * 20), (1, None), (2, ""), (3, "a b c " * 9), (3, "x " * 30), (4, "x " * 14 + "y"), (4, "x " * 14 + "y")]
    for i in range(5, 120):
        words = [f"w{draw.randrange(draw.choice([3, 2000]))}" for _ in range(draw.choice([5, 13, 14, 60, 300]))]
        for _ in range(draw.randint(0, 4)):
            other = (draw.choice(texts)[1] or "").split()
            start, at = draw.randrange(len(other) + 1), draw.randrange(len(words) + 1)
            words[at:at] = other[start : start + draw.randint(6, 60)]
        texts.append((i, draw.choice([" ", "\t\n"]).join(words)))
    draw.shuffle(texts)
    found = remove_repeated_passages(table(spark, texts).repartition(3), size, bytes_per_task=20_000).collect()
    ours = sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, sum(x.length for x in r.repeats), r.kept) for r in found)
    assert ours == passages_by_search(texts, size)


def test_a_long_passage_in_many_documents_stays_once(spark):
    passage = " ".join(f"p{i}" for i in range(20_000))
    rows = {r.doc_id: r for r in remove_repeated_passages(table(spark, [(i, f"own{i} {passage} end{i}") for i in range(30)])).collect()}
    assert rows[0].repeats == [] and rows[0].n_words == 20_002
    assert all([tuple(r) for r in rows[i].repeats] == [(1, 20_000)] and rows[i].kept == f"own{i} end{i}" for i in range(1, 30))
    assert remove_repeated_passages(table(spark, [])).count() == 0
