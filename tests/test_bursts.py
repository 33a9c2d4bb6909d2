import math
import os
import random

import pytest
from pyspark.sql import functions as F

from colloscope import jobs
from colloscope.operators.bursts import word_bursts


def bursts_by_search(rows):
    """Every word's states by dynamic programming over all years, those without the word too."""
    totals = {}
    for _, year, n in rows:
        if len(year) == 4 and year.isascii() and year.isdigit():
            totals[year] = totals.get(year, 0) + n
    years = sorted(y for y, total in totals.items() if total > 0)
    corpus, found = sum(totals[y] for y in years), []
    for word in {w for w, _, _ in rows}:
        counts = {y: n for w, y, n in rows if w == word and y in years}
        everything = sum(counts.values())
        if everything <= 0 or 2 * everything >= corpus:
            continue
        costs = [[-(counts.get(y, 0) * math.log(q) + (totals[y] - counts.get(y, 0)) * math.log(1 - q)) for y in years]
                 for q in (everything / corpus, 2 * everything / corpus)]
        best = [(0.0, 0, ()), (math.inf, 0, ())]
        for i in range(len(years)):
            enter = min(best[0][:2] + (best[0][2],), best[1])
            from_usual = (best[0][0] + math.log(len(years)), best[0][1], best[0][2])
            burst = min(from_usual, best[1])
            best = [(enter[0] + costs[0][i], enter[1], (*enter[2], 0)), (burst[0] + costs[1][i], burst[1] + 1, (*burst[2], 1))]
        states = (*min(best)[2], 0)
        for i in range(len(years)):
            if states[i] and not (i and states[i - 1]):
                end = states.index(0, i)
                found.append((word, years[i], years[end - 1], sum(counts.get(y, 0) for y in years[i:end]),
                              pytest.approx(sum(costs[0][i:end]) - sum(costs[1][i:end]))))
    return sorted(found, key=lambda r: r[:2])


def test_bursts_equal_a_search_over_all_years(spark):
    draw = random.Random(4)
    rows = [("odd", "198", 5), ("odd", "1987\u0085", 5), ("none", "1900", 0), ("only", "2500", 0)]
    for i in range(30):
        high = draw.sample(range(1900, 1990), 8)
        rows += [(f"word{i}", str(year), draw.randint(30, 90) if any(0 <= year - h < 3 for h in high[: i % 4]) else draw.randint(1, 12))
                 for year in range(1900, 1990) if draw.random() < 0.4]
    found = word_bursts(spark.createDataFrame(rows, "word string, year string, occurrences long").repartition(3)).collect()
    expected = bursts_by_search(rows)
    assert len(expected) > 10 and sorted(map(tuple, found), key=lambda r: r[:2]) == expected
    assert word_bursts(spark.createDataFrame([], "word string, year string, occurrences long")).count() == 0


def test_bursts_of_a_corpus_are_worth_their_price(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    years = jobs.word_frequency_trend(spark, data).select("year").distinct().count()
    assert jobs.word_bursts(spark, data).where(F.col("weight") <= math.log(years)).count() == 0
