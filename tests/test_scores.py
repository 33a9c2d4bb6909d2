import math

import pytest
from pyspark.sql import functions as F

from colloscope.functions.decades import decade_of, is_regular_decade, previous_decade
from colloscope.functions.scores import log_likelihood_product, score_text, with_log_likelihood
from colloscope.functions.tokens import tokens

# (c12, c1, c2, n, stable score, product-form score); None is NULL.
VECTORS = [
    (1, 1, 3, 5, -0.592470, -0.592470),
    (2, 1, 1, 5, None, float("nan")),
    (1, 10, 10, 100, 0.0, 0.0),
    (10, 10, 10, 100, -32.508297, -32.508297),
    (1, 50, 50, 100, -59.510807, -59.510807),
    (8, 20, 15, 1000, -22.855839, -22.855839),
    (150, 2000, 1000, 1000000, -516.816888, float("nan")),
    (100, 100, 100, 1000000, -1021.029037, float("-inf")),
    (5000000, 40000000, 30000000, 100000000000, -25938423.108058, float("nan")),
    (1, 0, 3, 5, None, float("nan")),
    (1, 2, 0, 5, None, float("nan")),
    (1, 0, 0, -1, None, float("nan")),
]


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, *v[:4]) for i, v in enumerate(VECTORS)]
    df = spark.createDataFrame(rows, "i int, c12 long, c1 long, c2 long, n long")
    cols = [F.col(c) for c in ("c12", "c1", "c2", "n")]
    scored = with_log_likelihood(df.withColumn("product", log_likelihood_product(*cols)), "log")
    return scored.orderBy("i").collect()


def _same(a, b):
    if b is None:
        return a is None
    if math.isnan(b):
        return a is not None and math.isnan(a)
    if math.isinf(b):
        return a == b
    return a is not None and abs(a - b) < 1e-6


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_stable_score_vectors(scored, i):
    row = scored[i]
    assert _same(row["log"], VECTORS[i][4]), (VECTORS[i], row["log"])


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_product_score_vectors(scored, i):
    row = scored[i]
    assert _same(row["product"], VECTORS[i][5]), (VECTORS[i], row["product"])


def test_score_is_symmetric_in_word_counts(spark):
    rows = [(3, 7, 11, 200), (5, 9, 40, 1000), (1, 2, 2, 10)]
    df = spark.createDataFrame(rows, "c12 long, c1 long, c2 long, n long").withColumn("c2x", F.col("c1")) \
        .withColumn("c1x", F.col("c2"))
    out = with_log_likelihood(with_log_likelihood(df, "a"), "b", counts=("c12", "c1x", "c2x", "n")).collect()
    for r in out:
        assert r.a == pytest.approx(r.b, abs=1e-6)
        assert r.a <= 1e-9


def test_score_text_is_java_style(spark):
    values = [-0.00095, -25938423.108058, -145.178849, 0.0, float("nan"), float("-inf")]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r.t for r in df.select(score_text(F.col("s")).alias("t")).collect()]
    assert got == ["-9.5E-4", "-2.5938423108058E7", "-145.178849", "0.0", "NaN", "-Infinity"]


def test_decade_labels(spark):
    years = ["1987", "987", "7", "word", "2009"]
    df = spark.createDataFrame([(y,) for y in years], "year string")
    got = [r.d for r in df.select(decade_of(F.col("year")).alias("d")).collect()]
    assert got == ["1980-1989", "980-989", "0-9", "wor0-wor9", "2000-2009"]


def test_regular_and_previous_decade(spark):
    labels = ["1980-1989", "980-989", "1980-1979", "abc0-abc9", "2000-2009"]
    df = spark.createDataFrame([(d,) for d in labels], "d string")
    rows = df.select(is_regular_decade(F.col("d")).alias("ok"), previous_decade(F.col("d")).alias("p")).collect()
    assert [r.ok for r in rows] == [True, False, False, False, True]
    assert rows[0].p == "1970-1979" and rows[4].p == "1990-1999" and rows[3].p is None


def test_tokens_split_on_java_whitespace_only(spark):
    # A no-break space (U+00A0) is part of a token; VT, FF and CR separate.
    value = " a\x0bb\tc\r\x0cd e  "
    got = spark.createDataFrame([(value,)], "value string").select(tokens("value").alias("t")).first().t
    assert got == ["a", "b", "c", "d e"]
