import pytest

from colloscope.operators.ranking import format_report, rank_within_decade, top_k_per_decade

SCORES = [-250.0, -10.3, -2.0, -0.5, -0.002, -9.5e-4, 0.0]


@pytest.fixture(scope="module")
def decade(spark):
    rows = [(f"w{i}", "x", "1980-1989", s) for i, s in enumerate(SCORES)]
    return spark.createDataFrame(rows, "w1 string, w2 string, decade string, log_lambda double")


@pytest.mark.parametrize("order,expected", [
    ("strongest", [-250.0, -10.3, -2.0, -0.5, -0.002, -9.5e-4, 0.0]),
    ("largest", [0.0, -9.5e-4, -0.002, -0.5, -2.0, -10.3, -250.0]),
    ("text", [-0.002, -0.5, -10.3, -2.0, -250.0, -9.5e-4, 0.0]),
])
def test_orders(decade, order, expected):
    got = [r.log_lambda for r in rank_within_decade(decade, order).orderBy("rank").collect()]
    assert got == expected


def test_limit_cuts_through_ties_by_words(spark):
    rows = [(f"a{i:03d}", "z", "1980-1989", -1.0) for i in range(101)] + \
           [(f"b{i}", "z", "1990-1999", -1.0) for i in range(3)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, decade string, log_lambda double")
    top = top_k_per_decade(df, 100).collect()
    per = {}
    for r in top:
        per.setdefault(r.decade, []).append(r)
    assert len(per["1980-1989"]) == 100 and len(per["1990-1999"]) == 3
    assert "a100" not in {r.w1 for r in per["1980-1989"]}
    assert sorted(r.rank for r in per["1980-1989"]) == list(range(1, 101))


def test_null_scores_are_left_out_and_nan_sorts_last(spark):
    rows = [("a", "x", "d", None), ("b", "x", "d", float("nan")), ("c", "x", "d", float("-inf")), ("e", "x", "d", -1.0)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, decade string, log_lambda double")
    got = [r.w1 for r in rank_within_decade(df, "strongest").orderBy("rank").collect()]
    assert got == ["c", "e", "b"]
    got = [r.w1 for r in rank_within_decade(df, "largest").orderBy("rank").collect()]
    assert got == ["e", "c", "b"]


def test_format_report(spark):
    df = spark.createDataFrame([("ספר", '"q', "1980-1989", -3.5, 1)],
                               "w1 string, w2 string, decade string, log_lambda double, rank long")
    assert [tuple(r) for r in format_report(df).collect()] == [("1980-1989", 'ספר "q', -3.5)]


def test_top_k_plans_a_group_limit_before_the_shuffle(decade):
    plan = top_k_per_decade(decade, 100)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("order", ["strongest", "largest", "text"])
def test_full_ranking_equals_a_window_over_whole_decades(spark, order):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from colloscope.operators.ranking import order_keys, rank_all_within

    # One hot decade holds most rows; scores repeat so ties fall to the words.
    rows = [(f"w{i % 97}", f"v{i}", "1980-1989" if i % 5 else f"19{i % 3}0-19{i % 3}9", float(-(i % 13)) / 7)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "w1 string, w2 string, decade string, log_lambda double").repartition(11)
    got = sorted(tuple(r) for r in rank_all_within(df, order).collect())
    window = Window.partitionBy("decade").orderBy(*order_keys(order), "w1", "w2")
    expected = sorted(tuple(r) for r in df.withColumn("rank", F.row_number().over(window).cast("long")).collect())
    assert got == expected


def test_report_mode_overlap_counts_rows_and_shared_bigrams(spark):
    from colloscope.operators.analysis import report_mode_overlap

    schema = "decade string, bigram string, log_lambda double, rank long"
    default = spark.createDataFrame([("d1", "a b", -3.0, 1), ("d1", "c d", -2.0, 2), ("d2", "e f", -1.0, 1)], schema)
    written = spark.createDataFrame([("d1", "c d", -2.0, 1), ("d1", "x y", float("nan"), 2),
                                     ("d3", "g h", -1.0, 1)], schema)
    got = sorted(tuple(r) for r in report_mode_overlap(default, written).collect())
    assert got == [("d1", 2, 2, 1), ("d2", 1, 0, 0), ("d3", 0, 1, 0)]
