"""Periods in which a word is used far more than usual.

In each year a word is in its usual state, with its overall share of the corpus, or in a burst, with
`factor` times that share.  The states chosen are those under which its yearly counts cost least, where
entering a burst has a price of its own (Kleinberg 2003).  A year without the word speaks against a
burst in proportion to the year's size, so only the years with the word need a decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RUN = "struct<first_year: string, last_year: string, occurrences: long, weight: double>"


def word_bursts(words: DataFrame, factor: float = 2.0) -> DataFrame:
    """The bursts of every word: word, first_year, last_year, occurrences, weight.

    Takes occurrences summed by word and year; years of four digits with a positive total take part.
    weight is what the burst saves over the usual state, without the price of entering it.  Words
    without occurrences, and those that fill so much of the corpus that `factor` times their share
    would be all of it, have no bursts.
    """
    words = words.where(F.col("year").rlike(r"\A[0-9]{4}\z"))
    # Four digits allow 10,000 years at most, so this table is always small.
    totals = words.groupBy("year").agg(F.sum("occurrences").alias("total")).where("total > 0")
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("earlier", F.coalesce(F.sum("total").over(earlier), F.lit(0).cast("long")))
    corpus = totals.agg(F.sum("total").alias("total"), F.count("*").alias("years")).first()
    if not corpus.years:
        return words.select("word", F.col("year").alias("first_year"), F.col("year").alias("last_year"), "occurrences", F.lit(0.0).alias("weight")).limit(0)

    r, d = F.col("occurrences"), F.col("total")
    share = F.col("all") / F.lit(float(corpus.total))
    series = words.join(F.broadcast(totals), "year").where("occurrences != 0").groupBy("word").agg(
        F.sum(r).alias("all"), F.sort_array(F.collect_list(F.struct("year", r.alias("r"), d.alias("d"), "earlier"))).alias("series"))
    # What a burst saves for each occurrence of the word (gain) and of any other word (loss, below 0).
    series = series.where((F.col("all") > 0) & (factor * share < 1)).withColumn("loss", F.log((1 - factor * share) / (1 - share)))
    gain, price, loss = F.log(F.lit(factor)), F.log(F.lit(float(corpus.years))), F.col("loss")

    none = F.array().cast(f"array<{_RUN}>")
    start = F.struct(F.lit(0.0).alias("usual"), none.alias("usual_runs"), F.lit(float("-inf")).alias("burst"), none.alias("burst_runs"),
                     F.lit(0).cast("long").alias("upto"))

    def run(first_year, last_year, occurrences, weight):
        return F.array(F.struct(first_year, last_year, occurrences, weight).cast(_RUN))

    def step(state, year):
        """The best savings, and their bursts, if this year is usual, and if it belongs to a burst."""
        saved = year["r"] * gain + (year["d"] - year["r"]) * loss
        gap = (year["earlier"] - state["upto"]) * loss
        ends = state["burst"] > state["usual"]
        usual = F.when(ends, state["burst"]).otherwise(state["usual"])
        usual_runs = F.when(ends, state["burst_runs"]).otherwise(state["usual_runs"])
        goes_on = state["burst"] + gap > usual - price
        last = F.get(state["burst_runs"], F.size(state["burst_runs"]) - 1)
        longer = F.concat(F.slice(state["burst_runs"], F.lit(1), F.greatest(F.size(state["burst_runs"]) - 1, F.lit(0))),
                          run(last["first_year"], year["year"], last["occurrences"] + year["r"], last["weight"] + gap + saved))
        new = F.concat(usual_runs, run(year["year"], year["year"], year["r"], saved))
        return F.struct(usual.alias("usual"), usual_runs.alias("usual_runs"),
                        (F.when(goes_on, state["burst"] + gap).otherwise(usual - price) + saved).alias("burst"),
                        F.when(goes_on, longer).otherwise(new).alias("burst_runs"), (year["earlier"] + year["d"]).alias("upto"))

    best = F.aggregate("series", start, step, lambda s: F.when(s["burst"] > s["usual"], s["burst_runs"]).otherwise(s["usual_runs"]))
    return series.select("word", F.inline(best))
