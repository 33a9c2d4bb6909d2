"""License notices in texts, found by diagonal voting.

Every run of K words of every text is joined to the places where the same run stands in a
template.  Place in the text minus place in the template names a diagonal; a passage that
follows a template puts its matches on one diagonal, and words added or left out shift it
to a neighbour.  Matches are counted by diagonal and neighbouring diagonals are merged.  A merged
span is verified before it counts: it must hold enough different places of its template, within
a stretch of text that is not much longer than the template.

The templates are short notices and the texts of common licenses that ship with the code, so the
join broadcasts them, and only matches are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from colloscope.llm.license_texts import LICENSE_TEXTS

K = 3

# Phrases that name a license on their own wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Longer notices, which count when most of their words are there in order.
SHORT_NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "under the terms of the gnu general public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
}
NOTICES = SHORT_NOTICES | {" ".join(re.findall("[a-z0-9]+", text.lower())): label for label, text in LICENSE_TEXTS}


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of any other characters; only A-Z are lower-cased; null is empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(word_list: Column) -> Column:
    """The K-word runs of a word array, after one run of empty words that stands for the text itself."""
    n = F.size(word_list)
    rest = [F.slice(word_list, i + 1, F.greatest(n - K + 1, F.lit(0))) for i in range(K)]
    runs = F.arrays_zip(*[r.alias(f"w{i}") for i, r in enumerate(rest)])
    mark = F.array(F.struct(*[F.lit("").alias(f"w{i}") for i in range(K)]))
    return F.concat(mark, runs)


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row for each K-word run of each template, and one for the run of empty words."""
    rows = [(None, None, True, 0, -1, *[""] * K)]
    for number, (template, label) in enumerate([*phrases.items(), *notices.items()]):
        parts = template.split()
        if len(parts) < K:
            raise ValueError(f"a template needs {K} words at least: {template!r}")
        n = len(parts) - K + 1
        rows += [(number, label, number < len(phrases), n, i, *parts[i : i + K]) for i in range(n)]
    fields = ", ".join(f"t{i} string" for i in range(K))
    return spark.createDataFrame(rows, f"template int, label string, phrase boolean, n_runs int, place int, {fields}")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  max_shift: int = 3, min_cover: float = 0.6, max_stretch: float = 1.5) -> DataFrame:
    """License phrases and notices in each row of `docs` (doc_id, text).

    Returns doc_id, n_words; n_base, first_word, last_word and base_labels for the exact
    phrases (number of places, smallest and largest first word from 0, distinct labels sorted
    and comma-joined); labels (those and the notices'); score (the largest share of a template
    that was found, 0 to 1).  Without a match the places are null, the labels empty and the
    score 0; so for null and empty texts.  Each row gives one row, repeated ones too.  Other
    columns are ignored.  An empty table gives no rows.  Diagonals up to `max_shift` words apart merge; a
    notice counts from a cover of `min_cover`, on at most `max_stretch` times its own words.  A long text
    takes memory for its words and three-word runs.
    """
    text_words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    runs = text_words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                             F.posexplode(_runs(F.col("words"))).alias("at", "run"))
    runs = runs.select("doc_id", "text_hash", "n_words", (F.col("at") - 1).alias("at"),
                       *[F.col("run")[f"w{i}"].alias(f"w{i}") for i in range(K)])
    templates = template_runs(docs.sparkSession, phrases, notices)
    hashed = [F.xxhash64(*[f"{side}{i}" for i in range(K)]) for side in "wt"]
    same = [F.col(f"w{i}") == F.col(f"t{i}") for i in range(K)]
    on = hashed[0] == hashed[1]
    for condition in same:
        on = on & condition
    matches = runs.join(F.broadcast(templates), on)

    row = ["doc_id", "text_hash", "n_words"]
    places = matches.groupBy(*row, "template", "label", "phrase", "n_runs", "at", "place").agg(F.count("*").alias("copies"))
    diagonals = places.groupBy(*row, "template", "label", "phrase", "n_runs", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("first"), F.max("at").alias("last"), F.max("copies").alias("copies"))

    in_order = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = (F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(in_order) > max_shift)
             | (F.col("first") - F.lag("last", 1, 0).over(in_order) > K + max_shift))
    spans = (diagonals.withColumn("span", F.sum(apart.cast("int")).over(in_order))
             .groupBy(*row, "template", "label", "phrase", "n_runs", "span")
             .agg((F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.greatest(F.first("n_runs"), F.lit(1))).alias("cover"),
                  (F.max("last") - F.min("first") + K).alias("n_span"), F.min("diagonal").alias("start"), F.max("copies").alias("copies")))
    # A span that is too long for its template covers it only in the part that its length allows.
    allowed = F.greatest(F.col("n_runs") + K - 1, F.lit(1)) * max_stretch
    spans = spans.withColumn("cover", F.col("cover") * F.least(F.lit(1.0), allowed / F.col("n_span")))

    template_found = F.col("template").isNotNull()
    exact = template_found & F.col("phrase") & (F.col("cover") == 1)
    found = exact | (template_found & ~F.col("phrase") & (F.col("cover") >= min_cover))
    joined = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    result = spans.groupBy(*row).agg(
        F.count(F.when(exact, 1)).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"), joined(found).alias("labels"),
        F.coalesce(F.max(F.when(template_found, F.col("cover"))), F.lit(0.0)).alias("score"),
        F.max(F.when(~template_found, F.col("copies"))).alias("copies"))
    return result.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).drop("copy", "copies", "text_hash")
