import datetime
import os
import time

from colloscope.streaming.first_use import first_use_alerts, start_first_use_stream
from tests.conftest import stop_df

SCHEMA = "line_id long, shard string, value string, ingested_at timestamp"


def _arrive(spark, folder, number, rows):
    """One delivered file; rows are (text, day of May or None)."""
    path = os.path.join(folder, f"arrival-{number:03d}")
    times = [datetime.datetime(2024, 5, day, 23, 59, 59) if day else None for _, day in rows]
    records = [(100 * number + i, "s", text, at) for i, ((text, _), at) in enumerate(zip(rows, times))]
    spark.createDataFrame(records, SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (time.time() - 1000 + number,) * 2)


def _alerts(spark, root):
    return sorted((r.word, r.arrived_on.day, r.first_year, r.previous_first_year) for r in first_use_alerts(spark, root).collect())


def test_alerts_survive_restarts_repeats_and_disorder(spark, scratch):
    unigrams, bigrams, root = (os.path.join(scratch, name) for name in ("u", "b", "out"))
    stop = stop_df(spark, ["the"])
    options = {"max_files_per_trigger": 1, "max_live_deltas": 1}
    _arrive(spark, unigrams, 0, [("a 1950 3 1 1", 1), ("old 1900 3 1 1", None), ("the 1800 1 1 1", 1), ("none 1900 0 1 1", 1), ("odd 190 1 1 1", 1)])
    _arrive(spark, bigrams, 0, [("a b 1960 3 1 1", 1)])
    start_first_use_stream(spark, f"{unigrams}/*", f"{bigrams}/*", stop, root, **options).awaitTermination()
    first = [("a", 1, "1950", None), ("b", 1, "1960", None)]
    assert _alerts(spark, root) == first

    # A repeated record, one that is earlier than was known, and one of a day before that comes after it.
    _arrive(spark, unigrams, 1, [("a 1950 3 1 1", 3), ("a 1940 1 1 1", 4), ("old 1901 1 1 1", 4)])
    _arrive(spark, unigrams, 2, [("a 1930 1 1 1", 5), ("a 1945 1 1 1", 2), ("old 1899 1 1 1", 5)])
    _arrive(spark, bigrams, 1, [("b the 1900 3 1 1", 3), ("b b 1959 1 1 1", 3)])
    start_first_use_stream(spark, f"{unigrams}/*", f"{bigrams}/*", stop, root, **options).awaitTermination()
    expected = sorted([*first, ("a", 2, "1945", "1950"), ("a", 4, "1940", "1945"), ("a", 5, "1930", "1940"),
                       ("b", 3, "1959", "1960"), ("old", 5, "1899", "1900")])
    assert _alerts(spark, root) == expected
    start_first_use_stream(spark, f"{unigrams}/*", f"{bigrams}/*", stop, root, **options).awaitTermination()
    assert _alerts(spark, root) == expected
