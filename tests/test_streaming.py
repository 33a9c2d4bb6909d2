import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from colloscope.operators.counts import count_ngrams_by_decade
from colloscope.plans.collocations import corpus_kept_ngrams
from colloscope.sources.lines import tag_corpus
from colloscope.streaming import counts as streaming_counts
from colloscope.streaming.counts import (
    compact_counts,
    current_counts,
    current_report,
    quarantined_lines,
    start_count_stream,
)
from tests.conftest import stop_df

SCHEMA = "line_id long, shard string, value string, ingested_at timestamp"
# Arrival batches; record 3 is delivered again in a later batch and must count once.
UNI_BATCHES = [[(1, "s", "a 1987 10 1 1"), (2, "s", "b 1987 12 1 1")],
               [(3, "s", "c 1987 9 1 1"), (4, "s", "the 1987 x 1 1")],
               [(3, "s", "c 1987 9 1 1"), (5, "s", "a 1991 4 1 1")]]
BI_BATCHES = [[(101, "s", "a b 1987 6 1 1")], [(102, "s", "b c 1987 2 1 1"), (103, "s", "b c 1987 oops 1 1")],
              [(102, "s", "b c 1987 2 1 1"), (104, "s", "x\ty\tz 1987 1 1 1")]]


def _write_batches(spark, root, batches):
    for i, rows in enumerate(batches):
        path = os.path.join(root, f"arrival-{i:03d}")
        spark.createDataFrame([(a, b, c, None) for a, b, c in rows], SCHEMA).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (stamp, stamp))


def test_record_keys_are_dealt_by_cores_not_by_shuffle_partitions(spark, scratch):
    src_u, src_b = os.path.join(scratch, "u"), os.path.join(scratch, "b")
    _write_batches(spark, src_u, UNI_BATCHES)
    _write_batches(spark, src_b, BI_BATCHES[:1])
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(cores + 50))
    try:
        for given, parts in ((None, max(streaming_counts.MIN_STATE_PARTITIONS, cores)), (3, 3)):
            query = start_count_stream(spark, f"{src_u}/*", f"{src_b}/*", stop_df(spark, ["the", "x"]),
                                       os.path.join(scratch, f"stream-{given}"), quarantine=True, state_partitions=given)
            query.awaitTermination()
            assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == parts
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(cores + 50)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("quarantine", [False, True])
def test_keys_of_stop_word_lines_are_not_stored(spark, scratch, quarantine):
    src_u, src_b = os.path.join(scratch, "u"), os.path.join(scratch, "b")
    _write_batches(spark, src_u, [UNI_BATCHES[0], UNI_BATCHES[1]])
    _write_batches(spark, src_b, [[(101, "s", "a b 1987 6 1 1"), (102, "s", "the b 1987 6 1 1")]])
    query = start_count_stream(spark, f"{src_u}/*", f"{src_b}/*", stop_df(spark, ["the"]), os.path.join(scratch, "stream"), quarantine=quarantine)
    query.awaitTermination()
    assert sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress) == 4


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    src_u, src_b = os.path.join(scratch, "u"), os.path.join(scratch, "b")
    _write_batches(spark, src_u, UNI_BATCHES)
    _write_batches(spark, src_b, BI_BATCHES[:2])
    root = os.path.join(scratch, "stream")
    stop = stop_df(spark, ["the"])
    # Clean lines only, so the plain counting stream never fails.
    good_b = os.path.join(scratch, "b2")
    _write_batches(spark, good_b, [BI_BATCHES[0], [BI_BATCHES[1][0]], [BI_BATCHES[2][0]]])
    start_count_stream(spark, f"{src_u}/*", f"{good_b}/*", stop, root, max_files_per_trigger=1,
                       quarantine=True).awaitTermination()
    once = sorted(tuple(r) for r in current_counts(spark, root).collect())
    # Folding the batches into a base changes nothing.
    compact_counts(spark, root)
    assert sorted(tuple(r) for r in current_counts(spark, root).collect()) == once
    # Restarting a finished stream changes nothing.
    start_count_stream(spark, f"{src_u}/*", f"{good_b}/*", stop, root, max_files_per_trigger=1,
                       quarantine=True).awaitTermination()
    assert sorted(tuple(r) for r in current_counts(spark, root).collect()) == once


GOOD_BI_BATCHES = [[(101, "s", "a b 1987 6 1 1")], [(102, "s", "c d 1991 2 1 1")], [(103, "s", "b c 1987 2 1 1")]]
WORDS = [[(i, "s", f"{word} {year} 20 1 1") for i, (word, year) in enumerate((w, y) for w in "abcd" for y in (1987, 1991))]]


def test_report_covers_batches_that_ran_without_one(spark, scratch):
    src_u, src_b, root = (os.path.join(scratch, name) for name in ("u", "b", "stream"))
    _write_batches(spark, src_u, WORDS)
    for n, report in ((1, True), (2, False), (3, True)):
        path = os.path.join(scratch, f"part-{n}")
        _write_batches(spark, path, [GOOD_BI_BATCHES[n - 1]])
        os.makedirs(src_b, exist_ok=True)
        os.rename(os.path.join(path, "arrival-000"), os.path.join(src_b, f"arrival-{n:03d}"))
        start_count_stream(spark, f"{src_u}/*", f"{src_b}/*", stop_df(spark, ["the"]), root, report=report).awaitTermination()
    assert sorted(r.bigram for r in current_report(spark, root).collect()) == ["a b", "b c", "c d"]


def test_stream_stopped_inside_a_batch_counts_it_once(spark, scratch, monkeypatch):
    src_u, src_b, root = (os.path.join(scratch, name) for name in ("u", "b", "stream"))
    _write_batches(spark, src_u, WORDS)
    _write_batches(spark, src_b, GOOD_BI_BATCHES)

    def run():
        start_count_stream(spark, f"{src_u}/*", f"{src_b}/*", stop_df(spark, ["the"]), root, report=True,
                           max_files_per_trigger=1).awaitTermination()

    def stop(*args):
        raise RuntimeError("stopped after the counts were written")

    with monkeypatch.context() as patched:
        patched.setattr(streaming_counts, "write_report", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    counts = {(r.w1, r.w2, r.decade): r.occurrences for r in current_counts(spark, root).where("kind != 'decade'").collect()}
    assert counts == {("a", "b", "1980-1989"): 6, ("c", "d", "1990-1999"): 2, ("b", "c", "1980-1989"): 2,
                      **{(w, None, d): 20 for w in "abcd" for d in ("1980-1989", "1990-1999")}}
    assert sorted(r.bigram for r in current_report(spark, root).collect()) == ["a b", "b c", "c d"]
