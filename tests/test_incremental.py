import os

from pyspark.sql import functions as F

from colloscope.operators.counts import count_ngrams_by_decade
from colloscope.plans.collocations import corpus_kept_ngrams, top_collocations
from colloscope.plans.incremental import CountStore
from tests.conftest import stop_df


def _lines(spark, rows, start):
    return spark.createDataFrame(
        [(start + i, shard, v, ts) for i, (shard, v, ts) in enumerate(rows)],
        "line_id long, shard string, value string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))


UNI = [("1/a", "a 1987 10 1 1", "2026-02-02 10:00:00"), ("1/a", "b 1987 12 1 1", None),
       ("1/b", "c 1987 9 1 1", "2026-02-13 10:00:00"), ("1/a", "a 1987 5 1 1", "2026-02-14 09:00:00")]
BI = [("2/a", "a b 1987 6 1 1", "2026-02-03 10:00:00"), ("2/a", "b c 1987 2 1 1", "2026-02-15 10:00:00"),
      ("2/a", "b c 1987 2 1 1", "2026-02-15 10:00:00"), ("2/b", "a c 1987 1 1 1", "2026-02-16 10:00:00")]
CUT = "2026-02-12 00:00:00"


def _split(df):
    early = F.col("ingested_at").isNull() | (F.col("ingested_at") < F.lit(CUT).cast("timestamp"))
    return df.where(early), df.where(~early)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_equals_full_count_and_is_idempotent(spark, scratch):
    uni, bi = _lines(spark, UNI, 0), _lines(spark, BI, 100)
    stop = stop_df(spark, ["the"])
    (ub, ul), (bb, bl) = _split(uni), _split(bi)
    store = CountStore(spark, os.path.join(scratch, "store"), max_live_deltas=3)
    store.merge("early", ub, bb, stop)
    assert _sorted(store.report()) == _sorted(top_collocations(ub, bb, stop))
    store.merge("rest", ul, bl, stop)
    # The refreshed report re-ranks the touched decades and equals a full recount's.
    assert _sorted(store.report()) == _sorted(top_collocations(uni, bi, stop))
    expected = _sorted(count_ngrams_by_decade(corpus_kept_ngrams(uni, bi, stop)))
    assert _sorted(store.counts()) == expected
    version = store.current_version()
    store.merge("rest", ul, bl, stop)
    assert store.current_version() == version
    assert _sorted(store.counts()) == expected
    # Compaction folds the deltas into a base without changing the counts.
    store.compact()
    assert _sorted(store.counts()) == expected
    # A batch with a new name counts, though its shard was merged before.
    late = _lines(spark, [("1/a", "c 1987 1 1 1", "2026-02-19 10:00:00")], 50)
    store.merge("later", late, bl.limit(0), stop)
    assert _sorted(store.report()) == _sorted(top_collocations(uni.unionByName(late), bi, stop))


def test_batches_of_one_shard_and_day_add_up(spark, scratch):
    stop, none = stop_df(spark, ["the"]), _lines(spark, BI, 0).limit(0)
    for arrived in ("2026-02-02 10:00:00", None):
        store = CountStore(spark, os.path.join(scratch, f"store-{arrived is None}"))
        for name, count in (("one", 5), ("two", 7), ("one", 5), ("two", 7)):
            store.merge(name, _lines(spark, [("1/a", f"a 1987 {count} 1 1", arrived)], 0), none, stop)
        assert [r.occurrences for r in store.counts().where("kind = 'unigram'").collect()] == [12]


def test_report_size_and_newest_base(spark, scratch):
    uni, bi, stop = _lines(spark, UNI, 0), _lines(spark, BI, 100), stop_df(spark, ["the"])
    store = CountStore(spark, os.path.join(scratch, "store"))
    for i in range(4):
        store.merge(f"batch {i}", uni, bi, stop)
        store.compact()
        assert len(store._live()) == 1
    assert store.report(100).count() > 1
    assert store.report(1).count() == 1


def test_withdrawn_lines_leave_no_trace(spark, scratch):
    uni = _lines(spark, UNI + [("1/a", "gone 1987 3 1 1", None), ("1/b", "zero 1987 0 1 1", None)], 0)
    bi, stop = _lines(spark, BI, 100), stop_df(spark, ["the"])
    store = CountStore(spark, os.path.join(scratch, "store"))
    everything = _sorted(store.merge("all", uni, bi, stop))
    store.report()
    shard = (uni.where("shard = '1/a'"), bi.where("shard = '2/a'"))
    rest = (uni.where("shard != '1/a'"), bi.where("shard != '2/a'"))
    expected = _sorted(count_ngrams_by_decade(corpus_kept_ngrams(*rest, stop)))
    assert any("zero" in row for row in expected) and not any("gone" in row for row in expected)
    assert _sorted(store.withdraw("a", *shard, stop)) == expected
    assert _sorted(store.report()) == _sorted(top_collocations(*rest, stop))
    store.compact()
    assert _sorted(store.withdraw("a", *shard, stop)) == expected
    # Merged again they count once more, and only once.
    for _ in range(2):
        assert _sorted(store.merge("a", *shard, stop)) == everything


def test_a_second_withdrawal_under_another_name_changes_nothing(spark, scratch):
    uni, bi, stop = _lines(spark, UNI, 0), _lines(spark, BI, 100), stop_df(spark, ["the"])
    store = CountStore(spark, os.path.join(scratch, "store"))
    everything = _sorted(store.merge("all", uni, bi, stop))
    shard = (uni.where("shard = '1/a'"), bi.where("shard = '2/a'"))
    without = _sorted(store.withdraw("recall", *shard, stop))
    version = store.current_version()
    assert _sorted(store.withdraw("recall again", *shard, stop)) == without and store.current_version() == version
    # Of two shards only the one that is still there goes.
    rest = _sorted(store.withdraw("all of it", uni, bi, stop))
    assert rest == []
    assert _sorted(store.merge("back", uni, bi, stop)) == everything


def test_a_delta_committed_after_a_compaction_counts(spark, scratch):
    stop, none = stop_df(spark, ["the"]), _lines(spark, BI, 0).limit(0)
    root = os.path.join(scratch, "store")
    store = CountStore(spark, root)
    for i, count in enumerate((5, 7, 9)):
        store.merge(f"batch {i}", _lines(spark, [("1/a", f"a 1987 {count} 1 1", None)], i), none, stop)
    # The second merge looks unfinished while the others are folded, then commits.
    second = sorted(os.listdir(f"{root}/deltas"))[1]
    mark = f"{root}/deltas/{second}/counts/_SUCCESS"
    os.rename(mark, f"{scratch}/_SUCCESS")
    store.compact()
    assert [r.occurrences for r in store.counts().where("kind = 'unigram'").collect()] == [14]
    store.report()
    os.rename(f"{scratch}/_SUCCESS", mark)
    for _ in range(2):
        assert [r.occurrences for r in store.counts().where("kind = 'unigram'").collect()] == [21]
        assert store.report().count() == 0
        store.compact()
