"""Stage tables and reports written as text and read back."""

import glob
import os
import shutil

from colloscope.operators.counts import count_ngrams_by_decade
from colloscope.plans.collocations import corpus_kept_ngrams
from colloscope.plans.stages import STAGE_ORDER, StageRun, read_report, run_stages, write_count_tables
from colloscope.session import write_in_folders
from colloscope.sources.stage import read_stage_table, read_text_lines, write_report, write_stage_table
from tests.conftest import lines_df, stop_df

STATS = [("ספר", '"q', "1980-1989", 2, 5, 6, 17), ("back\\slash", "ׁשָלוֹם", "1980-1989", 1, 0, 5, -1),
         ("a", "b", "980-989", 1, 1, 1, 3)]
SCHEMA = "w1 string, w2 string, decade string, c12 long, c1 long, c2 long, n long"


def test_stage_table_round_trip(spark, scratch):
    df = spark.createDataFrame(STATS, SCHEMA)
    path = os.path.join(scratch, "pair_stats")
    write_stage_table(df, path)
    assert sorted(tuple(r) for r in read_stage_table(spark, path, "pair_stats").collect()) == sorted(STATS)
    lines = sorted(r.line for r in read_text_lines(spark, path).collect())
    assert lines == sorted("\t".join(str(v) for v in row) for row in STATS)


def test_report_lines_are_contiguous_and_ordered(spark, scratch):
    rows = [(d, f"w{i} x", -float(100 - i), i + 1) for d in ("1980-1989", "1990-1999", "2000-2009")
            for i in range(50)]
    report = spark.createDataFrame(rows, "decade string, bigram string, log_lambda double, rank long").repartition(7)
    path = os.path.join(scratch, "report")
    write_report(report, path)
    seen = {}
    for f in glob.glob(os.path.join(path, "part-*")):
        decades = [line.split("\t")[0] for line in open(f, encoding="utf-8").read().splitlines()]
        for d in set(decades):
            first, last = decades.index(d), len(decades) - decades[::-1].index(d)
            assert decades[first:last] == [d] * (last - first)
            assert d not in seen
            seen[d] = f
        for d in set(decades):
            scores = [float(line.split("\t")[2]) for line in open(f, encoding="utf-8").read().splitlines()
                      if line.startswith(d)]
            assert scores == sorted(scores)
    assert len(seen) == 3
    back = read_report(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


UNIGRAMS = ["a 1987 10 1 1", "b 1987 12 1 1", "c 1987 9 1 1", "a 1991 4 1 1", "b 1991 5 1 1", '"q 1987 3 1 1']
BIGRAMS = ["a b 1987 6 1 1", "b c 1987 2 1 1", "a c 1987 1 1 1", "a b 1991 3 1 1", 'a "q 1987 2 1 1']


def _inputs(spark):
    return lines_df(spark, UNIGRAMS), lines_df(spark, BIGRAMS, 100), stop_df(spark, ["the"])


def test_resume_reuses_complete_stages_and_redoes_a_partial_one(spark, scratch):
    root = os.path.join(scratch, "run")
    full = sorted(tuple(r) for r in run_stages(spark, *_inputs(spark), root).collect())
    run = StageRun(spark, root)
    kept = {s: run.complete_attempt(s) for s in STAGE_ORDER}
    # A partial attempt of a later stage, without its commit marker, is ignored.
    partial = run.new_attempt("report")
    os.makedirs(partial.replace("file:", ""))
    open(os.path.join(partial.replace("file:", ""), "part-00000"), "w").write("junk\n")
    resumed = sorted(tuple(r) for r in run_stages(spark, *_inputs(spark), root, resume=True).collect())
    assert resumed == full
    assert {s: run.complete_attempt(s) for s in STAGE_ORDER} == kept


def test_resume_after_a_stop_writes_the_same_lines(spark, scratch):
    root = os.path.join(scratch, "run")
    run_stages(spark, *_inputs(spark), root)
    first = StageRun(spark, root)
    lines = {s: sorted(r.line for r in read_text_lines(spark, first.complete_attempt(s)).collect())
             for s in ("pairs_left", "pair_stats", "report")}
    other = os.path.join(scratch, "other")
    # Copy only the completed count stage, as if the run stopped after it.
    src = first.complete_attempt("counts").replace("file:", "")
    shutil.copytree(src, os.path.join(other, "counts", os.path.basename(src)))
    run_stages(spark, *_inputs(spark), other, resume=True)
    second = StageRun(spark, other)
    for s, expected in lines.items():
        assert sorted(r.line for r in read_text_lines(spark, second.complete_attempt(s)).collect()) == expected


def test_plain_text_ngram_files_read_as_typed_records(spark, scratch):
    from colloscope.sources.lines import read_ngram_text

    path = os.path.join(scratch, "grams.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\titzik 2020 1 1 1\nitzik yeled\t2020\t3\t2\t1\nbad line\n\nספר\t1987\t6\t5\t4")
    rows = sorted(tuple(r) for r in read_ngram_text(spark, path).collect())
    assert rows == sorted([("itzik", "2020", 1, 1, 1), ("itzik\tyeled", "2020", 3, 2, 1), ("ספר", "1987", 6, 5, 4)])


def test_command_line_report(spark, data_root, scratch):
    from colloscope.__main__ import main

    out = os.path.join(scratch, "cli-report")
    main(["report", os.path.join(data_root, "sf0.001"), out])
    lines = [line for f in glob.glob(os.path.join(out, "part-*")) for line in open(f, encoding="utf-8").read().splitlines()]
    assert lines and all(len(line.split("\t")) == 3 for line in lines)


def test_resume_continues_the_newest_run_only(spark, scratch):
    root = os.path.join(scratch, "run")
    run_stages(spark, *_inputs(spark), root)
    # A second run over other lines stops after counting.
    other = lines_df(spark, UNIGRAMS), lines_df(spark, ["c b 1987 5 1 1"], 100), stop_df(spark, ["the"])
    second = StageRun(spark, root, new=True)
    write_count_tables(count_ngrams_by_decade(corpus_kept_ngrams(*other)), second.new_attempt("counts"))
    assert [r.bigram for r in run_stages(spark, *other, root, resume=True).collect()] == ["c b"]
    # A third stops before it has written anything.
    StageRun(spark, root, new=True)
    assert len(run_stages(spark, *_inputs(spark), root, resume=True).collect()) == len(BIGRAMS)


def test_report_from_record_files_and_text_stop_lists(spark, scratch):
    from colloscope.__main__ import main
    from colloscope.plans.collocations import top_collocations

    paths = []
    for name, values in (("unigrams", UNIGRAMS + ["the 1987 x 1 1"]), ("bigrams", BIGRAMS)):
        paths.append(os.path.join(scratch, name))
        spark.sparkContext.parallelize([(2**34 + i, v) for i, v in enumerate(values)], 2).saveAsSequenceFile(paths[-1])
    stop_list = os.path.join(scratch, "stop.txt")
    with open(stop_list, "wb") as f:
        f.write(b"the\r\nc\rb \n")
    out = os.path.join(scratch, "report")
    main(["records", *paths, out, "--stop-list", stop_list, "--stop-list", os.path.join(scratch, "missing.txt")])
    expected = top_collocations(lines_df(spark, UNIGRAMS), lines_df(spark, BIGRAMS, 100), stop_df(spark, ["the", "c", "b "]))
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == sorted(tuple(r) for r in expected.collect())


def test_lines_parse_to_ngrams_with_null_for_a_bad_count(spark):
    from colloscope.operators.parsing import parse_ngram_lines

    lines = lines_df(spark, ["a\t1987\t10\t2\t1", " a b 1987 +6 x 1 ", "the 1987 1,204 1 1", "a 1987 9223372036854775808 1 1", "a 1987", ""])
    assert [tuple(r) for r in parse_ngram_lines(lines).orderBy("line_id").collect()] == [
        (0, 1, "a", None, "1987", 10), (1, 2, "a", "b", "1987", 6), (2, 1, "the", None, "1987", None), (3, 1, "a", None, "1987", None)]


def test_tables_are_written_in_folders_with_settings_restored(spark, scratch):
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "cast(id % 2 as string) as kind")
    write_in_folders(rows, f"{scratch}/out", "kind", 2)
    written = [r.id for r in spark.read.parquet(f"{scratch}/out/kind=1").collect()]
    assert written == list(range(1, 1000, 2))
    assert spark.read.parquet(f"{scratch}/out").count() == 1000
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
