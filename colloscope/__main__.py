"""Command line: python -m colloscope <command> ...

  report  CORPUS_DIR OUT_DIR [--order strongest|largest|text] [--method log|product] [--dedupe]
          Write each decade's 100 strongest collocations as text to OUT_DIR.
  records UNIGRAM_FILES BIGRAM_FILES OUT_DIR [--stop-list FILE ...]
          The same report from SequenceFiles of records and plain text stop lists.
  stages  CORPUS_DIR ROOT_DIR [--resume]
          Run the chained stages under ROOT_DIR, resuming from complete stages with --resume.

A corpus folder holds unigram_lines.parquet, bigram_lines.parquet and
stopwords.parquet.  Spark settings come from spark-submit or the environment;
set spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse

from colloscope.jobs import read_corpus, report_from_record_files
from colloscope.plans.collocations import top_collocations
from colloscope.plans.stages import run_stages
from colloscope.session import build_session
from colloscope.sources.stage import write_report


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="colloscope")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report")
    rep.add_argument("corpus_dir")
    rep.add_argument("out_dir")
    rep.add_argument("--order", default="strongest", choices=["strongest", "largest", "text"])
    rep.add_argument("--method", default="log", choices=["log", "product"])
    rep.add_argument("--dedupe", action="store_true")
    rec = sub.add_parser("records")
    rec.add_argument("unigram_files")
    rec.add_argument("bigram_files")
    rec.add_argument("out_dir")
    rec.add_argument("--stop-list", action="append", default=[])
    st = sub.add_parser("stages")
    st.add_argument("corpus_dir")
    st.add_argument("root_dir")
    st.add_argument("--resume", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "records":
        report_from_record_files(spark, args.unigram_files, args.bigram_files, args.stop_list, args.out_dir)
        return
    unigram_lines, bigram_lines, stopwords = read_corpus(spark, args.corpus_dir)
    if args.command == "report":
        report = top_collocations(unigram_lines, bigram_lines, stopwords, order=args.order, method=args.method,
                                  dedupe=args.dedupe)
        write_report(report, args.out_dir)
    else:
        run_stages(spark, unigram_lines, bigram_lines, stopwords, args.root_dir, resume=args.resume).count()


if __name__ == "__main__":
    main()
