"""Decade count tables kept up to date while shards are delivered and withdrawn.

A count store is a folder of changes.  Merging a named batch of lines writes one
delta: its counts, and the number of lines behind each, by (kind, w1, w2, decade).
Withdrawing shards writes the same with its signs turned.  A delta counts only once its
counts are committed (_SUCCESS), so a failed change leaves the store as it was.  The
stored tables are the per-key sums of all committed deltas; a key that no line stands
behind any more disappears.  A change therefore reads and writes only its own lines;
compact() folds the deltas into one base when they have piled up.  A base names the deltas it
holds, so that one committed late still counts.  Nothing is rewritten in place or deleted.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloscope.operators.counts import count_ngrams_by_decade, split_count_table
from colloscope.operators.parsing import StopList, as_stop_list, kept_ngrams
from colloscope.plans.collocations import REPORT_SIZE, top_collocations_from_counts
from colloscope.plans.stages import read_report
from colloscope.session import list_dirs, path_exists
from colloscope.sources.lines import tag_corpus
from colloscope.sources.stage import write_report

COUNT_KEY = ["kind", "w1", "w2", "decade"]


class CountStore:
    """Decade count tables as a base plus committed deltas under one root folder."""

    def __init__(self, spark: SparkSession, root: str, max_live_deltas: int = 32):
        """max_live_deltas: after a merge leaves more live deltas than this, they are compacted."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.max_live_deltas = max_live_deltas
        self._folded: dict[str, list[str]] = {}

    def _committed(self, folder: str) -> list[str]:
        return [d for d in list_dirs(self.spark, f"{self.root}/{folder}")
                if path_exists(self.spark, f"{d}/counts/_SUCCESS")]

    def _state(self) -> tuple[str | None, list[str], list[str]]:
        """The fullest committed base, if any, the deltas folded into it, and the committed others, by name."""
        bases = self._committed("bases")
        base = max(bases, default=None)  # names begin with the number of deltas
        if base is not None and base not in self._folded:
            self._folded[base] = [r.delta for r in self.spark.read.parquet(f"{base}/folded").collect()]
        folded = self._folded.get(base, [])
        return base, folded, sorted({d.rsplit("/", 1)[1] for d in self._committed("deltas")}.difference(folded))

    def _live(self) -> list[str]:
        """The folders whose sums are the stored counts."""
        base, _, deltas = self._state()
        return [*([base] if base else []), *(f"{self.root}/deltas/{d}" for d in deltas)]

    def current_version(self) -> str:
        """A name for the set of changes that the store holds, the same before and after compact()."""
        _, folded, deltas = self._state()
        return self._version(sorted(folded + deltas))

    @staticmethod
    def _version(deltas: list[str]) -> str:
        return f"{len(deltas):09d}-{hashlib.sha256(','.join(deltas).encode()).hexdigest()[:16]}"

    def _sums(self) -> DataFrame:
        """Occurrences and lines of every key that still has lines."""
        live = self._live()
        parts = self.spark.read.parquet(*(f"{d}/counts" for d in live))
        if len(live) > 1:
            parts = parts.groupBy(*COUNT_KEY).agg(F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"))
        return parts.where("lines != 0")

    def counts(self) -> DataFrame | None:
        """The stored combined count table, or None for an empty store."""
        return self._sums().drop("lines") if self._live() else None

    def changes(self, by: str = "batch") -> DataFrame | None:
        """The latest change of each batch or shard: batch or shard, number (they rise), withdrawn."""
        live = self._live()
        if not live:
            return None
        changes = self.spark.read.parquet(*(f"{d}/{by}_changes" for d in live))
        return changes.groupBy(by).agg(F.max("number").alias("number"), F.max_by("withdrawn", "number").alias("withdrawn"))

    def merge(self, batch: str, unigram_lines: DataFrame, bigram_lines: DataFrame,
              stopwords: DataFrame | StopList) -> DataFrame:
        """Add a named batch of line tables to the store; return the counts.

        A batch whose name was merged before changes nothing, unless it was withdrawn
        since.  One with a new name counts in full, whatever shards or rows it shares
        with earlier ones.  Only the batch itself is parsed, counted and written.
        """
        return self._change(batch, False, unigram_lines, bigram_lines, stopwords)

    def withdraw(self, batch: str, unigram_lines: DataFrame, bigram_lines: DataFrame,
                 stopwords: DataFrame | StopList) -> DataFrame:
        """Take shards back out of the store, as if they had never arrived; return the counts.

        The tables hold all lines of these shards.  They must have been merged, under this name or
        as part of other batches, with the same stop words.  A shard that was withdrawn before,
        under whatever name, stays as it is unless it was merged since.
        """
        return self._change(batch, True, unigram_lines, bigram_lines, stopwords)

    def _change(self, batch: str, withdrawn: bool, unigram_lines: DataFrame, bigram_lines: DataFrame,
                stopwords: DataFrame | StopList) -> DataFrame:
        changes = self.changes()
        latest = changes.where(F.col("batch") == batch).first() if changes is not None else None
        if latest is not None and latest.withdrawn == withdrawn:
            return self.counts()
        if withdrawn and changes is not None:
            gone = self.changes("shard").where("withdrawn").select("shard")
            unigram_lines, bigram_lines = (t.join(gone, "shard", "left_anti") for t in (unigram_lines, bigram_lines))
        shards = unigram_lines.select("shard").unionByName(bigram_lines.select("shard")).distinct()
        if withdrawn and shards.isEmpty():
            return self.counts()
        lines = tag_corpus(unigram_lines, bigram_lines, ["line_id", "value"])
        counted = count_ngrams_by_decade(kept_ngrams(lines, as_stop_list(stopwords), keep=[]), with_lines=True)
        if withdrawn:
            counted = counted.withColumns({c: -F.col(c) for c in ("occurrences", "lines")})
        number = self._next_number()
        out = f"{self.root}/deltas/d-{number:09d}-{uuid.uuid4().hex[:8]}"
        change = (F.lit(number).cast("long").alias("number"), F.lit(withdrawn).alias("withdrawn"))
        shards.select("shard", *change).write.parquet(f"{out}/shard_changes")
        self.spark.range(1).select(F.lit(batch).alias("batch"), *change).write.parquet(f"{out}/batch_changes")
        counted.write.parquet(f"{out}/counts")
        if len(self._live()) > self.max_live_deltas:
            self.compact()
        return self.counts()

    def _next_number(self) -> int:
        names = [d.rsplit("/", 1)[1] for d in list_dirs(self.spark, f"{self.root}/deltas")]
        return 1 + max((int(n.split("-")[1]) for n in names), default=0)

    def compact(self) -> None:
        """Fold every live delta into one new base; later reads skip the folded deltas."""
        _, folded, deltas = self._state()
        if len(self._live()) <= 1:
            return
        names = folded + deltas
        out = f"{self.root}/bases/base-{len(names):09d}-{uuid.uuid4().hex[:8]}"
        self.spark.createDataFrame([(name,) for name in names], "delta string").write.parquet(f"{out}/folded")
        for by in ("batch", "shard"):
            self.changes(by).write.parquet(f"{out}/{by}_changes")
        self._sums().write.parquet(f"{out}/counts")

    def _committed_report(self, version: str, k: int) -> str | None:
        done = [a for a in list_dirs(self.spark, f"{self.root}/reports/top-{k}/{version}") if path_exists(self.spark, f"{a}/_SUCCESS")]
        return done[-1] if done else None

    def report(self, k: int = REPORT_SIZE) -> DataFrame:
        """The collocation report of the stored counts.

        It is written as text (decade TAB w1 SP w2 TAB score) in an attempt folder under the
        store's version, and read back.  When an earlier version has a report, only the
        decades that later deltas touched are re-ranked and the rest are carried over: a
        pair's statistics depend only on its own decade's counts, so an untouched decade
        keeps identical rows.
        """
        _, folded, live = self._state()
        deltas = sorted(folded + live)
        if not deltas:
            raise ValueError("the count store is empty")
        current = self._committed_report(self._version(deltas), k)
        if current is not None:
            return read_report(self.spark, current)
        # An earlier version holds the first deltas only; one that lacks a late delta is none.
        earlier = [(n, r) for n in range(len(deltas) - 1, max(0, len(deltas) - 1 - self.max_live_deltas), -1)
                   if (r := self._committed_report(self._version(deltas[:n]), k)) is not None][:1]
        counts = self.counts()
        if earlier:
            n, previous = earlier[0]
            touched = self.spark.read.parquet(*(f"{self.root}/deltas/{d}/counts" for d in deltas[n:])).select("decade").distinct()
            tables = split_count_table(counts.join(touched, "decade", "left_semi"))
            fresh = top_collocations_from_counts(tables, k, totals_rows=tables.totals.count())
            carried = read_report(self.spark, previous).join(touched, "decade", "left_anti")
            report = fresh.unionByName(carried.select(*fresh.columns))
        else:
            tables = split_count_table(counts)
            report = top_collocations_from_counts(tables, k, totals_rows=tables.totals.count())
        out = f"{self.root}/reports/top-{k}/{self._version(deltas)}/attempt-{uuid.uuid4().hex[:12]}"
        write_report(report, out)
        return read_report(self.spark, out)
