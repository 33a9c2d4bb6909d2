"""Finds stretches of a text that repeat with a period, such as looped sentences, and collapses them.

A run is a stretch of words in which words `period` apart are equal.  Whether one is there
is tested at a grid of places for every period, with gaps as wide as the shortest run allows,
so that all tests of a text of n words come to about n ln n.  A place whose word is equal one
period on is extended both ways to the exact ends of the run.

The extension compares long stretches at once.  A run-length grammar is built by recompression:
equal neighbouring symbols become one symbol, then certain pairs of different neighbours do, and
so on, until little is left.  Equal stretches are compressed alike except near their ends, so two
places are compared by climbing to larger symbols while these are equal and descending where
they differ, in a number of steps that grows with the logarithm of the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from colloscope.llm.text_arrays import text_chunks

# Texts that are searched together; memory is about 50 bytes for each of these, or of one longer text.
CHUNK_BYTES = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class Grammar:
    """The symbols of all levels of a recompressed word sequence, the words themselves first.

    Each node stands for a stretch of the sequence; nodes of one level with equal symbols
    stand for equal stretches.  No place may hold the symbol of the first or the last one.
    """

    def __init__(self, words: np.ndarray):
        levels, base = [], 0
        symbols, lengths = words.astype(np.int64), np.ones(len(words), np.int32)
        children = [np.full(len(words), -1, np.int32)] * 2
        blocks = False
        while True:
            blocks = not blocks
            if blocks:
                inner = symbols[1:] == symbols[:-1]
                if not inner.any():
                    continue
            else:
                # A symbol's bit says whether it opens or closes a pair; pairs never overlap.
                closes = (symbols * 0x9E3779B1 + len(levels) * 0x85EBCA77 >> 15 & 1).astype(bool)
                inner = ~closes[:-1] & closes[1:]
            starts = np.flatnonzero(np.concatenate([[True], ~inner])).astype(np.int32)
            ends = np.append(starts[1:], np.int32(len(symbols))) - np.int32(1)
            if not blocks and len(starts) > 0.95 * len(symbols):
                break
            sizes = ends - starts + 1
            is_first, is_last = np.append(True, ~inner), np.append(~inner, True)
            parents = np.cumsum(is_first, dtype=np.int32) - np.int32(1)
            ahead = behind = np.ones(len(symbols), np.int32)
            if blocks:
                places = np.arange(len(symbols), dtype=np.int32)
                ahead, behind = ends[parents] - places + 1, places - starts[parents] + 1
            levels.append((symbols.astype(np.int32), lengths, parents + np.int32(base + len(symbols)), is_first, is_last, ahead, behind, *children))
            children = [starts + np.int32(base), ends + np.int32(base)]
            # A block is its symbol and size; a pair is both symbols, or one and no other.
            second = sizes if blocks else np.where(sizes == 2, symbols[ends] + 1, 0)
            lengths = np.add.reduceat(lengths, starts)
            base += len(symbols)
            symbols = pd.factorize(symbols[starts] * (int(second.max()) + 1) + second)[0]
        top = np.zeros(len(symbols), bool)
        one = np.ones(len(symbols), np.int32)
        levels.append((symbols.astype(np.int32), lengths, one, top, top, one, one, *children))
        self._symbols, self._lengths, self._parents, is_first, is_last, ahead, behind, firsts, lasts = map(np.concatenate, zip(*levels))
        self._ways = {1: (is_first, firsts, ahead), -1: (is_last, lasts, behind)}

    def common(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        """How many words are equal from places a and b on, ahead (way 1) or behind (way -1)."""
        is_edge, edge_child, equal_siblings = self._ways[way]
        found, queries = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(queries):
            same = self._symbols[a] == self._symbols[b]
            # Equal: step over as many equal siblings as both have, and climb where larger symbols begin.
            x, y = a[same], b[same]
            steps = np.minimum(equal_siblings[x], equal_siblings[y])
            found[queries[same]] += steps.astype(np.int64) * self._lengths[x]
            x, y = x + way * steps, y + way * steps
            climbs = is_edge[x] & is_edge[y]
            x, y = np.where(climbs, self._parents[x], x), np.where(climbs, self._parents[y], y)
            # Different: look at the smaller symbols inside; two different words end the search.
            differ = ~same & (edge_child[a] >= 0)
            a, b = np.concatenate([x, edge_child[a[differ]]]), np.concatenate([y, edge_child[b[differ]]])
            queries = np.concatenate([queries[same], queries[differ]])
        return found


def _candidates(words: np.ndarray, sizes: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places whose word is equal one period on, and that period; texts lie in order of falling size."""
    ends = np.cumsum(sizes + 1)  # a separator follows each text
    places, periods = [], []
    for period in range(1, int(sizes[0]) // 2 + 1):
        long_enough = np.searchsorted(-sizes, -max(2 * period, min_length), side="right")
        if not long_enough:
            break
        end, gap = ends[long_enough - 1], max(period, min_length - period)
        found = np.flatnonzero(words[0 : end - period : gap] == words[period:end:gap])
        if len(found):
            places.append(found * gap)
            periods.append(np.full(len(found), period))
    empty = [np.zeros(0, np.int64)]
    return np.concatenate(places or empty), np.concatenate(periods or empty)


def periodic_runs(texts: list[np.ndarray], min_length: int) -> list[np.ndarray]:
    """All runs (start, length, period) of each sequence of word numbers, by start and period."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    if not len(texts) or sizes[0] < min_length:
        return runs
    # Every text ends in a number of its own, so that no run crosses its border; one stands before all.
    own = int(max(t.max(initial=0) for t in texts)) + 1
    words = np.concatenate([part for n, i in enumerate(order) for part in (texts[i], [own + n])])
    starts = np.cumsum(sizes + 1) - sizes - 1
    places, periods = _candidates(words, sizes, min_length)
    row = np.searchsorted(starts, places, side="right") - 1
    inside = places + periods < starts[row] + sizes[row]
    places, periods, row = places[inside], periods[inside], row[inside]
    if not len(places):
        return runs
    grammar = Grammar(np.concatenate([[own + len(texts)], words]))
    ahead = grammar.common(places + 1, places + periods + 1, 1)
    behind = grammar.common(places, places + periods, -1)
    first, length = places - behind, ahead + behind + periods
    long_enough = length >= np.maximum(min_length, 2 * periods)
    found = np.stack([row, first - starts[row], length, periods])[:, long_enough]
    found = found[:, np.lexsort(found[::-1])]
    # The same stretch also repeats with multiples of its period: the smallest counts.
    new = np.ones(found.shape[1], bool)
    new[1:] = (np.diff(found[:3]) != 0).any(axis=0)
    found = found[:, new]
    found = found[:, np.lexsort((found[3], found[1], found[0]))]
    cuts = np.searchsorted(found[0], np.arange(len(texts) + 1))
    for n in np.flatnonzero(np.diff(cuts)):
        runs[order[n]] = found[1:, cuts[n] : cuts[n + 1]].T
    return runs


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, without those that lie in a run behind its first period."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def collapse_periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """The periodic runs of every row of `docs` (doc_id, text), and the text with each run cut to one period.

    Words are parted by blanks, tabs and line breaks of ASCII.  A run is a stretch of at least
    `min_length` words and two periods, under its smallest period, that no neighbouring word
    prolongs.  Returns doc_id, n_words, runs (start in words from 0, length, period; in order
    of start and period) and collapsed: the words outside of runs and those of each run's first
    period, joined by single blanks.  Null and empty texts have no words, no runs and an empty
    `collapsed`; each row gives one row, repeated ones too, and an empty table none.  Other
    columns are ignored.  A very long text is searched whole, in about 200 bytes of memory a word.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                numbers, words = _Numbers(), [text.split() for text in texts]
                found = periodic_runs([np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in words], min_length)
                flat = np.concatenate(found)
                runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN))
                cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([len(w) for w in words], pa.int64()),
                     pa.ListArray.from_arrays(cuts, runs), pa.array(map(_collapsed, words, found), pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(search, _FOUND)
