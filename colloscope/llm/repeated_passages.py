"""Removes passages that an earlier document holds too, by seeds that are extended to whole repeats.

Of every few words one five-word sequence, the one with the least hash, is an anchor: the choice
depends on the words alone, so that equal passages have equal anchors.  Documents meet at equal
anchors.  There a match is extended word by word to both sides, by comparing the passages of the
wanted length around the anchor; those that continue each other make up the longest repeats.

Passages that repeat within one batch of texts are resolved before anything is shuffled, so that
a passage that stands in a third of all documents reaches its anchor's task once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored
from colloscope.llm.text_arrays import WHITE_SPACE, SpanHasher, byte_table, mix, split_words, text_chunks

ANCHOR_WORDS = 5
# Passages that are compared at once, before the shuffle and after it.
BATCH_PASSAGES = 1_000_000
_CONTEXT_BYTES = 5
_NO_ID = np.iinfo(np.int64).min
_WORDS = byte_table(WHITE_SPACE, lower=False)
_SEED = "anchor long, doc_id long, place long, covered int, contexts binary"
_REPEAT = pa.struct([("start", pa.int64()), ("length", pa.int64())])


def _sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each `size` words in a row."""
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(hashes)]
    return mix(hashes)


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the least hash among each `width` in a row, the first of equal ones."""
    least, places, size = hashes, np.arange(len(hashes)), 1
    while size < width:
        step = min(size, width - size)
        later = least[step:] < least[: len(least) - step]
        places = np.where(later, places[step:], places[: len(places) - step])
        least = np.where(later, least[step:], least[: len(least) - step])
        size += step
    return places


def _passages(texts: list[bytes], ids: np.ndarray, size: int) -> np.ndarray:
    """For each passage of `size` words: its hash, its anchor's hash and place, its document, and its own place."""
    words = split_words(texts, _WORDS)
    if len(words.starts) < size:
        return np.zeros((5, 0), np.int64)
    hasher = SpanHasher(words.data)
    hashes = hasher(words.starts, words.ends)
    anchors = _sequence_hashes(hashes, ANCHOR_WORDS)
    anchor_places = _least_places(anchors, size - ANCHOR_WORDS + 1)
    whole = np.flatnonzero(words.rows[: len(hashes) - size + 1] == words.rows[size - 1 :])
    rows = words.rows[whole]
    # Two rows may share an id; a part of the text's hash tells them apart.
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    tags = hasher(np.concatenate([[0], text_ends[:-1]]), text_ends) >> np.uint64(48)
    places = (whole - np.searchsorted(words.rows, rows)) << 16 | tags[rows].astype(np.int64)
    anchored = anchor_places[whole]
    return np.stack([_sequence_hashes(hashes, size)[whole].view(np.int64), anchors[anchored].view(np.int64), anchored, ids[rows], places])


def _seen_earlier(passages: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each passage (a hash) also stands under a smaller id."""
    order = np.argsort(passages)
    new = np.concatenate([[True], np.diff(passages[order]) != 0])
    firsts = np.flatnonzero(new)
    smallest = np.minimum.reduceat(ids[order], firsts)
    seen = np.empty(len(ids), bool)
    seen[order] = ids[order] > smallest[np.cumsum(new) - 1]
    return seen


def _seeds(parts: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each anchor of each text, with the passages that it stands for."""
    passages, anchors, _, ids, places = np.concatenate(parts, axis=1)
    part = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    anchored = np.concatenate([p[2] for p in parts])
    firsts = np.flatnonzero((np.diff(anchored, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    sizes = np.diff(firsts, append=len(ids))
    seen = _seen_earlier(passages, ids)
    covered = np.bitwise_or.reduceat(seen.astype(np.int32) << (np.arange(len(ids)) - np.repeat(firsts, sizes)).astype(np.int32), firsts)
    is_open = covered + 1 < 1 << sizes
    # A seed without open passages meets no others, so its document's id deals it out instead of a frequent anchor.
    keys = np.where(is_open, anchors[firsts], ids[firsts])
    contexts = passages[np.repeat(is_open, sizes)].view(np.uint8).reshape(-1, 8)[:, :_CONTEXT_BYTES]
    offsets = np.cumsum([0, *(sizes * is_open * _CONTEXT_BYTES)]).astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(contexts))])
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(ids[firsts]), pa.array(places[firsts]), pa.array(covered), binary],
                                      names=["anchor", "doc_id", "place", "covered", "contexts"])


def _extend(seeds: pa.Table) -> pa.RecordBatch:
    """The seeds, each with the passages covered that stand under a smaller id at an equal anchor."""
    anchors, ids, places, covered = (seeds.column(c).to_numpy() for c in ("anchor", "doc_id", "place", "covered"))
    column = seeds.column("contexts").combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset :][: len(column) + 1]
    sizes = np.diff(offsets) // _CONTEXT_BYTES
    contexts = np.zeros((sizes.sum(), 8), np.uint8)
    if len(contexts):
        data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        contexts[:, :_CONTEXT_BYTES] = data.reshape(-1, _CONTEXT_BYTES)
        seed = np.repeat(np.arange(len(ids)), sizes)
        passages = mix(contexts.view(np.uint64).ravel() ^ mix(anchors.view(np.uint64))[seed])
        seen = np.flatnonzero(_seen_earlier(passages.view(np.int64), ids[seed]))
        covered = covered.copy()
        firsts = np.cumsum(sizes) - sizes
        np.bitwise_or.at(covered, seed[seen], (1 << (seen - firsts[seed[seen]])).astype(np.int32))
    found = covered > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(places[found]), pa.array(covered[found])], names=["doc_id", "place", "covered"])


def _repeats(text: bytes, n_words: int, places: np.ndarray, covered: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each longest stretch of covered passages of a text."""
    tag = SpanHasher(_WORDS[np.frombuffer(text + b"\n", np.uint8)])(np.array([0]), np.array([len(text) + 1]))[0] >> np.uint64(48)
    mine = places & 0xFFFF == int(tag)
    places, covered = places[mine] >> 16, covered[mine]
    edges = np.zeros(n_words + 1, np.int64)
    for i in range(int(covered.max(initial=0)).bit_length()):
        starts = places[covered >> i & 1 == 1] + i
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + size, -1)
    inside = np.concatenate([[False], np.cumsum(edges) > 0])
    borders = np.flatnonzero(np.diff(inside))
    return borders[::2], borders[1::2]


def remove_repeated_passages(docs: DataFrame, min_words: int = 13, bytes_per_task: int = 16_000_000) -> DataFrame:
    """Every row of `docs` (doc_id, text) without the passages that a row with a smaller doc_id holds too.

    Words are parted by blanks, tabs and line breaks of ASCII.  A word goes if it lies in
    `min_words` words in a row that also stand in a row with a smaller doc_id, as that row was given.
    Returns doc_id, n_words, repeats (start in words from 0 and length of each longest stretch that
    goes) and kept: the other words, joined by single blanks.  Null and empty texts have no words
    and an empty `kept`; repeated rows cover nothing in each other and stay repeated; a null
    doc_id is smaller than any other; an empty table gives no rows; other columns are ignored.
    Each task of the search compares the passages of about `bytes_per_task` bytes of text.
    """
    if not ANCHOR_WORDS <= min_words <= ANCHOR_WORDS + 30:
        raise ValueError(f"min_words must lie between {ANCHOR_WORDS} and {ANCHOR_WORDS + 30}")

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, n = [], 0
        for batch in batches:
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for first, texts in text_chunks(batch.column("text")):
                parts.append(_passages(texts, ids[first:], min_words))
                n += parts[-1].shape[1]
                if n >= BATCH_PASSAGES:
                    yield _seeds(parts)
                    parts, n = [], 0
        if n:
            yield _seeds(parts)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their anchors; what is left at a cut waits for the rest of its anchor's rows.
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n * 4 >= BATCH_PASSAGES:
                seeds = pa.Table.from_batches(waiting)
                anchors = seeds.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield _extend(seeds.slice(0, cut))
                waiting = seeds.slice(cut).to_batches()
                n = seeds.num_rows - cut
        if waiting:
            yield _extend(pa.Table.from_batches(waiting))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("found")
            for first, texts in text_chunks(batch.column("text")):
                sizes, kept, repeats = [], [], []
                for row, text in enumerate(texts, first):
                    words = text.split()
                    sizes.append(len(words))
                    starts = ends = np.zeros(0, np.int64)
                    if found[row].is_valid:
                        seeds = found[row].values
                        starts, ends = _repeats(text, len(words), seeds.field("place").to_numpy(), seeds.field("covered").to_numpy(), min_words)
                    repeats.append(np.stack([starts, ends - starts], axis=1))
                    kept.append(b" ".join([w for a, b in zip([0, *ends], [*starts, len(words)]) for w in words[a:b]] if len(starts) else words))
                flat = np.concatenate(repeats)
                stretches = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(2)], fields=list(_REPEAT))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, repeats)]).astype(np.int32), stretches),
                     pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "repeats", "kept"])

    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = min(max(1, -(-size // bytes_per_task)), 100_000)
    seeds = docs.mapInArrow(seed, _SEED).repartition(tasks, "anchor").sortWithinPartitions("anchor")
    covered = seeds.mapInArrow(extend, "doc_id long, place long, covered int")
    # Stored, so that its size decides whether it is sent to the texts or they are shuffled to meet it.
    found = stored(covered.groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_list(F.struct("place", "covered")).alias("found")), "repeats")
    joined = docs.join(found, F.coalesce("doc_id", F.lit(int(_NO_ID))) == found["found_in"], "left")
    return joined.select("doc_id", "text", "found").mapInArrow(
        clean, "doc_id long, n_words long, repeats array<struct<start: long, length: long>>, kept string")
