"""Packs tokenized texts into training sequences of a fixed length, with little left empty.

Each partition tokenizes its texts and packs them by best fit, longest first.  Nearly full
sequences are final.  The others move on as items of their own: they meet in fewer tasks,
which pack them together by the same rule, until they fit into one task or more merging
would not bring them into fewer tasks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloscope.llm.tables import stored
from colloscope.llm.text_arrays import text_chunks

END_ID = 1
# The bytes of the letters A-Z, a-z and U+00C0 to U+00FF in UTF-8, but for two that only end the signs for times and divided by.
_LETTER_BYTES = bytes({*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)} - {0x97, 0xB7})
_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"
_COLUMNS = [field.split()[0] for field in _PIECE.split(", ")]


class WordTokenizer:
    """Token ids of UTF-8 texts by a `tokenizers` file whose tokens never span white space.

    The ids of each white-space-separated word are kept, so that a frequent word is
    tokenized once.  All are forgotten when there are more than `cached_words`, which take
    about 200 bytes each.
    """

    def __init__(self, path: str, cached_words: int):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._ends = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._ends[i] = token.endswith("</w>")
        self._ids: dict[bytes, bytes] = {}
        self._cached_words = cached_words

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        words = [text.split() for text in texts]
        if len(self._ids) > self._cached_words:
            self._ids.clear()
        self._learn(set(filterfalse(self._ids.__contains__, chain.from_iterable(words))))
        return [b"".join(map(self._ids.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        """Tokenize new words: those of letters alone together, as each ends in an end-of-word token."""
        known, plain, marked, other = self._ids, [], [], [m for m in (b",", b".") if m not in self._ids]
        for word in words.difference({b",", b"."}):
            rest = word.translate(None, _LETTER_BYTES)
            if not rest:
                plain.append(word)
            elif rest in (b",", b".") and word[-1:] == rest:
                marked.append(word)
            else:
                other.append(word)
        plain.extend({stem for word in marked if (stem := word[:-1]) not in words and stem not in known})
        # A word of ASCII letters is one item for the model itself, once the text is normalized.
        ascii_words = [word for word in plain if word.isascii()]
        if ascii_words:
            normalized = self._tokenizer.normalizer.normalize_str(b" ".join(ascii_words).decode()).split(" ")
            tokens = list(map(self._tokenizer.model.tokenize, normalized))
            buffer = np.array([t.id for word in tokens for t in word], "<u4").tobytes()
            cuts = np.cumsum([0, *map(len, tokens)]) * 4
            known.update(zip(ascii_words, [buffer[a:b] for a, b in pairwise(cuts.tolist())], strict=True))
        plain = [word for word in plain if not word.isascii()]
        for i in range(0, len(plain), 2000):
            part = plain[i : i + 2000]
            ids = np.array(self._encode([b" ".join(part).decode()])[0].ids, "<u4")
            cuts = ((np.flatnonzero(self._ends[ids]) + 1) * 4).tolist()
            buffer = ids.tobytes()
            known.update(zip(part, [buffer[a:b] for a, b in zip([0, *cuts], cuts)], strict=True))
        encoded = self._encode([word.decode("utf-8", "replace") for word in other])
        known.update((word, np.array(e.ids, "<u4").tobytes()) for word, e in zip(other, encoded, strict=True))
        known.update((word, known[word[:-1]] + known[word[-1:]]) for word in marked)

    def _encode(self, texts: list[str]):
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str, cached_words: int) -> WordTokenizer:
    """This process's tokenizer for a file; its words stay known from task to task."""
    if path not in _tokenizers:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _tokenizers[path] = WordTokenizer(path, cached_words)
    return _tokenizers[path]


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: dict[int, list[int]] = {}
    rooms, n_bins = 0, 0  # bit r is set while some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, n_bins
            n_bins += 1
        bins[item], offsets[item] = number, capacity - room
        left = room - length
        if left:
            stack = open_bins.setdefault(left, [])
            if not stack:
                rooms |= 1 << left
            stack.append(number)
    return bins, offsets


def _pack(table: dict[str, np.ndarray], capacity: int, level: int) -> Iterator[pa.RecordBatch]:
    """Pack the sequences so far (sequence_id, offset) as items into new ones."""
    if not len(table["doc_id"]):
        return
    order = np.lexsort((table["offset"], table["sequence_id"]))
    table = {k: v[order] for k, v in table.items()}
    firsts = np.flatnonzero(np.diff(table["sequence_id"], prepend=table["sequence_id"][0] - 1))
    lengths = np.add.reduceat(table["length"], firsts)
    bins, offsets = best_fit(lengths, capacity)
    fill = np.bincount(bins, weights=lengths).astype(np.int64)
    sizes = np.diff(firsts, append=len(table["doc_id"]))
    base = level << 56 | TaskContext.get().partitionId() << 32
    table["sequence_id"] = np.repeat(base + bins, sizes)
    table["offset"] = table["offset"] + np.repeat(offsets, sizes)
    table["fill"] = np.repeat(fill[bins], sizes)
    for i in range(0, len(table["doc_id"]), 50_000):
        yield pa.RecordBatch.from_arrays([_typed(table, c, i) for c in _COLUMNS], names=_COLUMNS)


def _typed(table: dict[str, np.ndarray], column: str, start: int) -> pa.Array:
    values = table[column][start : start + 50_000]
    if column == "doc_id":  # a null id travels as the least long
        return pa.array(values, pa.int64(), mask=values == np.iinfo(np.int64).min)
    return pa.array(values, pa.int32() if column == "piece" else pa.int64())


def _pack_texts(path: str, cached_words: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, parts = _tokenizer(path, cached_words), [np.zeros((0, 5), np.int64)]
        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).min).to_pylist()
            for first, chunk in text_chunks(batch.column("text")):
                rows = []
                for doc_id, ids in zip(doc_ids[first:], tokenizer.encode(chunk)):
                    ids += END_ID.to_bytes(4, "little")
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                parts.append(np.array(rows, np.int64))
        table = dict(zip(_COLUMNS, np.concatenate(parts).T, strict=False))
        n = len(table["doc_id"])
        yield from _pack(table | {"sequence_id": np.arange(n), "offset": np.zeros(n, np.int64)}, capacity, 0)

    return run


def _pack_again(capacity: int, level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b.set_column(0, "doc_id", b.column(0).fill_null(np.iinfo(np.int64).min)) for b in batches]
        if parts:
            table = pa.Table.from_batches(parts)
            yield from _pack({c: table.column(c).to_numpy().astype(np.int64) for c in _COLUMNS}, capacity, level)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, slack: int = 16,
                   per_task: int = 50_000, cached_words: int = 1_500_000) -> DataFrame:
    """Pack every text of `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    A document is its text's token ids and END_ID; a null or empty text is END_ID alone.
    Only documents longer than `capacity` are cut, into pieces of that length and a rest.
    Returns one row for each piece: doc_id, piece (from 0), start (its document's tokens
    before it), length, ids_crc32 (checksum of its ids as little-endian unsigned 32-bit
    integers), sequence_id, offset (tokens before it in the sequence, without gaps).
    Repeated rows are packed as often as they come; an empty table gives no rows; other
    columns are ignored.  A sequence with at most `slack` free tokens is final; about
    `per_task` of the others meet in one task.  Each Python worker remembers the ids of up to
    about `cached_words` words: more take memory, fewer take time.
    """
    if capacity < 1 or capacity > 1 << 20:
        raise ValueError("capacity must lie between 1 and 2^20 tokens")
    packed = stored(docs.select("doc_id", "text").mapInArrow(_pack_texts(tokenizer_path, cached_words, capacity), _PIECE), "packed-0")
    done, tasks, level = None, packed.rdd.getNumPartitions() + 1, 0
    while True:
        full = packed.where(F.col("fill") >= capacity - slack)
        rest = packed.where(F.col("fill") < capacity - slack)
        merged_into = -(-rest.select("sequence_id").where("offset = 0").count() // per_task)
        if merged_into == 0 or (level and merged_into >= tasks):
            full = packed
        done = full if done is None else done.unionByName(full)
        if full is packed:
            return done.drop("fill")
        tasks, level = merged_into, level + 1
        packed = stored(rest.repartition(tasks, "sequence_id").mapInArrow(_pack_again(capacity, level), _PIECE), f"packed-{level}")
        if tasks == 1:
            return done.unionByName(packed).drop("fill")
