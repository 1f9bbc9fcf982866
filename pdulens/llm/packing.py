"""Packing of tokenised documents into training sequences of fixed capacity.

A sequence's cost grows linearly with its tokens and with the square of each piece
inside it, as attention does.  Pieces are placed in descending size, each into the
cheapest sequence with room for it, so sequences cost about the same.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from pdulens.llm.tables import small_batches
from pdulens.llm.words import HashIndex, Words, text_groups

PLAIN = re.compile(r"([A-Za-z]+)([!-&(-/:-;=?@\[-`{}~]*)")
PIECES = ("doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, cost double")


class WordTokenizer:
    """Token ids of texts by a tokenizer that never joins text across white space.

    Such a tokenizer gives a text the ids of its words, one after another.  The ids of
    each distinct word are kept, up to max_words of them, so only new words are encoded.
    The tokenizer lower-cases, and takes runs of letters and of signs apart, so ASCII
    letters with signs after them go to its byte-pair model as they are.
    """

    def __init__(self, path: str, max_words: int = 700_000):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex(np.zeros(0, np.uint64))
        self.ids, self.first, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Adds words with these sorted new hashes."""
        model = self.tokenizer.model.tokenize
        size, found = np.zeros(len(words), np.int64), []
        for k in range(0, len(words), 10_000):
            split = [PLAIN.fullmatch(w) for w in words[k:k + 10_000]]
            others = iter(self.tokenizer.encode_batch_fast([w for w, m in zip(words[k:], split, strict=False) if not m],
                                                           add_special_tokens=False))
            ids = [[t.id for part in m.groups() if part for t in model(part.lower())] if m else next(others).ids for m in split]
            size[k:k + len(ids)] = list(map(len, ids))
            found.append(np.fromiter(itertools.chain.from_iterable(ids), np.uint32))
        at = np.searchsorted(self.index.keys, keys)
        self.first = np.insert(self.first, at, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.ids = np.concatenate([self.ids, *found])
        self.index = HashIndex(np.insert(self.index.keys, at, keys))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        """The ids of each text of a buffer (see words.text_groups)."""
        words = Words(data, offsets, lower=False)
        at = self.index.find(words.hashes)
        if (at < 0).any():
            if len(self.first) > self.max_words:
                self._forget()
                at[:] = -1
            missing = np.flatnonzero(at < 0)
            keys, example = np.unique(words.hashes[missing], return_index=True)
            example, held = missing[example], data[int(offsets[0]):int(offsets[-1])].tobytes()
            s, e = (x[example] - int(offsets[0]) for x in (words.starts, words.ends))
            self._learn(keys, [held[a:b].decode() for a, b in zip(s.tolist(), e.tolist(), strict=True)])
            at = self.index.find(words.hashes)
        size = self.size[at]
        after = np.cumsum(size)
        ids = self.ids[np.repeat(self.first[at] - after + size, size) + np.arange(int(size.sum()))]
        return np.split(ids, np.concatenate([[0], after])[words.bounds[1:-1]])


@functools.lru_cache(1)
def _encoder(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps the words it knows from task to task.

    It starts no threads of its own, each with memory to itself: Spark runs a task on every core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def place(sizes: np.ndarray, capacity: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Places documents of these sizes: (document, start, length, sequence, offset) of each piece.

    What a document holds in whole capacities fills sequences of its own.  The rest go,
    in descending size, to the cheapest of just enough sequences; one that fits nowhere
    whole is cut over the sequences with the most room.  Only one sequence keeps a gap.
    """
    out, sequence, rest = [], 0, []
    for doc, size in enumerate(sizes.tolist()):
        full = size // capacity
        for k in range(full):
            out.append((doc, k * capacity, capacity, sequence, 0))
            sequence += 1
        if size % capacity:
            rest.append((size % capacity, doc, full * capacity))
    rest.sort(key=lambda r: (-r[0], r[1]))
    total = sum(r[0] for r in rest)
    count = -(-total // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)
    if count:
        room[-1] = total - (count - 1) * capacity
    used = np.zeros(count, np.int64)
    for size, doc, start in rest:
        while size:
            fits = np.where(room >= size, cost, np.inf)
            at = int(fits.argmin())
            if fits[at] == np.inf:
                at = int(room.argmax())
            n = min(size, int(room[at]))
            out.append((doc, start, n, sequence + at, int(used[at])))
            room[at] -= n
            used[at] += n
            cost[at] += linear * n + quadratic * n * n
            size, start = size - n, start + n
    return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
                   linear: float = 1.0, quadratic: float = 1 / 2048, chunk_tokens: int = 1 << 20) -> DataFrame:
    """Packs (doc_id, text) into sequences of at most `capacity` tokens; one row per piece.

    A document's tokens are its ids by the tokenizer file and then end_id; a null text
    counts as empty.  Each row has the piece's first token in its document (start), its
    length, the CRC-32 of its ids as little-endian 32-bit words, the document's tokens,
    the sequence, its place there (offset) and its cost.  Documents are packed where
    they are read, in chunks of about chunk_tokens, so nothing is shuffled and each
    chunk leaves at most one sequence with a gap.  Repeated ids are packed once per row.
    The tokenizer must not join text across white space (see WordTokenizer).
    """
    docs.sparkSession.sparkContext.addFile(tokenizer)
    name = tokenizer.rsplit("/", 1)[-1]

    kind = dict(docs.dtypes)["doc_id"]
    arrow_kind = to_arrow_type(docs.schema["doc_id"].dataType)

    def packed(ids: list, tokens: list[np.ndarray], base: int) -> tuple[pa.RecordBatch, int]:
        sizes = np.array([len(t) for t in tokens])
        pieces = place(sizes, capacity, linear, quadratic)
        doc, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
        crc = [zlib.crc32(tokens[d][s:s + n].astype("<u4").tobytes()) for d, s, n, _, _ in pieces]
        columns = [pa.array(ids, arrow_kind).take(pa.array(doc)),
                   start, length, np.array(crc, np.int64), sizes[doc], sequence + base, offset,
                   linear * length + quadratic * length.astype(float) ** 2]
        names = [c.split()[0] for c in PIECES.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names), \
            int(sequence.max()) + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(SparkFiles.get(name))
        end = np.array([end_id], np.uint32)
        base = TaskContext.get().partitionId() << 40
        ids, tokens, held = [], [], 0
        parts = ((b["doc_id"][first:last], data, offsets) for b in batches
                 for first, last, data, offsets in text_groups(b["text"], 2 << 20))
        for part, data, offsets in parts:
            ids += part.to_pylist()
            new = [np.append(t, end) for t in encoder.encode(data, offsets)]
            tokens += new
            held += sum(map(len, new))
            if held >= chunk_tokens:
                batch, n = packed(ids, tokens, base)
                yield batch
                base, ids, tokens, held = base + n, [], [], 0
        if ids:
            yield packed(ids, tokens, base)[0]

    return small_batches(docs).select("doc_id", "text").mapInArrow(pack, PIECES.format(kind=kind))
