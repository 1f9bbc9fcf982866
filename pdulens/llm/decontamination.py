"""Search of training documents for copies of benchmark items, edited ones included.

Every run of three words of an item is a seed.  A seed found in a document gives a place
to compare, and a Smith-Waterman alignment of the words there with the item scores
the copy, whatever words were changed, added or left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pdulens.llm.tables import small_batches, small_side, stored
from pdulens.llm.words import HashIndex, Words, text_buffers, text_groups

SEED_WORDS = 3
#: Places that seeds propose, held in memory at a time.
HELD = 1_000_000
GAP = MISMATCH = 0.5
#: Words of text compared at a time.
CELLS = 1 << 18


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of rows of word hashes (0: padding): 1 for a match, less for an edit."""
    pairs, width = texts.shape
    slope = np.arange(width) * GAP
    above, best = np.zeros((pairs, width)), np.zeros(pairs)
    for column in items.T:
        same = (texts == column[:, None]) & (column[:, None] != 0)
        row = np.where(same, 1.0, -MISMATCH)
        row[:, 1:] += above[:, :-1]
        np.maximum(row, above - GAP, out=row)
        np.maximum(row, 0, out=row)
        # A gap in the item: the best earlier cell less the distance to it.
        above = np.maximum.accumulate(row + slope, axis=1) - slope
        np.maximum(best, above.max(axis=1), out=best)
    return best


class ItemSeeds:
    """The words of benchmark items and where their seeds lie in them."""

    def __init__(self, ids: list, texts: list):
        self.ids, words = ids, Words(*text_buffers(pa.array(texts, pa.string())))
        self.words, self.bounds = words.hashes, words.bounds
        known, self.number = np.unique(self.words, return_inverse=True)
        self.known = HashIndex(known)
        seeds, bounds = words.shingles(SEED_WORDS)
        item = np.repeat(np.arange(len(ids)), np.diff(bounds))
        order = np.argsort(seeds, kind="stable")
        keys, first = np.unique(seeds[order], return_index=True)
        self.item, self.at = item[order], (np.arange(len(seeds)) - bounds[:-1][item])[order]
        self.keys, self.first = HashIndex(keys), np.append(first, len(order))
        # Items too short for a seed are sought as they are.
        size, self.short = np.diff(self.bounds), []
        for n in range(1, SEED_WORDS):
            found, bounds = words.shingles(n)
            items = np.flatnonzero(size == n)
            if len(items):
                self.short.append((n, found[bounds[:-1][items]], items))

    def _places(self, words: Words, least: float) -> np.ndarray:
        """Distinct (text, item, start / item's size) where a seed lies and the text has enough of the item's words."""
        size = np.diff(self.bounds)
        h, bounds = words.shingles(SEED_WORDS)
        key = self.keys.find(h)
        hit = np.flatnonzero(key >= 0)
        key = key[hit]
        times = self.first[key + 1] - self.first[key]
        after = np.cumsum(times)
        cuts = np.flatnonzero(np.diff(after // HELD, prepend=0, append=-1))
        places, a = [np.zeros((0, 3), np.int64)], 0
        for b in cuts:
            n = times[a:b]
            seed = np.repeat(self.first[key[a:b]] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
            text = np.repeat(np.searchsorted(bounds, hit[a:b], "right") - 1, n)
            start = np.repeat(hit[a:b], n) - bounds[text] - self.at[seed]
            found = np.stack([text, self.item[seed], start // size[self.item[seed]]], 1)
            places.append(self._with_words(words, np.unique(found, axis=0), least))
            a = b
        return np.unique(np.concatenate(places), axis=0)

    def _with_words(self, words: Words, place: np.ndarray, least: float) -> np.ndarray:
        """The places whose text has at least the share `least` of the item's words; no other can score as much."""
        texts, first = np.unique(place[:, 0], return_index=True)
        keep, present = np.zeros(len(place), bool), np.zeros(len(self.known.keys) + 1, bool)
        for t, a, b in zip(texts, first, np.append(first, len(place))[1:], strict=True):
            number = self.known.find(words.hashes[words.bounds[t]:words.bounds[t + 1]])
            present[number] = True
            present[-1] = False  # where unknown words went
            items, at = np.unique(place[a:b, 1], return_inverse=True)
            size = self.bounds[items + 1] - self.bounds[items]
            ends = np.cumsum(size)
            own = np.repeat(self.bounds[items] - ends + size, size) + np.arange(ends[-1])
            keep[a:b] = (np.add.reduceat(present[self.number[own]].astype(np.int64), ends - size) >= least * size)[at]
            present[number] = False
        return place[keep]

    def search(self, words: Words, least: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, score) of each item of which a text holds a copy with at least this score.

        A word added to a copy costs GAP, so one that still scores `least` is longer than
        its item by a known share at most.  The text around a seed is compared that far.
        """
        more = (1 - least) / GAP
        place = self._places(words, least)
        size = np.diff(self.bounds)[place[:, 1]]
        place, size = place[np.argsort(size, kind="stable")], np.sort(size)
        found: dict[tuple[int, int], float] = {}
        at = 0
        while at < len(place):
            rows = slice(at, at + max(1, min(512, int(CELLS // ((2 + 2 * more) * size[min(len(size), at + 512) - 1])))))
            (t, i, s), n = place[rows].T, size[rows]
            longest = int(n.max())
            column = np.arange(longest)
            inside = column < n[:, None]
            items = np.where(inside, self.words[np.where(inside, self.bounds[i][:, None] + column, 0)], np.uint64(0))
            around = np.ceil(more * n).astype(np.int64)
            column = np.arange(int((2 * n + 2 * around).max()))
            word = (words.bounds[t] + s * n - around)[:, None] + column
            inside = (word >= words.bounds[t][:, None]) & (word < words.bounds[t + 1][:, None]) & (column < (2 * n + 2 * around)[:, None])
            texts = np.where(inside, words.hashes[np.where(inside, word, 0)], np.uint64(1))
            scores = align(items, texts) / n
            for a, b, score in zip(t.tolist(), i.tolist(), scores.tolist(), strict=True):
                if score >= least:
                    found[a, b] = max(score, found.get((a, b), 0))
            at = rows.stop
        for n, keys, items in self.short:
            h, bounds = words.shingles(n)
            for key, item in zip(keys, items.tolist(), strict=True):
                for text in np.unique(np.searchsorted(bounds, np.flatnonzero(h == key), "right") - 1).tolist():
                    found[text, item] = 1.0
        yield from ((a, b, score) for (a, b), score in sorted(found.items()))


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, block_items: int = 20_000) -> DataFrame:
    """(doc_id, item_id, score) for each document that holds a copy of a benchmark item.

    docs has doc_id and text, benchmark item_id and text.  The score is the alignment's
    share of a whole copy: 1 for a literal one, less by each edit; `least` is the least
    reported.  Items are sought in blocks of about block_items, so a benchmark of any
    size is searched with bounded memory; each block reads the documents once.  A copy has
    three neighbouring words of the item unchanged at least; an item of one or two words is
    found where it stands as it is.  Null and empty texts and items hold nothing, and
    repeated rows are searched each for itself.
    """
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    blocks = -(-items.count() // block_items)
    item_kind = items.schema["item_id"].dataType
    found = docs.limit(0).select("doc_id", F.lit(None).cast(item_kind).alias("item_id"), F.lit(None).cast("double").alias("score"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (str(r.item_id), r.text))
        seeds = ItemSeeds([r.item_id for r in rows], [r.text for r in rows])
        found = found.unionByName(_search_block(docs, seeds, least, item_kind))
    return found


def _search_block(docs: DataFrame, seeds: ItemSeeds, least: float, item_kind: DataType) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(seeds)

    @F.arrow_udf("array<struct<item: int, score: double>>")
    def copies(texts: pa.Array) -> pa.Array:
        found = [[] for _ in range(len(texts))]
        for first, _, data, offsets in text_groups(texts):
            for text, item, score in shared.value.search(Words(data, offsets), least):
                found[first + text].append({"item": item, "score": score})
        return pa.array(found, pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64())])))

    # As an Arrow table, since a list would go through further Python processes, which then stay.
    names = docs.sparkSession.createDataFrame(pa.table({"item": pa.array(range(len(seeds.ids)), pa.int32()),
                                                        "item_id": pa.array(seeds.ids, to_arrow_type(item_kind))}))
    hits = small_batches(docs).select("doc_id", F.explode(copies("text")).alias("hit")).select("doc_id", "hit.item", "hit.score")
    return hits.join(F.broadcast(names), "item").select("doc_id", "item_id", "score")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that hold no copy of a benchmark item; those with a null id stay only if none of them does."""
    found = stored(find_contamination(docs, benchmark, least).select(F.col("doc_id").alias("_hit")).distinct(), "contaminated")
    return docs.join(small_side(found), docs["doc_id"].eqNullSafe(found["_hit"]), "left_anti")
