"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are whole words without punctuation.  All of them enter the vectors; those that
tell toxic from other examples weigh more.  A block-max inverted index finds the nearest
examples exactly, skipping blocks that cannot hold one.  The neighbours vote with their
cosines, and votes are calibrated on the examples themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import labelled_sample
from pdulens.llm.words import HashIndex, Words, text_groups

BLOCK = 64
#: Chi-squared value (one degree of freedom) from which a term counts as telling.
#: Its square root then multiplies the term's TF-IDF weight.
TELLING = 30.0
#: Each byte, with a space for ASCII punctuation.
_PLAIN = np.array([32 if c < 128 and not chr(c).isalnum() else c for c in range(256)], np.uint8)


def term_hashes(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The hashes of each text's words, in lower case and without punctuation."""
    words = Words(_PLAIN[data[offsets[0]:offsets[-1]]], offsets - offsets[0])
    return np.split(words.hashes, words.bounds[1:-1])


def _ranges(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers first[i] to first[i] + size[i] - 1 of every i, one range after another."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


class ExampleIndex:
    """Labelled examples as TF-IDF vectors in an inverted index with block maxima.

    A cell is a term's postings within a block of examples; only cells with postings are held.
    Terms of a twentieth of all examples or more have a whole row of weights in place of postings.
    """

    def __init__(self, ids: list, labels: np.ndarray, example: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 k: int = 16):
        """example, terms, counts: one entry for each distinct term of each example."""
        self.k, n = k, len(labels)
        keys, term, df = np.unique(terms, return_inverse=True, return_counts=True)
        term = term.astype(np.int32)
        toxic = np.bincount(term, weights=labels[example], minlength=len(keys))
        rate = labels.mean() if n else 0.0
        spread = np.maximum(df * rate * (1 - rate) * (1 - df / max(n, 1)), 1e-9)
        chi = (toxic - df * rate) ** 2 / spread
        telling = (df >= 3) & (chi >= TELLING)
        self.terms, self.idf = HashIndex(keys), np.log((n + 1) / df) * np.where(telling, np.sqrt(chi), 1)
        weight = np.log(counts, dtype=np.float32)
        weight += 1
        weight *= self.idf[term]
        norm = np.sqrt(np.bincount(example, weights=weight ** 2, minlength=n))
        weight /= norm[example]
        # Examples with the same leading term stand together, so block maxima are sharp.
        lead = np.full(n, len(keys))
        by_weight = np.argsort(weight + telling[term], kind="stable")
        lead[example[by_weight]] = term[by_weight]
        del by_weight
        order = np.argsort(lead, kind="stable")
        order = order[norm[order] > 0]
        place = np.full(n, -1, np.int32)
        place[order] = np.arange(len(order))
        self.ids, self.labels = [ids[i] for i in order], labels[order]
        self.blocks = max(1, -(-len(order) // BLOCK))
        common = df * 20 >= n
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), self.blocks * BLOCK), np.float32)
        often = common[term]
        self.rows[self.row[term[often]], place[example[often]]] = weight[often]
        rare = ~often
        at = place[example[rare]]
        cell = term[rare].astype(np.int64) * self.blocks + at // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.posting, self.weight = at[by_cell], weight[rare][by_cell]
        cell, first = np.unique(cell[by_cell], return_index=True)
        del at, by_cell, rare, often
        self.block = (cell % self.blocks).astype(np.int32)
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.first = np.append(first, len(self.posting)).astype(np.int32)
        self.cells = np.searchsorted(cell, np.arange(len(keys) + 1) * self.blocks)
        self._calibrate(example, term, weight, order, np.append(labels[norm == 0], rate))

    def nearest(self, term: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest examples of a unit vector and their cosines, the nearest first."""
        row = self.row[term]
        base = weight[row >= 0].astype(np.float32) @ self.rows[row[row >= 0]]
        size = self.cells[term + 1] - self.cells[term]
        cell, weight = _ranges(self.cells[term], size), np.repeat(weight, size)
        block = self.block[cell]
        bound = base.reshape(-1, BLOCK).max(axis=1) + np.bincount(block, weight * self.most[cell], self.blocks)
        bound *= 1 + 1e-6  # weights in rows are rounded
        blocks = np.argsort(-bound, kind="stable")
        blocks = blocks[bound[blocks] > 0]
        best, cosine, take = np.zeros(0, np.int64), np.zeros(0), 4
        while len(blocks):
            now = np.zeros(self.blocks, bool)
            now[blocks[:take]] = True
            chosen = np.flatnonzero(now[block])
            first = self.first[cell[chosen]]
            n = self.first[cell[chosen] + 1] - first
            at = _ranges(first, n)
            found = base + np.bincount(self.posting[at], np.repeat(weight[chosen], n) * self.weight[at], len(base))
            at = np.flatnonzero(np.repeat(now, BLOCK) & (found > 0))
            at = at[at != skip]
            best, cosine = np.append(best, at), np.append(cosine, found[at])
            if len(best) > self.k:
                near = cosine >= np.partition(cosine, -self.k)[-self.k]
                best, cosine = best[near], cosine[near]
            keep = np.lexsort((best, -cosine))[:self.k]
            best, cosine, blocks, take = best[keep], cosine[keep], blocks[take:], 4 * take
            if len(best) == self.k:
                blocks = blocks[bound[blocks] > cosine[-1]]
        return best, cosine

    def _calibrate(self, example, term, weight, order, silent: np.ndarray) -> None:
        """The share of toxic examples by their own neighbours' vote, in ten steps,
        of which neighbours are pooled where the share would fall."""
        by_example = np.argsort(example, kind="stable")
        ends = np.searchsorted(example[by_example], order, "right")
        starts = np.searchsorted(example[by_example], order)
        vote = np.zeros(len(order))
        for i, (a, b) in enumerate(zip(starts, ends, strict=True)):
            best, cosine = self.nearest(term[by_example[a:b]], weight[by_example[a:b]], skip=i)
            vote[i] = (cosine @ self.labels[best]) / cosine.sum() if len(best) else 0
        step = np.minimum((vote * 10).astype(int), 9)
        size, toxic = np.bincount(step, minlength=10), np.bincount(step, weights=self.labels, minlength=10)
        pools: list[list[float]] = []
        for n, t in zip((size + 0.1).tolist(), (toxic + np.arange(10) / 90).tolist(), strict=True):
            pools.append([n, t, 1])
            while len(pools) > 1 and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]:
                pools[-2:] = [[a + b for a, b in zip(*pools[-2:], strict=True)]]
        self.steps = np.concatenate([[t / n] * k for n, t, k in pools])
        self.silent = float(silent.mean())

    def score(self, h: np.ndarray) -> tuple[float, list]:
        """The score of a text with these term hashes, and its three nearest examples' ids."""
        at = self.terms.find(h)
        term, counts = np.unique(at[at >= 0], return_counts=True)
        if not len(term):
            return self.silent, []
        weight = (1 + np.log(counts)) * self.idf[term]
        best, cosine = self.nearest(term, weight / np.sqrt((weight ** 2).sum()))
        vote = (cosine @ self.labels[best]) / cosine.sum()
        return float(np.interp(vote * 10 - 0.5, np.arange(10), self.steps)), [self.ids[i] for i in best[:3]]


def fit_toxicity_index(docs: DataFrame, labels: DataFrame, max_examples: int = 8000, folds: int = 3,
                       held_out: int = 1) -> ExampleIndex:
    """An index of at most max_examples labelled documents, none of them from the held-out fold.

    labels has doc_id and toxic (0 or 1).  The examples' distinct terms, not their
    texts, come to the driver, which builds the index.
    """
    sample = labelled_sample(labels, "toxic", max_examples, folds, held_out)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_groups(batch["text"]):
                found = [np.unique(h, return_counts=True) for h in term_hashes(data, offsets)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][first:end], batch["label"][first:end],
                     pa.array([t.tobytes() for t, _ in found], pa.binary()),
                     pa.array([n.astype(np.int32).tobytes() for _, n in found], pa.binary())],
                    ["doc_id", "label", "terms", "counts"])

    learned = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    kind = dict(learned.dtypes)["doc_id"]
    rows = (learned.select("doc_id", "label", "text")
            .mapInArrow(extract, f"doc_id {kind}, label int, terms binary, counts binary").collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.terms)))
    ids, of = [r.doc_id for r in rows], np.array([r.label for r in rows], float)
    size = [len(r.terms) // 8 for r in rows]
    terms = np.frombuffer(b"".join(r.terms for r in rows), np.uint64)
    counts = np.frombuffer(b"".join(r.counts for r in rows), np.int32)
    del rows  # the index needs the room
    return ExampleIndex(ids, of, np.repeat(np.arange(len(ids), dtype=np.int32), size), terms, counts)


def score_toxicity(docs: DataFrame, index: ExampleIndex, text: str = "text") -> DataFrame:
    """The documents with `toxicity`: score, from 0 to 1, and evidence, the ids of the nearest examples.

    A text that shares no word with any example, as an empty or null one, has no evidence
    and gets about the share of toxic examples among those without words, or among all
    where there are none.  An input column named toxicity is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for _, _, data, offsets in text_groups(texts):
            found += [shared.value.score(h) for h in term_hashes(data, offsets)]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()),
                                           pa.array([e for _, e in found], pa.list_(pa.int64()))], ["score", "evidence"])

    return docs.withColumn("toxicity", score(F.col(text)))
