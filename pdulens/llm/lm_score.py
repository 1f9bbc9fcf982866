"""Cross-entropy difference of documents under a target and a background language model.

Both are models of single words and of word pairs over one vocabulary, all words of the
corpus.  The background is counted over all documents, the target over a chosen part.  A
document scores the mean, over its words, of the target's loss less the background's: the
lower, the more the document reads like the target.  Its own words are left out of both
counts, so that no document is known to a model only from itself.

No count is dropped.  Words and pairs that are very frequent, of which there can only be
so many, are counted in the tasks and looked up there.  All others are dealt by key: one
shuffle counts them and gives their losses back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored
from pdulens.llm.words import HashIndex, Words, mix, text_groups

#: Added to every count, and to the count of a word that another follows.
ADDED, CONTEXT = 0.5, 20.0
PAIR = np.uint64(0xD6E8FEB86659FD93)
END = np.uint64(0x9FB21C651E98DF25)


def difference(n: np.ndarray, target_n: np.ndarray, is_pair: np.ndarray) -> np.ndarray:
    """The part of (target loss - background loss) that these counts of a word or pair give, but for a constant."""
    alone = np.log((n + ADDED) / (target_n + ADDED))
    return np.where(is_pair, alone, alone - np.log((n + CONTEXT) / (target_n + CONTEXT)))


def word_and_pair_keys(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, then of each word with the next one or the text's end, and the text of each key.

    The lowest bit tells pairs from words.  Keys have 56 bits, which shuffles well and hardly ever collides.
    """
    h = words.hashes
    after = np.append(h[1:], END) if len(h) else h
    after[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = END
    keys = np.concatenate([h & ~np.uint64(1), mix(h * PAIR + after) | np.uint64(1)]).view(np.int64)
    keys &= (1 << 56) - 1
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return keys, np.concatenate([text, text])


def leading(keys: np.ndarray) -> np.ndarray:
    """The 56 bits of keys moved to the front, by which an index spreads them."""
    return keys.view(np.uint64) << np.uint64(8)


def totals(*columns: np.ndarray, values: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct rows of some columns and the sums of values over each."""
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return [*(c[first] for c in columns), *(np.add.reduceat(v[order], first) if len(first) else v[order] for v in values)]


class Frequent(NamedTuple):
    """Frequent keys and, once known, their counts over all documents and over the target."""
    keys: np.ndarray
    n: np.ndarray
    target_n: np.ndarray


def frequent_keys(docs: DataFrame, least_rate: float, sample: float) -> np.ndarray:
    """Keys that seem to make up at least least_rate of all occurrences, judged by a sample of the documents.

    They are at most 1 / least_rate.  Which keys are among them changes no result, only where they are counted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_groups(batch["text"]):
                keys, n = np.unique(word_and_pair_keys(Words(data, offsets))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    counts = stored(docs.select("text").sample(sample, seed=11).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                    "sampled_counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return np.sort(counts.where(F.col("n") >= max(10, least_rate * total)).select("key").toArrow()["key"].to_numpy().view(np.uint64)).view(np.int64)


#: With a document: a key's occurrence there.  Without: what a task counted of a frequent key.
OCCURRENCES = "key long, doc long, is_target boolean, n long, target_n long"
#: With a document: what a key adds to its difference.  Without: the counts of a frequent key.
LOSSES = "doc long, key long, difference double, n long, target_n long"


def _occurrences(docs: DataFrame, shared: Broadcast) -> DataFrame:
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent: Frequent = shared.value
        index = HashIndex(leading(frequent.keys)) if len(frequent.keys) else None
        n, target_n = np.zeros(len(frequent.keys), np.int64), np.zeros(len(frequent.keys), np.int64)
        names = [c.split()[0] for c in OCCURRENCES.split(", ")]
        for batch in batches:
            doc, target = (batch[c].to_numpy(zero_copy_only=False) for c in ("doc", "is_target"))
            for first, end, data, offsets in text_groups(batch["text"]):
                keys, text = word_and_pair_keys(Words(data, offsets))
                own = target[first:end][text].astype(bool)
                place = index.find(leading(keys)) if index else np.full(len(keys), -1)
                known, rare = place >= 0, place < 0
                n += np.bincount(place[known], minlength=len(n))
                target_n += np.bincount(place[known & own], minlength=len(n))
                rows = int(rare.sum())
                nothing = pa.nulls(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(keys[rare]), pa.array(doc[first:end][text[rare]]), pa.array(own[rare]), nothing, nothing], names)
        seen = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(frequent.keys[seen]), pa.nulls(len(seen), pa.int64()), pa.nulls(len(seen), pa.bool_()),
                                          pa.array(n[seen]), pa.array(target_n[seen])], names)

    return docs.select("doc", "is_target", "text").mapInArrow(emit, OCCURRENCES)


def _losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each rare key gives the documents it stands in; rows come sorted by key.

    A key of one document only gives it nothing, and most rare keys are such.
    """
    names = [c.split()[0] for c in LOSSES.split(", ")]
    waiting = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]

    def settled(key: np.ndarray, doc: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        if len(key):
            key, doc, times, target = totals(key, doc, values=[np.ones(len(key), np.int64), own.astype(np.int64)])
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(first, len(key)))
            n, t = (np.repeat(np.add.reduceat(v, first), size) for v in (times, target))
            value = times * difference(n - times, t - target, (key & 1) == 1)
        else:
            value = np.zeros(0)
        told = value != 0
        nothing = pa.nulls(int(told.sum()), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(doc[told]), nothing, pa.array(value[told]), nothing, nothing], names)

    for batch in batches:
        counted = batch.filter(pc.is_null(batch["doc"]))
        if len(counted):
            yield pa.RecordBatch.from_arrays([counted["doc"], counted["key"], pa.nulls(len(counted), pa.float64()), counted["n"], counted["target_n"]], names)
        rare = batch.filter(pc.is_valid(batch["doc"]))
        new = [rare[c].to_numpy(zero_copy_only=False) for c in ("key", "doc", "is_target")]
        columns = [np.concatenate([a, b]) for a, b in zip(waiting, new, strict=True)]
        if len(columns[0]):
            last = int(np.searchsorted(columns[0], columns[0][-1]))  # the last key may go on
            waiting = [c[last:] for c in columns]
            yield settled(*(c[:last] for c in columns))
    yield settled(*waiting)


def _frequent_losses(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """(doc, difference, n_words, is_target): what frequent keys give each document, and its words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent: Frequent = shared.value
        index = HashIndex(leading(frequent.keys)) if len(frequent.keys) else None
        for batch in batches:
            target = batch["is_target"].to_numpy(zero_copy_only=False).astype(np.int64)
            size, value = np.zeros(len(target), np.int64), np.zeros(len(target))
            for first, end, data, offsets in text_groups(batch["text"]):
                words = Words(data, offsets)
                size[first:end] = np.diff(words.bounds)
                if index:
                    keys, text = word_and_pair_keys(words)
                    place = index.find(leading(keys)).astype(np.int64)
                    cell, times = np.unique((text * len(frequent.keys) + place)[place >= 0], return_counts=True)
                    text, place = np.divmod(cell, len(frequent.keys))
                    own = difference(frequent.n[place] - times, frequent.target_n[place] - times * target[first:end][text], (frequent.keys[place] & 1) == 1)
                    value[first:end] = np.bincount(text, times * own, end - first)
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(value), pa.array(size), batch["is_target"]],
                                             ["doc", "difference", "n_words", "is_target"])

    return docs.select("doc", "is_target", "text").mapInArrow(score, "doc long, difference double, n_words long, is_target boolean")


def score_documents(docs: DataFrame, target_ids: DataFrame, least_rate: float = 1e-6, sample: float = 0.1) -> DataFrame:
    """(doc_id, n_words, loss_difference) of every document (doc_id, text), the target being those among target_ids.

    A text without words, or null, has n_words 0 and a null difference.  Repeated rows are
    counted each time and score alike; null ids belong to no target.  Without a target
    the differences only tell what is frequent.
    """
    target = small_side(target_ids.select(F.col("doc_id").alias("_id")).where("_id IS NOT NULL").distinct())
    # Rows with the same id and text are one document that occurs several times.
    doc = F.xxhash64("doc_id", "text").alias("doc")
    marked = (docs.select("doc_id", "text").join(target, F.col("doc_id") == F.col("_id"), "left")
              .select(doc, "text", F.col("_id").isNotNull().alias("is_target")))
    send = docs.sparkSession.sparkContext.broadcast
    keys = frequent_keys(docs, least_rate, sample)
    nothing = np.zeros(len(keys), np.int64)
    losses = stored(_occurrences(marked, send(Frequent(keys, nothing, nothing))).repartition("key").sortWithinPartitions("key")
                    .mapInArrow(_losses, LOSSES).groupBy("doc", "key")
                    .agg(*[F.sum(c).alias(c) for c in ("difference", "n", "target_n")]), "losses")
    counts = losses.where("doc IS NULL").select("key", "n", "target_n").toArrow()
    order = np.argsort(counts["key"].to_numpy().view(np.uint64))
    counted = Frequent(*(counts[c].to_numpy()[order] for c in ("key", "n", "target_n")))
    rest = stored(_frequent_losses(marked, send(counted)), "document_losses")
    size = rest.agg(F.sum("n_words"), F.sum(F.when(F.col("is_target"), F.col("n_words")))).first()
    shift = float(np.log(((size[1] or 0) + CONTEXT) / ((size[0] or 0) + CONTEXT)))
    scores = (rest.select("doc", "difference", "n_words").union(losses.where("doc IS NOT NULL").select("doc", "difference", F.lit(None).cast("long")))
              .groupBy("doc").agg(F.sum("difference").alias("total"), F.sum("n_words").alias("all_words"), F.max("n_words").alias("n_words")))
    mean = F.when(F.col("n_words") > 0, F.col("total") / F.col("all_words") + shift)
    return docs.select("doc_id", doc).join(scores, "doc").select("doc_id", "n_words", mean.alias("loss_difference"))
