"""Document quality by logistic regression on hashed word n-grams.

The features are a text's words and word pairs, hashed into a fixed number of
weights.  Training follows the regularised leader (FTRL-proximal) over a bounded
sample of labelled documents; a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.tables import labelled_sample, small_batches
from pdulens.llm.words import Words, sums, text_groups

BITS = 20


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weight numbers of the words and of the word pairs, each with the texts' bounds.

    All pairs of a word with itself share one weight, so that stuttering texts are
    known by their repetition whatever the words are.
    """
    pairs, bounds = words.shingles(2)
    same = np.flatnonzero(words.hashes[1:] == words.hashes[:-1])
    text = np.searchsorted(words.bounds, same, "right") - 1
    within = same + 1 < words.bounds[text + 1]
    pairs[(same - words.bounds[text] + bounds[text])[within]] = 0
    return [((h >> np.uint64(64 - BITS)).astype(np.int32), b) for h, b in ((words.hashes, words.bounds), (pairs, bounds))]


def train_ftrl(examples: list[tuple[int, np.ndarray]], epochs: int = 2, alpha: float = 0.5, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """Weights learned from (label, feature numbers) pairs, in the given order; the last is the bias."""
    z, n, size = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1), 1 << BITS

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    for _ in range(epochs):
        for label, features in examples:
            at, counts = np.unique(features, return_counts=True)
            at, x = np.append(at, size), np.append(counts / np.sqrt(max(1, len(features))), 1.0)
            zi, ni = z[at], n[at]
            w = weights(zi, ni)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[at] += g * g
    return weights(z, n).astype(np.float32)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_train_docs: int = 8000, folds: int = 5,
                      held_out: int = 0) -> np.ndarray:
    """Weights for `score_quality`, learned from at most max_train_docs labelled documents.

    labels has doc_id and quality (0 or 1).  Documents in the held-out fold of their
    id are never learned from.  One task trains on the sample's feature numbers; no
    text reaches the driver.  Without any labelled document all weights are 0.
    """
    sample = labelled_sample(labels, "quality", max_train_docs, folds, held_out)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_groups(batch["text"]):
                parts = _features(Words(data, offsets))
                rows = [np.concatenate([f[b[i]:b[i + 1]] for f, b in parts]).tobytes() for i in range(end - first)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:end], batch["label"][first:end],
                                                  pa.array(rows, pa.binary())], ["doc_id", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(str(d), y, f) for b in batches for d, y, f in zip(*(b[c].to_pylist() for c in ("doc_id", "label", "features")), strict=True)]
        rows.sort(key=lambda r: (hash_order(r[0]), r[0], r[2]))
        model = train_ftrl([(y, np.frombuffer(f, np.int32)) for _, y, f in rows])
        yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], ["model"])

    learned = small_batches(docs).select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    kind = dict(learned.dtypes)["doc_id"]
    model = (learned.select("doc_id", "label", "text")
             .mapInArrow(extract, f"doc_id {kind}, label int, features binary")
             .repartition(1).mapInArrow(train, "model binary").first())
    return np.frombuffer(bytes(model["model"]), np.float32)


def hash_order(text: str) -> int:
    """A fixed shuffled order of ids, the same in every Python process."""
    import zlib
    return zlib.crc32(text[::-1].encode())


def score_quality(docs: DataFrame, model: np.ndarray, text: str = "text") -> DataFrame:
    """The documents with `score`, the probability of good quality between 0 and 1.

    Empty and null texts get the score of the bias alone.  An input column named
    score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        w, out = shared.value, np.zeros(len(texts))
        for first, end, data, offsets in text_groups(texts):
            parts = _features(Words(data, offsets))
            size = sum(np.diff(b) for _, b in parts)
            out[first:end] = sum(sums(w[f], b) for f, b in parts) / np.sqrt(np.maximum(size, 1)) + w[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(out, -35, 35))))

    return small_batches(docs).withColumn("score", score(F.col(text)))
