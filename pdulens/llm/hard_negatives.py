"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

Every anchor is scored against every row, in blocks, where the rows are read.  A task
keeps only what can still be among an anchor's first rows.  These scores are dealt by
anchor and sorted within partitions by (anchor, descending score, id), the secondary
sort of `repartitionAndSortWithinPartitions`.  One pass over the sorted stream then
opens a window at each positive and emits the negatives that fall into it, so no
anchor's rows are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pdulens.llm.tables import stored

SCORES = "anchor_id long, score long, is_negative boolean, vec_id long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
#: Anchor components sent to the tasks at once (64 MB), and scores computed at once.
COMPONENTS, CELLS = 8_000_000, 1 << 22
FAR = np.iinfo(np.int64).max


class Anchors(NamedTuple):
    """Anchors in order of their labels, and the score windows in which rows are sought for each."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def whole_components(column: pa.Array, width: int | None = None, scale: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of each component, as (which vectors are usable, matrix).

    A vector is usable unless it is null or has a null or non-finite component.
    Shorter vectors are filled with zeros; components beyond `width` are left out.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
    usable, length = sizes >= 0, np.maximum(sizes, 0)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(sizes)), length)
    usable[owner[~np.isfinite(flat)]] = False
    place = np.arange(len(flat)) - np.repeat(np.cumsum(length) - length, length)
    width = int(length.max(initial=0)) if width is None else width
    out = np.zeros((len(sizes), width))
    held = (place < width) & usable[owner]
    with np.errstate(over="ignore"):
        out[owner[held], place[held]] = np.floor(np.clip(scale * flat[held], -1e300, 1e300))
    return usable, out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; beyond 64 bits, the nearest 64-bit number.

    No partial sum exceeds the product of the lengths, which tells how wide the arithmetic must be.
    """
    with np.errstate(over="ignore"):
        reach = max(1.0, np.sqrt((a ** 2).sum(axis=1).max(initial=0))) * max(1.0, np.sqrt((b ** 2).sum(axis=1).max(initial=0)))
    if reach < 2 ** 24:
        return a.astype(np.float32) @ b.astype(np.float32).T
    if reach < 2 ** 53:
        return a @ b.T
    whole = [[[int(x) for x in row] for row in side] for side in (a, b)]
    return np.array([[max(-FAR, min(FAR, sum(x * y for x, y in zip(p, q, strict=True)))) for q in whole[1]]
                     for p in whole[0]], np.int64).reshape(len(a), len(b))


class Leading:
    """The first `limit` rows, by descending score and then id, in each score window of each anchor."""

    def __init__(self, anchors: Anchors, limit: int):
        self.anchors, self.limit = anchors, limit
        self.least = anchors.low.copy()
        self.held = tuple(np.zeros(0, np.int64) for _ in range(3))

    def offer(self, first: int, vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        """Scores `vectors`, those of the anchors from `first` on, against rows with these ids."""
        step = max(1, CELLS // max(1, len(rows)))
        for at in range(0, len(vectors) if len(rows) else 0, step):
            scores = inner_products(vectors[at:at + step], rows)
            span = slice(first + at, first + at + len(scores))
            low, high = self.least[span].min(axis=1), self.anchors.high[span].max(axis=1)
            anchor, row = np.nonzero((scores >= low.astype(scores.dtype)[:, None]) & (scores <= high.astype(scores.dtype)[:, None]))
            self._add(anchor + span.start, scores[anchor, row].astype(np.int64), ids[row])

    def _add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        useful = ((score[:, None] >= self.least[anchor]) & (score[:, None] <= self.anchors.high[anchor])).any(axis=1)
        useful &= ids != self.anchors.ids[anchor]
        if not useful.any():
            return
        columns = [np.concatenate([old, new[useful]]) for old, new in zip(self.held, (anchor, score, ids), strict=True)]
        order = np.lexsort((columns[2], -columns[1], columns[0]))
        columns = [c[order] for c in columns]
        new = np.ones(len(order), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
        anchor, score, ids = (c[new] for c in columns)
        keep = np.zeros(len(anchor), bool)
        for k in range(self.least.shape[1]):
            inside = np.flatnonzero((score >= self.anchors.low[anchor, k]) & (score <= self.anchors.high[anchor, k]))
            of = anchor[inside]
            rank = np.arange(len(of)) - np.searchsorted(of, of)
            keep[inside[rank < self.limit]] = True
            last = inside[rank == self.limit - 1]
            self.least[anchor[last], k] = score[last]
        self.held = anchor[keep], score[keep], ids[keep]


def _search(rows: DataFrame, shared: Broadcast, limit: int, negatives: bool) -> DataFrame:
    """Each task's leading rows of the anchors' own label, or of all others."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: Anchors = shared.value
        best = Leading(anchors, limit)
        kinds, starts = np.unique(anchors.labels, return_index=True)
        ends = np.append(starts[1:], len(anchors.labels))
        for batch in batches:
            usable, vectors = whole_components(batch["embedding"], anchors.vectors.shape[1])
            ids, labels = (batch[c].to_numpy(zero_copy_only=False)[usable] for c in ("vec_id", "label"))
            order = np.argsort(labels, kind="stable")
            ids, labels, vectors = ids[order], labels[order], vectors[usable][order]
            for kind, a, b in zip(kinds, starts, ends, strict=True):
                x, y = np.searchsorted(labels, kind), np.searchsorted(labels, kind, "right")
                for part in ((slice(0, x), slice(y, None)) if negatives else (slice(x, y),)):
                    best.offer(int(a), anchors.vectors[a:b], ids[part], vectors[part])
        anchor, score, found = best.held
        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[anchor]), pa.array(score), pa.array(np.full(len(found), negatives)),
                                          pa.array(found)], ["anchor_id", "score", "is_negative", "vec_id"])

    return rows.mapInArrow(search, SCORES)


def negatives_in_windows(scores: DataFrame, negatives: int, least: int, most: int) -> DataFrame:
    """Of scores (anchor_id, score, is_negative, vec_id): for each positive the first negatives whose
    score is least to most hundredths of its own."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, last, opened = None, None, []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row == last:
                    continue
                last = row
                of, score, negative, vec_id = row
                if of != anchor:
                    anchor, opened = of, []
                if not negative:
                    opened.append([vec_id, score, 0])
                    continue
                for window in opened:
                    positive, top, n = window
                    if n < negatives and least * top <= 100 * score <= most * top:
                        window[2] += 1
                        out.append((anchor, positive, n + 1, vec_id, top, score))
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in MINED.split(", ")]
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return (scores.repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "vec_id").mapInArrow(windows, MINED))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives of the rows of vectors (vec_id, embedding, label) for which is_anchor holds.

    A score is the inner product of the components' floor(256 * x).  Higher scores come
    first, ties by smaller vec_id.  An anchor's positives are its first other rows of the
    same label.  Each positive gets the first rows of other labels whose score is least
    to most hundredths of the positive's.

    Rows with a null id, label or vector, or with a null or non-finite component, take
    no part.  Equal rows count once; an anchor whose rows differ stands for the least of
    them.  A shorter vector counts as filled with zeros.  An anchor without positives, and
    a positive without negatives, gives no rows.

    Anchors go to the tasks in portions of at most 8 million components, and the
    vectors are read twice for each portion.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding").dropna()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    anchors = stored(rows.where(is_anchor & finite).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
                     .select("vec_id", "row.*"), "anchors")
    size = anchors.agg(F.sum(F.size("embedding") + 1)).first()[0] or 0
    portions = max(1, -(-size // COMPONENTS))
    scores = anchors.sparkSession.createDataFrame([], SCORES)
    for portion in range(portions if size else 0):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(portions)) == portion).orderBy("label", "vec_id").toArrow()
        if part.num_rows:
            scores = scores.union(_scores_of(rows, part, positives, negatives, least, most))
    return negatives_in_windows(scores, negatives, least, most)


def _scores_of(rows: DataFrame, part: pa.Table, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """The positives of these anchors and every task's leading negatives in their windows."""
    send = rows.sparkSession.sparkContext.broadcast
    ids, labels = part["vec_id"].to_numpy(), part["label"].to_numpy()
    everything = np.full((len(ids), 1), FAR)
    anchors = Anchors(ids, labels, whole_components(part["embedding"])[1], -everything, everything)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = stored(_search(rows, send(anchors), positives, negatives=False).distinct()
                  .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives), "positives")
    found = near.select("anchor_id", "score", "place").toArrow()
    order = np.argsort(ids)
    at = order[np.searchsorted(ids, found["anchor_id"].to_numpy(), sorter=order)], found["place"].to_numpy() - 1
    low, high = np.full((len(ids), positives), FAR), np.full((len(ids), positives), -FAR)
    top = [int(s) for s in found["score"].to_pylist()]
    low[at], high[at] = [-(-least * s // 100) for s in top], [most * s // 100 for s in top]
    return near.drop("place").union(_search(rows, send(anchors._replace(low=low, high=high)), negatives, negatives=True))
