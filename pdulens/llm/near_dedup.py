"""Near-duplicate documents by b-bit MinHash, confirmed on their full shingle sets.

1. Each document's set of five-word shingles gets minima under many hash functions.
   Groups of minima (bands) propose candidates; the lowest bits of all minima, packed
   into a few words, estimate the similarity of candidates by counting equal bits.
2. Documents with equal sets form a class, and only one of each class goes on.
3. Estimates join classes into clusters, wide enough to keep every true link inside.
4. Within a cluster, links are decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pdulens.llm.components import connected_components
from pdulens.llm.tables import small_batches, small_side, stored
from pdulens.llm.words import Words, text_groups

SHINGLE_WORDS = 5
#: Bands of ROWS minima each: a pair of similarity 0.75 shares none with a chance of 5 in a million.
BANDS, ROWS = 32, 4
#: Kept bits of each minimum.  Different minima agree in them with a chance of 1 in 4.
BITS = 2
#: Estimates from here on keep a pair together: five standard errors below 0.75.
CANDIDATE = 0.52
FAR = 1 << 62
_FACTORS = np.random.default_rng(20).integers(0, 1 << 62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, with the texts' bounds.

    A text of fewer words than a shingle has one shingle of all its words, and a text
    without words has none.
    """
    words = Words(data, offsets)
    h, bounds = words.shingles(SHINGLE_WORDS)
    size = np.diff(words.bounds)
    text = np.repeat(np.arange(len(size)), np.diff(bounds))
    for i in np.flatnonzero((size > 0) & (size < SHINGLE_WORDS)):
        run = words.hashes[words.bounds[i]:words.bounds[i + 1]]
        h = np.append(h, np.uint64(hash(tuple(run.tolist())) & (1 << 64) - 1))
        text = np.append(text, i)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    first = np.append(True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])) if len(h) else np.zeros(0, bool)
    h, text = h[first], text[first]
    return h, np.searchsorted(text, np.arange(len(size) + 1))


def signatures(h: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (texts x BANDS) and packed low bits (texts x words) of non-empty shingle sets."""
    minima = np.stack([np.minimum.reduceat(h * f, bounds[:-1]) for f in _FACTORS], 1)
    keys = np.zeros((len(minima), BANDS), np.uint64)
    for k in range(ROWS):
        keys = (keys ^ minima[:, k::ROWS]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    low = ((minima >> np.uint64(20)) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    bits = np.unpackbits(low[:, :, None], axis=2)[:, :, -BITS:]
    # Plane by plane: bit b of all minima stands together.
    return keys, np.packbits(bits.transpose(0, 2, 1), axis=2).reshape(len(minima), -1).view(np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarities of one packed signature and others, corrected for chance agreement of the bits."""
    planes = (one ^ others).reshape(len(others), BITS, -1)
    unequal = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
    chance = 0.5 ** BITS
    return (1 - unequal / len(_FACTORS) - chance) / (1 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in text_groups(batch["text"]):
            h, bounds = shingle_sets(data, offsets)
            size = np.diff(bounds)
            full = np.flatnonzero(size)
            bands = [None] * (end - first)
            bits, prints = bands[:], bands[:]
            if len(full):
                keys, packed = signatures(h, np.append(bounds[:-1][full], len(h)))
                sums = np.stack([np.add.reduceat(x, bounds[:-1][full]) for x in (h, h * h ^ h >> np.uint64(7))], 1)
                for i, k, b, p in zip(full, keys.view(np.int64), packed, sums, strict=True):
                    bands[i], bits[i], prints[i] = k, b.tobytes(), p.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:end], pa.array(size.astype(np.int64)), pa.array(prints, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "print", "bands", "bits"])


def _similar(ids: np.ndarray, bits: np.ndarray) -> tuple[list, list]:
    """Links that hold together what looks similar, breadth first over what is not reached yet."""
    a, b, left = [], [], np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = estimate(bits[at], bits[left]) >= CANDIDATE
            a += [ids[at]] * int(near.sum())
            b += ids[left[near]].tolist()
            reached += left[near].tolist()
            left = left[~near]
    return a, b


def _candidates(most: int):
    """Candidate links (a, b) among rows with the same band, which come one after another.

    A band's rows are compared together, wherever batches end.  Of a band with more than
    `most` rows only its key comes back, in `large`.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, large = [], [], []
        band, parts, size = None, [], 0

        def end() -> None:
            if size > most:
                large.append(band)
            elif size > 1:
                for out, found in zip((a, b), _similar(*(np.concatenate(c) for c in zip(*parts, strict=True))), strict=True):
                    out += found

        for batch in batches:
            bands, ids = batch["band"].to_numpy(), batch["rep"].to_numpy()
            bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint64).reshape(len(ids), -1)
            cuts = [0, *(np.flatnonzero(bands[1:] != bands[:-1]) + 1).tolist(), len(ids)]
            for s, e in zip(cuts[:-1], cuts[1:], strict=True):
                if s == e:
                    continue
                if bands[s] != band:
                    end()
                    band, parts, size = bands[s], [], 0
                size += e - s
                if size <= most:
                    parts.append((ids[s:e], bits[s:e]))
            yield _link_batch(a, b, large)
            a, b, large = [], [], []
        end()
        yield _link_batch(a, b, large)
    return find


def _link_batch(a: list, b: list, large: list) -> pa.RecordBatch:
    rows = len(a) + len(large)
    columns = [pa.array([*x, *[None] * len(large)], pa.int64()) for x in (a, b)]
    return pa.RecordBatch.from_arrays([*columns, pa.array([*[None] * (rows - len(large)), *large], pa.int64())], ["a", "b", "large"])


def candidate_links(banded: DataFrame, block_rows: int) -> DataFrame:
    """Links (a, b) that keep together all rows (band, rep, bits) that share a band and look similar.

    A band with more than block_rows rows is cut into blocks, and every two of them are
    compared in a task of their own.
    """
    def compared(rows: DataFrame, most: int) -> DataFrame:
        return rows.repartition("band").sortWithinPartitions("band").mapInArrow(_candidates(most), "a long, b long, large long")

    found = stored(compared(banded, block_rows), "candidates")
    links = found.where("a IS NOT NULL").select("a", "b")
    large = found.where("large IS NOT NULL").select(F.col("large").alias("band"))
    if large.isEmpty():
        return links.distinct()
    rows = stored(banded.join(small_side(large), "band"), "large_bands")
    blocks = rows.groupBy("band").agg(F.ceil(2 * F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own))
    pairs = (rows.join(small_side(blocks), "band").select("*", own.alias("own"), other.alias("other"))
             .select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("band"), "rep", "bits"))
    return links.union(compared(pairs, FAR).where("a IS NOT NULL").select("a", "b")).distinct()


def link_sets(ids: np.ndarray, h: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[list, list]:
    """Links that join the sets whose similarity is at least `percent`, found breadth first.

    Each set is compared with all that no link has reached yet, so the links join
    exactly what the full graph of similar sets joins.
    """
    keys, h = np.unique(h, return_inverse=True)
    size, a, b = np.diff(bounds), [], []
    marked = np.zeros(len(keys), np.int32)
    left, flat, starts = np.arange(len(ids)), h, bounds[:-1]

    def without(reached: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keep = np.ones(len(left), bool)
        keep[reached] = False
        rest = left[keep]
        return rest, flat[np.repeat(keep, size[left])], np.cumsum(size[rest]) - size[rest]

    while len(left) > 1:
        queue = [left[0]]
        left, flat, starts = without(np.array([0]))
        while queue and len(left):
            at = queue.pop()
            own = h[bounds[at]:bounds[at + 1]]
            marked[own] = 1
            common = np.add.reduceat(marked[flat], starts)
            marked[own] = 0
            near = np.flatnonzero(100 * common >= percent * (size[at] + size[left] - common))
            if len(near):
                a += [ids[at]] * len(near)
                b += ids[left[near]].tolist()
                queue += left[near].tolist()
                left, flat, starts = without(near)
    return a, b


def _links(percent: int):
    def link(table: pa.Table) -> pa.Table:
        found = table["shingles"].combine_chunks()
        h = np.frombuffer(b"".join(found.to_pylist()), np.uint64)
        bounds = np.concatenate([[0], np.cumsum(table["n_shingles"].to_numpy())])
        a, b = link_sets(table["rep"].to_numpy(), h, bounds, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def near_duplicates(docs: DataFrame, percent: int = 75, block_shingles: int = 4_000_000,
                    block_rows: int = 50_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document (doc_id, an integer, and text).

    Two documents are linked if their sets of five-word shingles, in lower case, have an
    intersection of at least `percent` of their union; component_id is the smallest
    doc_id that links reach.  A text without words, or null, has no shingles and no
    links; its component is itself.  Repeated rows give repeated results.  A row with a
    null doc_id takes no part in links, and has a null component.

    A cluster of more than block_shingles shingles, or a band of more than block_rows
    documents, is split into blocks, and every two of them are compared in a task of their own.
    """
    signed = stored(small_batches(docs).select("doc_id", "text").mapInArrow(
        _sign, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, print binary, bands array<bigint>, bits binary"),
        "signatures")
    classes = stored(signed.where("n_shingles > 0 and doc_id is not null").groupBy("print", "n_shingles")
                     .agg(F.min("doc_id").cast("long").alias("rep")), "classes")
    # One document stands for each class; a repeated doc_id does no harm.
    kept = (signed.where("n_shingles > 0").join(classes.select(F.col("rep").alias("doc_id"), "rep").distinct(), "doc_id")
            .select("rep", F.posexplode("bands").alias("number", "band"), "bits"))
    banded = kept.select(F.xxhash64("band", "number").alias("band"), "rep", "bits")
    clusters = connected_components(candidate_links(banded, block_rows))
    links = _confirmed_links(docs, clusters, percent, block_shingles)
    components = connected_components(links).withColumnRenamed("id", "rep")
    labelled = classes.join(components, "rep", "left").select(
        F.col("print").alias("_print"), F.col("n_shingles").alias("_n"), F.coalesce("component", "rep").alias("component"))
    return (signed.select("doc_id", "n_shingles", "print")
            .join(labelled, (F.col("print") == F.col("_print")) & (F.col("n_shingles") == F.col("_n")), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", F.col("doc_id").cast("long"))).alias("component_id")))


def _confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Links between classes whose full sets are similar, sought within each cluster."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_groups(batch["text"]):
                h, bounds = shingle_sets(data, offsets)
                rows = [h[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch["rep"][first:end], batch["component"][first:end],
                                                  pa.array(np.diff(bounds)), pa.array(rows, pa.binary())],
                                                 ["rep", "cluster", "n_shingles", "shingles"])

    members = stored(docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
                     .join(small_side(clusters.withColumnRenamed("id", "rep")), "rep").select("rep", "component", "text")
                     .mapInArrow(sets, "rep long, cluster long, n_shingles long, shingles binary"), "cluster_sets")
    # Blocks of a cluster: one, as a rule; else each row goes to every pair of blocks that has its own.
    blocks = (members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
              .withColumnRenamed("cluster", "of"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0)))
                      .otherwise(F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)))
    return (members.join(blocks, F.col("cluster") == F.col("of"))
            .select("*", own.alias("own"), other.alias("other"))
            .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
            .select("cluster", "low", "high", "rep", "n_shingles", "shingles")
            .groupBy("cluster", "low", "high").applyInArrow(_links(percent), "a long, b long"))
