"""The prefix trie of conversations: which conversations share their first turns, and what sharing would save.

Turns are encoded through a dictionary of distinct (role, text).  Conversations with
equal turns are counted together, and the distinct ones are dealt in ranges of their
turn ids.  Each range becomes a ternary search tree, balanced by inserting medians
first, and is summed up from the leaves without recursion.  Only nodes on the path of
a range's first or last conversation can continue in another range; these are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pdulens.llm.tables import small_side, stored

NODES = ("key binary, parent_key binary, paths array<long>, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, n_words long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()
NONE = -1


class TernaryTree:
    """A ternary search tree over sequences of ids.

    Node 0 is the root of the trie.  Each other node stands for one id after its
    parent's prefix; `less` and `more` lead to siblings, `first` to the tree of its children.
    """

    def __init__(self):
        self.id, self.less, self.more, self.first, self.parent = [NONE], [NONE], [NONE], [NONE], [NONE]

    def _child(self, node: int, wanted: int) -> int:
        links, at = self.first, node
        nxt = links[at]
        while nxt != NONE:
            here = self.id[nxt]
            if here == wanted:
                return nxt
            links, at = (self.less if wanted < here else self.more), nxt
            nxt = links[at]
        links[at] = new = len(self.id)
        for column, value in ((self.id, wanted), (self.less, NONE), (self.more, NONE), (self.first, NONE), (self.parent, node)):
            column.append(value)
        return new

    def insert(self, ids: list[int]) -> list[int]:
        """Adds a sequence; returns the nodes on its path, from the root on."""
        path = [0]
        for wanted in ids:
            path.append(self._child(path[-1], wanted))
        return path


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def prefix_keys(ids: list[int]) -> list[bytes]:
    """A 16-byte key of every prefix, the empty one included."""
    keys = [b"\0" * 16]
    for i in ids:
        keys.append(hashlib.blake2b(keys[-1] + i.to_bytes(8, "little", signed=True), digest_size=16).digest())
    return keys


def range_nodes(rows: list[dict], number: int) -> pa.RecordBatch:
    """The trie nodes of one range of distinct sequences, in ascending order of their ids.

    A node that another range may share has its key, and counts only what lies below
    its own nodes without a key; a node right under it names it by parent_key.
    """
    tree = TernaryTree()
    paths: dict[int, list[int]] = {i: tree.insert(rows[i]["ids"]) for i in medians_first(len(rows))}
    n = len(tree.id)
    members, conv, words = [0] * n, [None] * n, [0] * n
    ends: list[str | None] = [None] * n
    for i, row in enumerate(rows):
        last = paths[i][-1]
        members[last], conv[last], ends[last] = row["n_convs"], row["conv_id"], row["ends"]
        for node, count in zip(paths[i][1:], row["words"], strict=True):
            words[node] = count
    key: list[bytes | None] = [None] * n
    sides: list[list[int]] = [[] for _ in range(n)]
    for i in {0, len(rows) - 1}:
        for node, k in zip(paths[i], prefix_keys(rows[i]["ids"]), strict=True):
            key[node] = k
            sides[node].append(2 * number + (i > 0))
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    # A node is made after its parent, so going backwards meets every child first.
    for node in range(n - 1, -1, -1):
        if key[node] is None:
            leaves[node] += not children[node]
            saved[node] += (members[node] - 1) * words[node]
        up = tree.parent[node]
        if up == NONE:
            continue
        members[up] += members[node]
        conv[up] = conv[node] if conv[up] is None else min(conv[up], conv[node])
        if key[node] is None:
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    depth = [0] * n
    for node in range(1, n):
        depth[node] = depth[tree.parent[node]] + 1
    above = [key[p] if p != NONE else None for p in tree.parent]
    columns = [key, above, sides, conv, depth, [conv[p] if p != NONE else None for p in tree.parent],
               members, children, leaves, saved, words, ends]
    types = [pa.binary(), pa.binary(), pa.list_(pa.int64())] + [pa.int64()] * 8 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [c.split()[0] for c in NODES.split(", ")])


def encoded_conversations(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(conv_id, ids, words): each conversation's turn ids and their numbers of words, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    n_words = F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(-2 ** 63)).alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("turn_key"), n_words.alias("words"))
    # Ids are given once and kept in a table, so they stay the same when a task is repeated.
    dictionary = stored(keyed.groupBy("turn_key").agg(F.max("words").alias("words"))
                        .withColumn("id", F.monotonically_increasing_id()), "turn_dictionary")
    found = (keyed.drop("words").join(small_side(dictionary), "turn_key").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "turn_key", "id", "words"))).alias("t"))
             .select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words")))
    if others is None:
        return found
    found = stored(found, "encoded_conversations")
    silent = others.select(F.col("conv_id").cast("long")).dropna().distinct().join(found, "conv_id", "left_anti")
    return found.union(silent.select("conv_id", F.array().cast("array<long>"), F.array().cast("array<int>")))


def joined_id_hashes(members: DataFrame, ids_at_once: int = 50_000) -> DataFrame:
    """(seq, ends): SHA-256 of the ascending conv_ids of each seq, joined by commas.

    Ids are sorted in ranges that may split a seq and joined there to long texts, so the
    last step, which must go through a seq in order, reads few rows and holds one.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seq, conv = (batch[c].to_numpy() for c in ("seq", "conv_id"))
            cuts = np.flatnonzero(np.diff(seq)) + 1
            bounds = sorted({0, len(seq), *cuts.tolist(), *range(0, len(seq), ids_at_once)})
            parts = [(int(seq[a]), int(conv[a]), ",".join(map(str, conv[a:b].tolist()))) for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_pylist([dict(zip(("seq", "first", "text"), p, strict=True)) for p in parts],
                                             pa.schema([("seq", pa.int64()), ("first", pa.int64()), ("text", pa.string())]))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, hashlib.sha256()
        schema = pa.schema([("seq", pa.int64()), ("ends", pa.string())])
        for batch in batches:
            done = []
            for seq, text in zip(batch["seq"].to_pylist(), batch["text"], strict=True):
                if seq == current:
                    running.update(b",")
                else:
                    if current is not None:
                        done.append({"seq": current, "ends": running.hexdigest()})
                    current, running = seq, hashlib.sha256()
                running.update(text.as_buffer())
            yield pa.RecordBatch.from_pylist(done, schema)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"seq": current, "ends": running.hexdigest()}], schema)

    texts = (members.select("seq", "conv_id").repartitionByRange("seq", "conv_id").sortWithinPartitions("seq", "conv_id")
             .mapInArrow(join, "seq long, first long, text string"))
    return texts.repartition("seq").sortWithinPartitions("seq", "first").select("seq", "text").mapInArrow(digest, "seq long, ends string")


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """(ids, words, conv_id, n_convs, ends): each distinct sequence once, with its smallest conversation."""
    key = F.unhex(F.md5(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary")))
    keyed = stored(conversations.withColumn("seq_key", key), "conversations")
    once = stored(keyed.groupBy("seq_key").agg(F.any_value("ids").alias("ids"), F.any_value("words").alias("words"),
                                               F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")), "sequences")
    repeated = once.where("n_convs > 1").select("seq_key", F.col("conv_id").alias("seq"))
    hashes = joined_id_hashes(keyed.select("seq_key", "conv_id").join(small_side(repeated), "seq_key"))
    single = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    return (once.join(hashes.withColumnRenamed("seq", "conv_id"), "conv_id", "left")
            .select("ids", "words", "conv_id", "n_convs", F.coalesce("ends", single).alias("ends")))


def _merged(shared: DataFrame) -> DataFrame:
    """Nodes that several ranges hold, each once, with whole counts: (key, ...)."""
    sums = (shared.groupBy("key").agg(
        F.any_value("parent_key").alias("parent_key"), F.min(F.element_at("paths", 1)).alias("path"), F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"), F.max("n_words").alias("n_words"), F.max("ends_sha256").alias("ends_sha256"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]))
    below = sums.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("n_shared"))
    nodes = stored(sums.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("n_shared", F.lit(0)))
                   .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
                   .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_words")).drop("n_shared"),
                   "shared_nodes")
    # Each node adds to one path that it lies on; sums along the paths then give what lies below each node.
    on_paths = shared.select("key", "depth", F.explode("paths").alias("path"))
    upward = Window.partitionBy("path").orderBy(F.desc("depth"))
    below = (on_paths.join(nodes.select("key", "path", "n_leaves", "saved_tokens"), ["key", "path"], "left")
             .select("key", *[F.sum(F.coalesce(c, F.lit(0))).over(upward).alias(c) for c in ("n_leaves", "saved_tokens")])
             .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.drop("n_leaves", "saved_tokens").join(below, "key").join(parents, "parent_key", "left")


def conversation_trie(turns: DataFrame, others: DataFrame | None = None, turns_per_range: int = 100_000) -> DataFrame:
    """One row per node of the trie of conversations, given their turns (conv_id, turn, role, text).

    A node of depth d is a distinct sequence of first d turns, compared by role and text;
    the root has depth 0.  Its members are the conversations that begin with it, and
    conv_id is the smallest of them.  n_convs counts members and n_children the next
    turns.  n_leaves counts nodes without children in its subtree, itself included.
    saved_tokens sums, over the same subtree, (n_convs - 1) times the words of each node's last
    turn: what storing shared turns once would save.  ends_sha256 is the hash of the
    ascending ids of members that end there, joined by commas.

    Turns without a conv_id are left out.  A null turn number comes first, a null role or
    text counts as empty, equal turn numbers follow in an order fixed by their content, and
    repeated rows are turns of their own.  `others` may name conversations (conv_id)
    that have no turns; they end at the root.  No conversations give no rows.

    One conversation's turn ids, 8 bytes each, stand in one row.
    """
    sequences = stored(distinct_sequences(encoded_conversations(turns, others)), "distinct_sequences")
    total = sequences.agg(F.sum(F.size("ids") + 1)).first()[0] or 0

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield range_nodes(rows, TaskContext.get().partitionId())

    nodes = stored(sequences.repartitionByRange(max(1, -(-total // turns_per_range)), "ids").sortWithinPartitions("ids")
                   .mapInArrow(build, NODES), "trie_nodes")
    merged = stored(_merged(nodes.where("key is not null")), "merged_nodes")
    parents = small_side(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent")))
    own = (nodes.where("key is null").join(parents, "parent_key", "left")
           .withColumn("parent_conv_id", F.coalesce("merged_parent", "parent_conv_id")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    return own.select(*columns).union(merged.select(*columns))
