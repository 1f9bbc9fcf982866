"""The conversation trie against brute force; all turns here are made up for the tests."""

import hashlib
import random

from pdulens.llm.prefix_trie import conversation_trie, joined_id_hashes, medians_first

TURNS = "conv_id long, turn long, role string, text string, ids string, n_convs string"


def brute_force(conversations):
    """conversations: {conv_id: [(role, text), ...]}; one tuple per distinct prefix."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for prefix, convs in members.items():
        d = len(prefix)
        subtree = [p for p in members if p[:d] == prefix]
        inner = {p[:-1] for p in members if p}
        ends = sorted(c for c in convs if len(conversations[c]) == d)
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p)
        out.append((min(convs), d, min(members[prefix[:-1]]) if d else None, len(convs), sum(len(p) == d + 1 for p in subtree),
                    sum(p not in inner for p in subtree), saved, hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


def trie(spark, conversations, others=(), **options):
    rows = [(c, i, role, text, "own", "own") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    more = spark.createDataFrame([(c,) for c in others], "conv_id long") if others else None
    return sorted(map(tuple, conversation_trie(turns, more, **options).collect()), key=str)


def conversations(seed, n, turns=6, texts=3):
    rng = random.Random(seed)
    pick = [("user", "hello there  you"), ("assistant", "yes"), ("user", ""), ("assistant", "one\ttwo\nthree")]
    return {i * 7: [rng.choice(pick[:texts]) for _ in range(rng.randint(1, turns))] for i in range(n)}


def test_equals_brute_force_over_many_ranges(spark):
    found = conversations(1, 300)
    found |= {10_000 + i: [("user", "the same"), ("user", "opening"), ("user", "and end")] for i in range(150)}
    for per_range in (100_000, 200, 12):
        assert trie(spark, found, turns_per_range=per_range) == brute_force(found)


def test_conversations_without_turns_end_at_the_root(spark):
    found = conversations(2, 20)
    assert trie(spark, found, others=[3, 3, 5, 0]) == brute_force(found | {3: [], 5: []})
    assert trie(spark, {}, others=[4]) == brute_force({4: []})
    assert trie(spark, {}) == []


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 5, "a", "x"), (1, 5, "b", "y"), (2, 5, "b", "y"), (2, None, "user", "first"),
            (2, 0, "", ""), (2, 5, "a", "x"), (3, 1, "user", "again"), (3, 1, "user", "again"), (None, 1, "user", "nobody")]
    got = sorted(map(tuple, conversation_trie(spark.createDataFrame([(*r, "own", "own") for r in rows], TURNS)).collect()), key=str)
    shape = [(r[0], r[1], r[3]) for r in got]
    assert sorted(shape) == [(1, 0, 3), (1, 1, 2), (1, 2, 2), (1, 3, 2), (1, 4, 2), (3, 1, 1), (3, 2, 1)]


def test_one_very_long_conversation(spark):
    found = {1: [("user", f"turn {i}") for i in range(3000)], 2: [("user", "turn 0")]}
    got = {(r[0], r[1]): r for r in trie(spark, found)}
    assert len(got) == 3001 and got[1, 0][3:7] == (2, 1, 1, 2) and got[1, 3000][2:6] == (1, 1, 0, 1)


def test_ids_hashed_in_pieces_equal_whole_text(spark):
    ids = list(range(5, 4000, 3))
    members = spark.createDataFrame([(s, i) for s in (1, 9) for i in ids[s:]], "seq long, conv_id long").repartition(5)
    got = {r.seq: r.ends for r in joined_id_hashes(members, ids_at_once=100).collect()}
    assert got == {s: hashlib.sha256(",".join(map(str, ids[s:])).encode()).hexdigest() for s in (1, 9)}


def test_medians_first():
    assert list(medians_first(7)) == [3, 1, 0, 2, 5, 4, 6] and list(medians_first(0)) == []
