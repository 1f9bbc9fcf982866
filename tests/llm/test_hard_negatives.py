"""Hard negatives against brute force on small vectors made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from pdulens.llm import hard_negatives
from pdulens.llm.hard_negatives import inner_products, mine_hard_negatives, whole_components

ROWS = "vec_id long, embedding array<double>, label int, score string, anchor_id string"


def brute_force(rows, every, positives, negatives, least, most):
    """Rows by the same rules, with Python's whole numbers."""
    held = {(i, lab, tuple(int(np.floor(256 * x)) for x in v)) for i, v, lab in rows
            if None not in (i, v, lab) and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for i, lab, v in held:
        if i % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, other, w in held if j != i)
        near = [(j, -s) for s, j, other in scored if other == lab][:positives]
        for p, top in near:
            found = [(j, -s) for s, j, other in scored if other != lab and least * top <= -100 * s <= most * top][:negatives]
            out += [(i, p, n + 1, j, top, s) for n, (j, s) in enumerate(found)]
    return sorted(out)


def mined(spark, rows, every=5, **options):
    table = spark.createDataFrame([(i, v, lab, "own", "own") for i, v, lab in rows], ROWS)
    return sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % every == 0, **options).collect()))


def random_rows(seed, n, width=6, labels=3):
    rng = random.Random(seed)
    return [(i, [rng.choice([-0.5, 0.0, 0.25, rng.uniform(-1, 1)]) for _ in range(width)], rng.randrange(labels)) for i in range(n)]


def test_equals_brute_force_with_ties_and_repeated_rows(spark):
    rows = random_rows(1, 150)
    rows += [(i + 1000, list(rows[3][1]), i % 3) for i in range(60)]  # one very common vector
    rows += rows[:40]
    got = mined(spark, rows)
    assert got and got == brute_force(rows, 5, 5, 10, 30, 90)
    assert mined(spark, rows, positives=2, negatives=3, least=0, most=100) == brute_force(rows, 5, 2, 3, 0, 100)


def test_positives_without_likeness_take_negatives_without_likeness(spark):
    rows = [(0, [1.0, 0.0], 1), (9, [0.0, 1.0], 1), (3, [0.0, 0.5], 2), (12, [0.0, 0.7], 2), (4, [-1.0, 0.0], 2)]
    assert mined(spark, rows) == [(0, 9, 1, 3, 0, 0), (0, 9, 2, 12, 0, 0)]


def test_odd_rows(spark):
    rows = random_rows(2, 40) + [(None, [1.0], 1), (45, None, 1), (50, [1.0, None], 1), (55, [float("nan")], 1), (60, [float("inf")], 2),
                                 (65, [1.0] * 6, None), (70, [], 1), (75, [2.0], 1), (76, [1.0] * 9, 2)]
    assert mined(spark, rows) == brute_force(rows, 5, 5, 10, 30, 90)
    assert mined(spark, []) == [] and mined(spark, [(0, [1.0], 1)]) == [] and mined(spark, [(1, [1.0], 1)]) == []


def test_anchors_in_several_portions(spark, monkeypatch):
    rows = random_rows(3, 120)
    monkeypatch.setattr(hard_negatives, "COMPONENTS", 60)
    monkeypatch.setattr(hard_negatives, "CELLS", 50)
    assert mined(spark, rows) == brute_force(rows, 5, 5, 10, 30, 90)


def test_large_components_stay_exact():
    import pyarrow as pa
    rows = [[3e4, 1.0], [3e4, -1.0], [1e12, 7.0], [0.001, 2.0]]
    _, whole = whole_components(pa.array(rows))
    exact = [[max(-2**63 + 1, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(a, b, strict=True)))) for b in whole] for a in whole]
    assert inner_products(whole, whole).tolist() == exact
    assert inner_products(whole[:2], whole[:2]).tolist() == [r[:2] for r in exact[:2]]
