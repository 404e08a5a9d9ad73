"""Hard negatives against brute force, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest

from lakerecon.llm import hard_negatives
from lakerecon.llm.hard_negatives import mine_hard_negatives, multiply

SCHEMA = "vec_id long, label int, embedding array<float>, id string, score int"


def brute_force(rows, is_anchor):
    known = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            known[i] = min(known.get(i, row), row)
    out = set()
    for a, (label, own) in known.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(own, v)), i) for i, (_, v) in known.items() if i != a)
        for p, i in [r for r in ranked if known[r[1]][0] == label][:5]:
            near = [r for r in ranked if known[r[1]][0] != label and 30 * -p <= 100 * -r[0] <= 90 * -p]
            out |= {(a, i, k, j, -p, -n) for k, (n, j) in enumerate(near[:10], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(37)] for _ in range(4)]
    near = lambda c: [x + rng.gauss(0, 1.2) for x in centres[c]]
    rows = [(i, rng.randrange(4), near(rng.randrange(4))) for i in range(-20, 380)]
    copies = near(0)
    rows += [(i, i % 3, copies) for i in range(400, 460)]
    rows += [(500, None, near(1)), (510, 1, None), (520, 1, [math.nan] * 37), (530, 2, [math.inf] * 37), (540, 2, [None, 1.0])]
    return [*rows, (550, 2, near(2)[:5]), (560, 1, []), (7, 1, near(0)), (10, 3, near(3)), rows[40], (None, 1, near(1))]


def test_equals_brute_force(spark, rows, monkeypatch):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    want = brute_force(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert {tuple(r) for r in mine_hard_negatives(frame, "id % 10 = 0").collect()} == want
    # More blocks, tiles and merges than these rows need.
    for name, value in (("BLOCK_BYTES", 5000), ("TILE_ROWS", 16), ("TILE_ANCHORS", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    assert {tuple(r) for r in mine_hard_negatives(frame, "id % 10 = 0").collect()} == want


def test_nothing_to_mine(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert mine_hard_negatives(frame, "id > 10000").count() == 0
    assert mine_hard_negatives(frame.limit(0), "true").count() == 0
    assert mine_hard_negatives(frame.where("vec_id = 1"), "true").count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (65, 33, 70), (130, 64, 129), (0, 40, 50), (200, 101, 40)])
def test_product_is_exact(shape):
    n, k, m = shape
    rng = np.random.default_rng(n)
    a, b = rng.integers(-(2**28), 2**28, (n, k)), rng.integers(-(2**28), 2**28, (k, m))
    assert (multiply(a, b) == a @ b).all()
