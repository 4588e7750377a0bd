"""Hard negatives against brute force over all pairs, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tierline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def _brute(vectors):
    want = set()
    for a, (label, vector) in vectors.items():
        if a % 10:
            continue
        scored = sorted(((int(vector @ v), -i, y) for i, (y, v) in vectors.items() if i != a), reverse=True)
        for p, pid, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, y in scored if y != label and 30 * p <= 100 * n <= 90 * p][:10]
            want |= {(a, -pid, r, -i, p, n) for r, (n, i) in enumerate(hard, 1)}
    return want


@pytest.mark.parametrize("kind", ["groups", "lengths", "equal"])
def test_equals_brute_force(spark, monkeypatch, kind):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 900)] + 0.2 * rng.normal(size=(900, 8))
    if kind == "lengths":
        vectors *= rng.lognormal(0, 1.5, (900, 1))
    if kind == "equal":  # a third of all rows is one vector, and some are zero
        vectors[::3] = vectors[0]
        vectors[1::50] = 0
    labels = rng.integers(0, 4, 900)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 32)
    rows = [(i, v.astype(np.float32).tolist(), int(y), "own", "own") for i, (v, y) in enumerate(zip(vectors, labels))]
    rows += [(9000, None, 1, "", ""), (9010, [1.0] * 7 + [None], 1, "", ""), (9020, [1.0] * 7 + [float("nan")], 1, "", ""),
             (9030, [1.0] * 7 + [float("-inf")], 1, "", ""), (9040, [1.0] * 8, None, "", ""), (None, [1.0] * 8, 1, "", ""), rows[10], rows[3]]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "id % 10 = 0")
    whole = {r[0]: (r[2], np.floor(256 * np.array(r[1])).astype(np.int64)) for r in rows[:900]}
    want = _brute(whole)
    assert want and {tuple(r) for r in found.collect()} == want


def test_pruning_skips_most_rows():
    import pyarrow as pa

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 16))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors[7] = vectors[0]
    block = hard_negatives.Block(pa.table({"id": range(4000), "label": [0] * 4000, "vector": pa.array(vectors.tolist())}), 16)
    scored = []
    block.search(vectors[0], lambda: 0.9 * float(vectors[0] @ vectors[0]), lambda found, scores: scored.extend(block.ids[found]))
    assert {0, 7} <= set(scored) and len(scored) < 400


def test_tables_without_pairs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, "id % 10 = 0").count() == 0
    alone = spark.createDataFrame([(0, [1.0, 2.0], 1, "", ""), (1, [1.0, 2.0], 2, "", "")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, "id % 10 = 0").count() == 0
