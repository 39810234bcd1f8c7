"""Mined negatives against all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np

from salesstrata.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row int, v string"


def test_strassen_is_exact():
    chance = np.random.default_rng(2)
    for rows, inner, columns in ((1, 1, 1), (70, 65, 99), (128, 64, 130), (33, 3, 200)):
        a, b = chance.integers(-300, 300, (rows, inner)), chance.integers(-300, 300, (inner, columns))
        assert (hard_negatives.multiply(a, b) == a @ b).all()
        large = hard_negatives.multiply(a << 24, b << 25, smallest=8)  # beyond what floats hold exactly
        assert (large == (a << 24) @ (b << 25)).all()


def test_negatives_equal_all_pairs(spark):
    chance = np.random.default_rng(4)
    rows = [(k, (chance.integers(-2, 3, 6) / 4 + (k % 3) / 2).tolist(), int(chance.integers(0, 3))) for k in range(400)]  # many ties
    rows += [(400, None, 1), (401, [None, 1.0], 1), (402, [float("nan")] * 6, 1), (403, [float("inf")] * 6, 1), (404, [1.0] * 6, None), (405, [1.0, 2.0], 7)]
    table = spark.createDataFrame([(*row, 0, "x") for row in rows], SCHEMA)
    vectors = hard_negatives.whole_vectors(table)
    usable = [(k, np.floor(256 * np.pad(v, (0, 6 - len(v)))).astype(int), label) for k, v, label in rows[:400] + rows[405:]]
    wanted = []
    for anchor, v, label in usable:
        if anchor % 20 and anchor != 405:
            continue
        ranked = sorted((-int(v @ other), k, theirs) for k, other, theirs in usable if k != anchor)
        for positive, positive_id, _ in [row for row in ranked if row[2] == label][:5]:
            window = [row for row in ranked if row[2] != label and -50 * positive <= -100 * row[0] <= -95 * positive]
            wanted += [(anchor, positive_id, rank, k, -positive, -score) for rank, (score, k, _) in enumerate(window[:3], 1)]
    anchors = vectors.where("vec_id % 20 = 0 OR vec_id = 405")
    for cell in (32768, 7):  # one row of cells, and a grid
        assert sorted(map(tuple, hard_negatives.mine(vectors, anchors, cell=cell).collect())) == sorted(wanted)
    assert wanted
    assert hard_negatives.mine(vectors.limit(0), anchors.limit(0)).count() == 0
