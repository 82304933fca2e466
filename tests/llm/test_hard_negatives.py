"""Mined negatives beside a brute-force search over small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from storepulse.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector int"


def search(rows, anchors):
    """All anchors, positives and negatives by plain sorting."""
    usable = {}
    for vec_id, vector, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2] or 0)):
        if None in (vec_id, vector, label) or not vector or any(x is None or not np.isfinite(x) for x in vector):
            continue
        usable.setdefault(vec_id, (label, np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int)))
    found = []
    for a, (label, vector) in usable.items():
        if not anchors(a):
            continue
        others = sorted((-int(v @ vector), i, m) for i, (m, v) in usable.items() if i != a and len(v) == len(vector))
        for top, positive, _ in [o for o in others if o[2] == label][:5]:
            hard = [o for o in others if o[2] != label and -80 * top <= -100 * o[0] <= -100 * top][:5]
            found += [(a, positive, rank, o[1], -top, -o[0]) for rank, o in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [7, 10_000])
def test_equals_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", tile)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", tile)
    rng = np.random.default_rng(4)
    center = rng.standard_normal((6, 12))
    rows = [(i, [float(x) for x in (center[i % 6] + rng.standard_normal(12) / 2).round(1)], int(i % 6 + (i % 5 == 0)), "x", 1) for i in range(150)]
    rows += [(200 + i, rows[10][1], i % 2, None, None) for i in range(30)]  # copies under both labels: all tie
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(300 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(310, rows[0][1], None, None, None), (None, rows[0][1], 1, None, None)]
    rows += [(320, [1.0, 2.0], 1, None, None), (330, [1.0, 2.5], 1, None, None), (340, [1.0, 2.2], 0, None, None), (10, rows[10][1], rows[10][2], "again", None)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == search(rows, lambda a: a % 10 == 0)


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_strassen_is_exact():
    rng = np.random.default_rng(2)
    for n, k, m in [(1, 1, 1), (70, 65, 130), (100, 64, 200), (129, 97, 33), (3, 0, 4)]:
        a, b = rng.integers(-(1 << 24), 1 << 24, (n, k)), rng.integers(-(1 << 24), 1 << 24, (k, m))
        assert (hard_negatives.strassen(a, b) == a @ b).all()
