import numpy as np
import pytest
from pyspark.sql import functions as F

from drivelens.llm.hard_negatives import encode, hard_negatives, score_bounds

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"
ODD = [(900, None, 1, ""), (910, [float("nan")] + [1.0] * 15, 1, ""), (920, [None] + [1.0] * 15, 1, ""), (930, [float("inf")] * 16, 1, ""),
       (940, [], 1, ""), (950, [1.0] * 16, None, ""), (None, [1.0] * 16, 1, ""), (960, [0.5] * 3, 1, ""), (970, [1e30] * 16, 1, ""), (0, None, 0, "")]


def expected(points, labels, anchors):
    """The definition, by comparison of all pairs."""
    numbers = np.floor(256 * points.astype(np.float32).astype(np.float64)).astype(np.int64)
    scores, out = numbers @ numbers.T, set()
    for a in anchors:
        ranked = sorted((-s, i) for i, s in enumerate(scores[a].tolist()) if i != a)
        for score, positive in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            fit = [(i, -s) for s, i in ranked if labels[i] != labels[a] and 80 * score <= -100 * s <= 100 * score][:5]
            out |= {(a, positive, rank, i, score, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("length", [3, 16, 100])
def test_intervals_hold_every_product(length):
    random = np.random.default_rng(length)
    points = np.floor(random.normal(size=(300, length)) * 90)
    points[0], points[1] = 0, 7
    for anchor in points[:40]:
        least, most = score_bounds(anchor, *encode(points))
        true = points @ anchor
        assert (least <= true).all() and (true <= most).all()
    if length == 100:
        norms = np.linalg.norm(points[2:], axis=1) * np.linalg.norm(anchor)
        assert np.median((most - least)[2:] / norms) < 0.35


def test_negatives_match_comparison_of_all_pairs(spark):
    random = np.random.default_rng(6)
    points = random.normal(size=(400, 16)) * 0.25
    points[50:120] = points[10] + random.normal(size=(70, 16)) * 0.02
    points[200:240] = points[20]
    points[7] = 0
    labels = [int(x) for x in random.integers(0, 4, 400)]
    labels[30] = 9  # alone with its label
    table = spark.createDataFrame([(i, p.tolist(), lab, "") for i, (p, lab) in enumerate(zip(points, labels))] + ODD, SCHEMA)
    rows = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, block=(16, 90)).collect()]
    assert len(rows) == len(set(rows)) > 500 and set(rows) == expected(points, labels, range(0, 400, 10))
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0
