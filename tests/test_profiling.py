"""Quartiles and correlations against NumPy."""

import numpy as np
import pytest

from drivelens.operators import profiling
from drivelens.operators.profiling import pairwise_correlations, perfect_pairs, quartiles
from drivelens.operators.windows import variance_ratios


def _groups():
    """Made-up channel values: few and many, ties, one value only."""
    draw = np.random.default_rng(2)
    return {1: [3.0], 2: [5.0] * 70, 3: draw.normal(size=40).tolist(), 4: draw.integers(0, 9, 3000).astype(float).tolist(),
            5: (draw.normal(size=3001) ** 3).tolist(), 6: [1.0, 2.0]}


def _values(spark, groups):
    return spark.createDataFrame([(g, "c", v) for g, values in groups.items() for v in values], "recording_id bigint, channel string, value double")


@pytest.mark.parametrize("accuracy", [1000, 50])
def test_exact_quartiles_of_small_and_bracketed_groups(spark, monkeypatch, accuracy):
    monkeypatch.setattr(profiling, "SKETCH_ACCURACY", accuracy)
    groups = _groups()
    for r in quartiles(_values(spark, groups)).collect():
        assert r.n_values == len(groups[r.recording_id])
        assert [r.q1, r.q3] == pytest.approx(np.quantile(groups[r.recording_id], [0.25, 0.75]).tolist(), abs=1e-12)


def test_few_values_are_counted_for_exact_quartiles(spark, monkeypatch):
    counted, ranked_values = [], profiling.ranked_values
    monkeypatch.setattr(profiling, "ranked_values", lambda *given: counted.append(ranked_values(*given)) or counted[0])
    quartiles(_values(spark, {5: _groups()[5]})).collect()
    assert counted[0].filter("value IS NOT NULL").count() < 200


def test_approximate_quartiles_are_values_near_their_rank(spark, monkeypatch):
    monkeypatch.setattr(profiling, "SKETCH_ACCURACY", 200)
    groups = _groups()
    rows = quartiles(_values(spark, groups), approximate=True).collect()
    assert len(rows) == len(groups)
    for r in rows:
        ordered = np.sort(groups[r.recording_id])
        for value, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.flatnonzero(ordered == value)
            assert np.abs(ranks - p * (len(ordered) - 1)).min() <= max(0.5, 0.01 * len(ordered))


def test_correlations_over_many_batches_match_numpy(spark):
    draw = np.random.default_rng(5)
    a = draw.normal(size=900) + 1e6
    rows = np.column_stack([a, 3 - 2 * a, draw.normal(size=900), np.full(900, 0.1), a])
    rows[draw.random(rows.shape) < 0.2] = np.nan
    rows[::2, 4] = np.nan
    rows[1::2, 2] = np.nan  # never with the fifth
    data = [(i % 2, *[None if np.isnan(v) else float(v) for v in row]) for i, row in enumerate(rows)]
    names = list("vwxyz")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    try:
        found = pairwise_correlations(spark.createDataFrame(data, "recording_id bigint, " + ", ".join(f"{c} double" for c in names)), names)
        got = {(r.recording_id, r.channel_a, r.channel_b): (r.n_pairs, r.r) for r in found.collect()}
        perfect = {(r.recording_id, r.channel_a, r.channel_b, r.sign) for r in perfect_pairs(found).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 2 * 10
    for recording in (0, 1):
        own = rows[recording::2]
        for i in range(5):
            for j in range(i + 1, 5):
                both = own[~np.isnan(own[:, i]) & ~np.isnan(own[:, j])][:, [i, j]]
                n, r = got[recording, names[i], names[j]]
                assert n == len(both)
                if n < 2 or (both == both[0]).all(axis=0).any():
                    assert r is None
                else:
                    assert r == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-9)
    assert perfect == {(0, "v", "w", -1), (1, "v", "w", -1), (1, "v", "z", 1), (1, "w", "z", -1)}


def test_variance_ratio_worked_out_by_hand(spark):
    """Classes 1, 3 and 5, 7: means 2 and 6 about 4, so 16 between over 4 / 2 within."""
    rows = [("a", 1, 1.0), ("a", 1, 3.0), ("a", 2, 5.0), ("a", 2, 7.0), ("b", 1, 1.0), ("b", 1, 1.0), ("b", 2, 5.0), ("c", 1, 1.0), ("c", 1, 2.0)]
    found = variance_ratios(spark.createDataFrame(rows, "feature string, driver int, value double"), "driver", ["feature"], "value").collect()
    assert sorted((r.feature, r.n, r.k, r.f_value) for r in found) == [("a", 4, 2, 8.0), ("b", 3, 2, None), ("c", 2, 1, None)]
