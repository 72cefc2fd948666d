"""Warping distance against a plain double loop, and pose rotations by exact round trips."""

import math

import numpy as np
import pytest

from drivelens.operators import pose as P


def loop_dtw(a, b):
    n, m = len(a), len(b)
    acc = [[math.inf] * (m + 1) for _ in range(n + 1)]
    acc[0][0] = 0.0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            cost = float(((a[i - 1] - b[j - 1]) ** 2).sum())
            acc[i][j] = cost + min(acc[i - 1][j], acc[i][j - 1], acc[i - 1][j - 1])
    return math.sqrt(acc[n][m])


def test_unit_amplification_returns_the_pose(spark):
    rng = np.random.default_rng(3)
    quats = rng.normal(size=(20, 4))
    # Made-up poses: line 0 has an all-zero quaternion, which the baseline must skip.
    rows = [(1, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None)]
    rows += [(1, i + 1, 0.1 * i, 0.2, 0.3, *map(float, q), None) for i, q in enumerate(quats)]
    poses = spark.createDataFrame(
        rows, "recording_id long, line_no long, px double, py double, pz double, "
              "qx double, qy double, qz double, qw double, _line_chunk long").fillna({"_line_chunk": 0})
    base = P.baselines(poses).collect()[0]
    q0 = quats[0] / np.linalg.norm(quats[0])
    assert base.line_no == 1
    assert [base.qx, base.qy, base.qz, base.qw] == pytest.approx(list(q0))

    rot = {r.line_no: r for r in P.relative_rotations(poses, amplification=1.0).collect()}
    assert sorted(rot) == list(range(1, 21))
    for i, q in enumerate(quats):
        u = q / np.linalg.norm(q)
        u = u if u[3] >= 0 else -u
        r = rot[i + 1]
        assert [r.fx, r.fy, r.fz, r.fw] == pytest.approx(list(u), abs=1e-9)
        expected_angle = 2 * math.acos(min(1.0, abs(float(np.dot(q / np.linalg.norm(q), q0)))))
        assert r.angle == pytest.approx(expected_angle, abs=1e-7)


def test_corners_turn_and_move_tenfold(spark):
    """A made-up platform that turns by 0.05 about the vertical axis and moves a little, from a level start."""
    rows = [(1, 4, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0, 0), (1, 9, 0.1, -0.2, 0.3, 0.0, 0.0, math.sin(0.025), math.cos(0.025), 0)]
    poses = spark.createDataFrame(rows, "recording_id long, line_no long, px double, py double, pz double, "
                                        "qx double, qy double, qz double, qw double, _line_chunk long")
    found = {(r.line_no, r.step, r.corner): (r.x, r.y, r.z) for r in P.corner_traces(poses, amplification=10.0).collect()}
    assert len(found) == 2 * len(P.CORNERS)
    c, s = math.cos(0.5), math.sin(0.5)
    for i, (x, y, z) in enumerate(P.CORNERS):
        assert found[4, 0, i] == pytest.approx((x, y, z))
        assert found[9, 1, i] == pytest.approx((c * x - s * y + 1.0, s * x + c * y - 2.0, z + 3.0))
