"""Quaternion algebra as column expressions (x, y, z, w order, scalar last).

Poses are rows; the algebra is a handful of arithmetic expressions per row, evaluated in
generated code instead of a rotation library call per frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Quat = tuple[Column, Column, Column, Column]
Vec = tuple[Column, Column, Column]


def norm(q) -> Column:
    return F.sqrt(sum((c * c for c in q[1:]), q[0] * q[0]))


def normalize(q: Quat) -> Quat:
    n = norm(q)
    return tuple(c / n for c in q)


def conjugate(q: Quat) -> Quat:
    x, y, z, w = q
    return (-x, -y, -z, w)


def multiply(a: Quat, b: Quat) -> Quat:
    """Hamilton product a * b (apply b, then a)."""
    ax, ay, az, aw = a
    bx, by, bz, bw = b
    return (
        aw * bx + ax * bw + ay * bz - az * by,
        aw * by - ax * bz + ay * bw + az * bx,
        aw * bz + ax * by - ay * bx + az * bw,
        aw * bw - ax * bx - ay * by - az * bz,
    )


def positive_w(q: Quat) -> Quat:
    """The same rotation with a non-negative scalar part."""
    sign = F.when(q[3] < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
    return tuple(c * sign for c in q)


def rotate(q: Quat, v: Vec) -> Vec:
    """Rotate vector v by unit quaternion q: v + w t + u x t with t = 2 u x v."""
    x, y, z, w = q
    vx, vy, vz = v
    tx = 2.0 * (y * vz - z * vy)
    ty = 2.0 * (z * vx - x * vz)
    tz = 2.0 * (x * vy - y * vx)
    return (
        vx + w * tx + (y * tz - z * ty),
        vy + w * ty + (z * tx - x * tz),
        vz + w * tz + (x * ty - y * tx),
    )
