"""Motion-platform poses: unpacking, baseline orientation, amplified rotation, corner traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.functions import quaternion as Q
from drivelens.functions.parsing import unpack_vector
from drivelens.operators.lines import distinct_lines
from drivelens.operators.ordering import LINE_CHUNK, chunked_rank

POSITION_COLS = ["px", "py", "pz"]
QUAT_COLS = ["qx", "qy", "qz", "qw"]
DELTA_COLS = ["dx", "dy", "dz", "dw"]
FINAL_COLS = ["fx", "fy", "fz", "fw"]

# Platform corners (x, y, z) in corner order 0..3, for a platform of half-width 1.
CORNERS = [(-1.0, -1.0, 0.0), (1.0, -1.0, 0.0), (1.0, 1.0, 0.0), (-1.0, 1.0, 0.0)]
AMPLIFICATION = 10.0


def unpack_poses(samples: DataFrame) -> DataFrame:
    """Distinct lines holding a packed pose, with numeric position and quaternion parts."""
    lines = distinct_lines(samples, S.PACKED_COLUMNS).filter(
        F.col(S.POSITION).isNotNull() | F.col(S.QUATERNION).isNotNull())
    pos = unpack_vector(S.POSITION, 3)
    quat = unpack_vector(S.QUATERNION, 4)
    return lines.select(S.RECORDING, S.LINE, LINE_CHUNK,
                        *[c.alias(n) for c, n in zip(pos, POSITION_COLS)],
                        *[c.alias(n) for c, n in zip(quat, QUAT_COLS)])


def _quat_usable():
    complete = F.col("qx").isNotNull()  # unpacking nulls all parts together
    nonzero = (F.col("qx") != 0) | (F.col("qy") != 0) | (F.col("qz") != 0) | (F.col("qw") != 0)
    return complete & nonzero


def baselines(poses: DataFrame) -> DataFrame:
    """Per recording, the unit quaternion of its first line with a complete non-zero quaternion."""
    first = poses.filter(_quat_usable()).groupBy(S.RECORDING).agg(
        F.min(F.struct(S.LINE, *QUAT_COLS)).alias("_b"))
    q = Q.normalize(tuple(F.col(f"_b.{c}") for c in QUAT_COLS))
    return first.select(S.RECORDING, F.col(f"_b.{S.LINE}").alias(S.LINE),
                        *[c.alias(n) for c, n in zip(q, QUAT_COLS)])


def valid_poses(poses: DataFrame) -> DataFrame:
    """Lines whose position and quaternion both parse and whose quaternion is not all zero."""
    return poses.filter(F.col("px").isNotNull() & _quat_usable())


def relative_rotations(poses: DataFrame, amplification: float = AMPLIFICATION) -> DataFrame:
    """Rotation of each valid pose relative to its recording's baseline, and its amplified form.

    delta = q * conj(q0) with w >= 0; angle = 2 atan2(|xyz|, w); the amplified rotation
    turns ``amplification`` times the angle about delta's axis; final = amplified * q0.
    Intermediate results are staged as named columns so expressions do not multiply.
    """
    base = baselines(poses).select(S.RECORDING, *[F.col(c).alias(f"b{c}") for c in QUAT_COLS])
    valid = valid_poses(poses).join(base, S.RECORDING)
    q = Q.normalize(tuple(F.col(c) for c in QUAT_COLS))
    staged = valid.select("*", *[c.alias(f"u{n}") for c, n in zip(q, QUAT_COLS)])
    q0 = tuple(F.col(f"b{c}") for c in QUAT_COLS)
    delta = Q.positive_w(Q.multiply(tuple(F.col(f"u{c}") for c in QUAT_COLS), Q.conjugate(q0)))
    staged = staged.select("*", *[c.alias(n) for c, n in zip(delta, DELTA_COLS)])
    axis_len = F.sqrt(F.col("dx") ** 2 + F.col("dy") ** 2 + F.col("dz") ** 2)
    staged = staged.select("*", axis_len.alias("_axis_len"), (2.0 * F.atan2(axis_len, F.col("dw"))).alias("angle"))
    half = F.col("angle") * (amplification / 2.0)
    scale = F.when(F.col("_axis_len") > 0, F.sin(half) / F.col("_axis_len")).otherwise(F.lit(0.0))
    amp = (F.col("dx") * scale, F.col("dy") * scale, F.col("dz") * scale,
           F.when(F.col("_axis_len") > 0, F.cos(half)).otherwise(F.lit(1.0)))
    staged = staged.select("*", *[c.alias(f"_a{i}") for i, c in enumerate(amp)])
    final = Q.positive_w(Q.multiply(tuple(F.col(f"_a{i}") for i in range(4)), q0))
    return staged.select(S.RECORDING, S.LINE, LINE_CHUNK, *POSITION_COLS, *DELTA_COLS, "angle",
                         *[c.alias(n) for c, n in zip(final, FINAL_COLS)])


def corner_traces(poses: DataFrame, amplification: float = AMPLIFICATION) -> DataFrame:
    """Amplified 3-D positions of the platform's four corners for every valid line.

    ``step`` numbers a recording's valid lines from 0 in line order, so a trace up to
    frame f is the rows with step <= f.
    """
    rot = relative_rotations(poses, amplification)
    ranked = chunked_rank(rot, [S.RECORDING], [F.col(S.LINE)], [LINE_CHUNK], "step")
    corners = F.array(*[F.struct(F.lit(i).alias("corner"), F.lit(x).alias("cx"), F.lit(y).alias("cy"),
                                 F.lit(z).alias("cz")) for i, (x, y, z) in enumerate(CORNERS)])
    exploded = ranked.select("*", F.inline(corners))
    fq = tuple(F.col(c) for c in FINAL_COLS)
    rx, ry, rz = Q.rotate(fq, (F.col("cx"), F.col("cy"), F.col("cz")))
    return exploded.select(
        S.RECORDING, S.LINE, "step", F.col("corner").cast("int").alias("corner"),
        (rx + amplification * F.col("px")).alias("x"),
        (ry + amplification * F.col("py")).alias("y"),
        (rz + amplification * F.col("pz")).alias("z"))


def bounding_boxes(poses: DataFrame, pad: float = 1.0) -> DataFrame:
    """Per recording, min - pad and max + pad of each unamplified position axis."""
    have = poses.filter(F.col("px").isNotNull())
    return have.groupBy(S.RECORDING).agg(
        (F.min("px") - pad).alias("x_min"), (F.max("px") + pad).alias("x_max"),
        (F.min("py") - pad).alias("y_min"), (F.max("py") + pad).alias("y_max"),
        (F.min("pz") - pad).alias("z_min"), (F.max("pz") + pad).alias("z_max"))
