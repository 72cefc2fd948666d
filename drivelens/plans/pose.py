"""Platform pose jobs: unpacked poses, baselines, rotations, bounding boxes, corner traces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from drivelens import schema as S
from drivelens.operators import pose as P
from drivelens.plans import sql_fragments as F_
from drivelens.sources.tables import Tables


def _poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unpack_poses(Tables(spark, tables_dir).samples)


def unpacked_poses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric position and quaternion parts of every line with a packed pose."""
    return _poses(spark, tables_dir).select(S.RECORDING, S.LINE, *P.POSITION_COLS, *P.QUAT_COLS)


def baseline_orientations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recording's first complete non-zero quaternion, scaled to unit length."""
    return P.baselines(_poses(spark, tables_dir))


def relative_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rotation of each valid pose relative to the baseline, and amplified tenfold."""
    return P.relative_rotations(_poses(spark, tables_dir)).select(
        S.RECORDING, S.LINE, *P.DELTA_COLS, "angle", *P.FINAL_COLS)


def pose_bounding_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded bounding box of each recording's unamplified platform positions."""
    return P.bounding_boxes(_poses(spark, tables_dir))


def platform_corner_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amplified 3-D traces of the platform's four corners."""
    return P.corner_traces(_poses(spark, tables_dir))


def _bounding_boxes_sql() -> str:
    px, py, pz = F_.unpack(S.POSITION, 3)
    return (f"WITH {F_.DISTINCT_LINES}, p AS (SELECT recording_id, {px} AS px, {py} AS py, {pz} AS pz FROM lines) "
            "SELECT recording_id, min(px) - 1 AS x_min, max(px) + 1 AS x_max, min(py) - 1 AS y_min, "
            "max(py) + 1 AS y_max, min(pz) - 1 AS z_min, max(pz) + 1 AS z_max FROM p "
            "WHERE px IS NOT NULL GROUP BY recording_id")


# Padded (by 1) bounding box of each recording's unpacked platform positions.
POSE_BOUNDING_BOXES_SQL = _bounding_boxes_sql()
