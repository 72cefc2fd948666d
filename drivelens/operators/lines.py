"""Delivered lines: de-duplication, typing and labelling of raw sample rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.functions.parsing import is_bad_number_sql, parse_number_sql
from drivelens.operators.ordering import LINE_CHUNK, LINES_PER_CHUNK, with_line_chunk
from drivelens.sources.tables import gathered


def distinct_lines(samples: DataFrame, columns: list[str] | None = None,
                   lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """One row per (recording_id, line_no), with the line-range chunk key.

    Re-delivered chunks are exact copies, so any copy may stand for the line. Rows are
    hash-partitioned by (recording, line chunk) once; the de-duplication and every later
    line-ordered window reuse that partitioning, and a long recording spreads over many
    chunks instead of one task.
    """
    cols = [S.RECORDING, S.LINE] + [c for c in (columns or []) if c not in (S.RECORDING, S.LINE)]
    keyed = with_line_chunk(samples.select(*cols), S.LINE, lines_per_chunk)
    return (gathered(keyed, S.RECORDING, LINE_CHUNK)
            .dropDuplicates([S.RECORDING, LINE_CHUNK, S.LINE]))


def parse_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace each text channel by its parsed double (same name)."""
    columns = S.NUMERIC_COLUMNS if columns is None else columns
    return df.withColumns({c: F.expr(parse_number_sql(c)) for c in columns})


def bad_cell_count(columns: list[str] | None = None):
    """Number of cells on a line that are neither null, '-' nor a decimal number."""
    columns = S.NUMERIC_COLUMNS if columns is None else columns
    terms = " + ".join(f"CAST({is_bad_number_sql(c)} AS INT)" for c in columns)
    return F.expr(f"CAST({terms} AS INT)")


def driver_labels(recordings: DataFrame) -> DataFrame:
    """(recording_id, driver_id) of the manifest; driver_id null marks a probe."""
    return recordings.select(S.RECORDING, "driver_id")


def attach_driver(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Left join of the recording's driver label; recordings missing from the manifest get null."""
    return df.join(F.broadcast(driver_labels(recordings)), S.RECORDING, "left")
