"""Delivery and content checks on raw sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.functions.parsing import is_bad_number_sql, unpack_vector
from drivelens.operators.ordering import LINE_CHUNK, q

PACKED_SIZES = {S.POSITION: 3, S.QUATERNION: 4}


def bad_packed(c: str):
    """A packed pose cell that is present, not the missing marker, and lacks parseable parts."""
    first = unpack_vector(c, PACKED_SIZES[c])[0]
    return F.col(c).isNotNull() & (F.col(c) != F.lit("-")) & first.isNull()


def bad_columns(df: DataFrame) -> DataFrame:
    """Adds ``bad_columns``: sorted names of the line's unparseable cells."""
    numeric = [F.when(F.expr(is_bad_number_sql(c)), F.lit(c)) for c in S.NUMERIC_COLUMNS]
    packed = [F.when(bad_packed(c), F.lit(c)) for c in S.PACKED_COLUMNS]
    names = F.array_compact(F.array(*numeric, *packed))
    return df.withColumn("bad_columns", F.array_sort(names))


def prefix_max_before(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Largest ``value_col`` over the recording's lines with a smaller line_no.

    Runs per (recording, line chunk) with a per-chunk maximum carried forward, so a long
    recording is never one task.
    """
    keys = [S.RECORDING, LINE_CHUNK]
    earlier_rows = Window.partitionBy(*keys).orderBy(S.LINE).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_max", F.max(value_col).over(earlier_rows))
    chunk_max = df.groupBy(*keys).agg(F.max(value_col).alias("_chunk_max"))
    earlier_chunks = Window.partitionBy(S.RECORDING).orderBy(LINE_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunk_max.select(*keys, F.max("_chunk_max").over(earlier_chunks).alias("_carried_max"))
    return (local.join(F.broadcast(carried), keys)
            .withColumn(out_col, F.greatest("_local_max", "_carried_max"))
            .drop("_local_max", "_carried_max"))


def suffix_min_after(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Smallest ``value_col`` over the recording's lines with a larger line_no (chunked)."""
    keys = [S.RECORDING, LINE_CHUNK]
    later_rows = Window.partitionBy(*keys).orderBy(F.col(S.LINE).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_min", F.min(value_col).over(later_rows))
    chunk_min = df.groupBy(*keys).agg(F.min(value_col).alias("_chunk_min"))
    later_chunks = Window.partitionBy(S.RECORDING).orderBy(F.col(LINE_CHUNK).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = chunk_min.select(*keys, F.min("_chunk_min").over(later_chunks).alias("_carried_min"))
    return (local.join(F.broadcast(carried), keys)
            .withColumn(out_col, F.least("_local_min", "_carried_min"))
            .drop("_local_min", "_carried_min"))


def missing_cell_count():
    terms = " + ".join(f"CAST(coalesce({q(c)} = '-', false) AS INT)" for c in S.ALL_CHANNEL_COLUMNS)
    return F.expr(f"CAST({terms} AS BIGINT)")


def bad_cell_total():
    numeric = " + ".join(f"CAST({is_bad_number_sql(c)} AS INT)" for c in S.NUMERIC_COLUMNS)
    packed = sum((bad_packed(c).cast("int") for c in S.PACKED_COLUMNS), F.lit(0))
    return (F.expr(numeric) + packed).cast("long")
