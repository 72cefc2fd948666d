"""Ordered ranks that stay balanced when one recording is huge.

A window partitioned by recording alone sends a whole recording to one task; one free-drive
recording can hold a large share of all rows. Instead, rows are cut into *chunks* -- a
chunk key that is monotone in the sort order (a range of line numbers, or a range of
timestamps) -- and every row-level window runs per (recording, chunk). What crosses chunk
boundaries is carried by small per-chunk summaries: row counts for ranks, and for gap
filling (see :mod:`drivelens.operators.filling`) the first and last known values. Summaries
have one row per chunk, so they stay small and are broadcast: joining by recording or chunk
would move all lines once more, and a long recording into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens.sources.tables import gathered

# Default chunk sizes: as many lines as one task can hold at once, or ten minutes of recorded time.
LINES_PER_CHUNK = 1 << 17
SECONDS_PER_CHUNK = 600.0

LINE_CHUNK = "_line_chunk"
TIME_NULL = "_time_null"
TIME_CHUNK = "_time_chunk"

_TIME_LIMIT = 1.0e15


def with_line_chunk(df: DataFrame, line_col: str = "line_no", lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Add the line-range chunk key used for line-ordered windows."""
    return df.withColumn(LINE_CHUNK, F.floor(F.col(line_col) / F.lit(lines_per_chunk)).cast("long"))


def with_time_chunk(df: DataFrame, time_col: str = "timestamp", line_col: str = "line_no",
                    seconds_per_chunk: float = SECONDS_PER_CHUNK,
                    lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Add chunk keys consistent with the order (time ascending nulls last, line)."""
    t = F.col(time_col)
    clamped = F.least(F.greatest(t, F.lit(-_TIME_LIMIT)), F.lit(_TIME_LIMIT))
    bucket = F.when(t.isNotNull(), F.floor(clamped / F.lit(seconds_per_chunk))).otherwise(
        F.floor(F.col(line_col) / F.lit(lines_per_chunk)))
    return df.withColumn(TIME_NULL, t.isNull()).withColumn(TIME_CHUNK, bucket.cast("long"))


TIME_CHUNK_COLS = [TIME_NULL, TIME_CHUNK]


def chunked_rank(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                 chunk_cols: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """0-based position of each row within ``partition_cols`` in ``order_cols`` order.

    ``chunk_cols`` must be non-null and consistent with the order: every row of an
    earlier chunk (by ascending chunk columns) sorts before every row of a later one.
    The row-level window runs per (partition, chunk); a per-chunk count table turns the
    local numbers into global ones. ``df`` is read twice, for the counts by its key
    columns only.
    """
    partition_cols = list(partition_cols)
    keys = partition_cols + list(chunk_cols)
    local = Window.partitionBy(*keys).orderBy(*order_cols)
    ranked = gathered(df, *keys).withColumn("_local_rank", F.row_number().over(local) - 1)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_chunk_rows"))
    earlier = Window.partitionBy(*partition_cols).orderBy(*chunk_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_chunk_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (ranked.join(F.broadcast(offsets), keys)
            .withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("long"))
            .drop("_offset", "_local_rank"))


def q(name: str) -> str:
    """Backtick-quoted identifier for SQL expression strings."""
    return "`" + name.replace("`", "``") + "`"
