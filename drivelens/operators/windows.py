"""Count-based windows in time order, and window statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.ordering import (LINES_PER_CHUNK, SECONDS_PER_CHUNK, TIME_CHUNK_COLS,
                                          chunked_rank, q, with_time_chunk)


def time_rank(df: DataFrame, rank_col: str = "rank", time_col: str = S.TIME,
              seconds_per_chunk: float = SECONDS_PER_CHUNK, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """0-based rank of each line in its recording by timestamp (nulls last), then line_no."""
    chunked = with_time_chunk(df, time_col, S.LINE, seconds_per_chunk, lines_per_chunk)
    order = [F.col(time_col).asc_nulls_last(), F.col(S.LINE)]
    return chunked_rank(chunked, [S.RECORDING], order, TIME_CHUNK_COLS, rank_col).drop(*TIME_CHUNK_COLS)


def assign_windows(df: DataFrame, size: int = S.ENSEMBLE_WINDOW, **chunking) -> DataFrame:
    """Tumbling windows of ``size`` lines in time order; the short last window is kept."""
    if size <= 0:
        raise ValueError("window size must be positive")
    ranked = time_rank(df, "rank", **chunking)
    return ranked.withColumn("window_id", F.floor(F.col("rank") / F.lit(size)).cast("long"))


def window_memberships(ranked: DataFrame, size: int, step: int, rank_col: str = "rank") -> DataFrame:
    """Sliding windows: window k covers ranks step*k .. step*k+size-1.

    Each row is repeated once per window containing it (size/step times), which keeps
    the expansion bounded and lets the statistics run as an ordinary aggregate.
    """
    if size <= 0 or step <= 0:
        raise ValueError("window size and step must be positive")
    r = F.col(rank_col)
    first = F.greatest(F.lit(0), F.ceil((r - F.lit(size - 1)) / F.lit(step))).cast("long")
    last = F.floor(r / F.lit(step)).cast("long")
    return ranked.withColumn("window_id", F.explode(F.sequence(first, last)))


def stat_aggregates(channels: list[str]) -> list[Column]:
    """Mean, min, max and sample standard deviation of each channel (null std for one row)."""
    aggs = []
    for c in channels:
        aggs += [F.expr(f"avg({q(c)}) AS {q(c + '_mean')}"), F.expr(f"min({q(c)}) AS {q(c + '_min')}"),
                 F.expr(f"max({q(c)}) AS {q(c + '_max')}"), F.expr(f"stddev_samp({q(c)}) AS {q(c + '_std')}")]
    return aggs


def wide_window_features(windowed: DataFrame, channels: list[str] | None = None,
                         keys: list[str] | None = None) -> DataFrame:
    """One row per window with ``<channel>_<stat>`` columns and the window's row count."""
    channels = S.JOINT_CHANNELS if channels is None else channels
    keys = [S.RECORDING, "window_id"] if keys is None else keys
    return windowed.groupBy(*keys, "driver_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    *stat_aggregates(channels))


def variance_ratios(features: DataFrame, classes: str, keys: list[str], value: str) -> DataFrame:
    """(keys..., n, k, f_value): how well a value tells the ``classes`` apart, by one-way analysis of variance.

    ``n`` rows of ``k`` classes; f_value is the variance between the class means over the one
    within classes. It is null with one class, as many classes as rows, or no variance within.
    """
    by_class = features.groupBy(*keys, classes).agg(F.count(value).alias("rows"), F.avg(value).alias("mean"),
                                                    (F.var_pop(value) * F.count(value)).alias("within"))
    means = by_class.groupBy(*keys).agg(F.sum("rows").alias("n"), F.count(F.lit(1)).alias("k"),
                                        (F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).alias("all_mean"))
    off = F.col("mean") - F.col("all_mean")
    sums = by_class.join(means, keys).groupBy(*keys, "n", "k").agg(F.sum(F.col("rows") * off * off).alias("between"), F.sum("within").alias("within"))
    usable = (F.col("k") > 1) & (F.col("n") > F.col("k")) & (F.col("within") > 0)
    return sums.select(*keys, "n", "k", F.when(usable, (F.col("between") / (F.col("k") - 1)) / (F.col("within") / (F.col("n") - F.col("k")))).alias("f_value"))


def long_window_features(wide: DataFrame, channels: list[str] | None = None,
                         keys: list[str] | None = None) -> DataFrame:
    """Unpivot wide window features to one row per (window, channel)."""
    channels = S.JOINT_CHANNELS if channels is None else channels
    keys = [S.RECORDING, "window_id"] if keys is None else keys
    entries = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_min").alias("min"),
                 F.col(f"{c}_max").alias("max"), F.col(f"{c}_std").alias("std"))
        for c in channels])
    return wide.select(*keys, "driver_id", "n_rows", F.inline(entries)).select(
        *keys, "channel", "driver_id", "n_rows", "mean", "min", "max", "std")
