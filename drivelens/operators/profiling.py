"""Channel profiling: quartiles and Tukey fences, pairwise Pearson correlation."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.ordering import q
from drivelens.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers needn't have this package

RECORDING = S.RECORDING

#: A sketch's rank error is the number of values over this.
SKETCH_ACCURACY = 1000


def long_values(df: DataFrame, channels: list[str], keys: list[str] | None = None) -> DataFrame:
    """Unpivot ``channels`` to (keys..., channel, value), dropping null values."""
    keys = [S.RECORDING] if keys is None else keys
    pairs = ", ".join(f"'{c}', {q(c)}" for c in channels)
    return df.selectExpr(*[q(k) for k in keys], f"stack({len(channels)}, {pairs}) AS (channel, value)").filter(
        F.col("value").isNotNull())


def ranked_values(values: DataFrame, brackets: DataFrame) -> DataFrame:
    """(recording_id, channel, value, before, upto): how many values sort before each bracketed value, and up to it.

    ``brackets`` gives each group the ranges (low1, high1) and (low3, high3) of values that
    matter. All others are only counted, so that no task sorts a whole channel. The ranges, a row
    per group, are broadcast, so that values are counted where they lie.
    """
    value = F.col("value")
    slot = (F.when(value < F.col("low1"), 0).when(value <= F.col("high1"), 1).when(value < F.col("low3"), 2)
            .when(value <= F.col("high3"), 3).otherwise(4))
    counted = (values.join(F.broadcast(brackets), [S.RECORDING, "channel"]).withColumn("slot", slot)
               .withColumn("value", F.when(F.col("slot").isin(1, 3), value))
               .groupBy(S.RECORDING, "channel", "slot", "value").agg(F.count(F.lit(1)).alias("rows")))
    order = Window.partitionBy(S.RECORDING, "channel").orderBy("slot", "value").rowsBetween(Window.unboundedPreceding, 0)
    return counted.withColumn("upto", F.sum("rows").over(order)).withColumn("before", F.col("upto") - F.col("rows"))


def quartiles(values: DataFrame, approximate: bool = False) -> DataFrame:
    """(recording_id, channel, n_values, q1, q3) of every group of ``values``.

    A mergeable sketch first brackets each quartile's rank, more loosely in groups where its
    error is few ranks. Exact quartiles then come from the counts of the values in the brackets,
    by linear interpolation between neighbours.
    ``approximate`` ones are values of the channel: the sketch's own in large groups, with a
    rank error of 0.1 per cent, and the one of the nearest rank in small ones.
    """
    keys, slack, loose = [S.RECORDING, "channel"], 2 / SKETCH_ACCURACY, 12 / SKETCH_ACCURACY
    points = [p + d for p in (0.25, 0.75) for d in (-loose, -slack, 0, slack, loose)]
    sketch = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_values"), F.percentile_approx("value", points, SKETCH_ACCURACY).alias("at"))
    small = F.col("n_values") <= 10 * SKETCH_ACCURACY  # here the tight bracket might miss its rank by one
    tiny = F.col("n_values") <= SKETCH_ACCURACY / 5  # and here the loose one, so all values count
    ends = {"low1": (0, 1, "-inf"), "high1": (4, 3, "inf"), "low3": (5, 6, "-inf"), "high3": (9, 8, "inf")}
    brackets = (sketch.filter(small) if approximate else sketch).select(
        *keys, "n_values", *[F.when(tiny, F.lit(float(end))).when(small, F.col("at")[i]).otherwise(F.col("at")[j]).alias(name)
                         for name, (i, j, end) in ends.items()])
    ranked = ranked_values(values, brackets.drop("n_values")).join(brackets.select(*keys, "n_values"), keys)

    def at_rank(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("upto")), F.col("value")))

    found = []
    for name, p in (("q1", 0.25), ("q3", 0.75)):
        rank = p * (F.col("n_values") - 1)
        found += [at_rank(F.round(rank) if approximate else F.floor(rank)).alias(name), at_rank(F.ceil(rank)).alias(f"{name}_next")]
    picked = ranked.groupBy(*keys, "n_values").agg(*found)
    if approximate:
        large = sketch.filter(~small).select(*keys, "n_values", F.col("at")[2].alias("q1"), F.col("at")[7].alias("q3"))
        return picked.select(*keys, "n_values", "q1", "q3").unionByName(large)
    part = {p: p * (F.col("n_values") - 1) % 1 for p in (0.25, 0.75)}
    return picked.select(*keys, "n_values", *[(F.col(q) * (1 - part[p]) + F.col(f"{q}_next") * part[p]).alias(q) for q, p in (("q1", 0.25), ("q3", 0.75))])


def tukey_fences(values: DataFrame, recording_ids: DataFrame, channels: list[str], approximate: bool = False) -> DataFrame:
    """Quartiles, fences (Q1 - 1.5 IQR, Q3 + 1.5 IQR) and outside counts per recording and channel.

    See :func:`quartiles`. A last pass counts values outside the fences. Every (recording,
    channel) pair gets a row; one without values has n_values 0.
    """
    fences = quartiles(values, approximate).withColumns({
        "lower": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "upper": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    outside = (values.join(F.broadcast(fences.select(S.RECORDING, "channel", "lower", "upper")), [S.RECORDING, "channel"])
               .filter((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
               .groupBy(S.RECORDING, "channel").agg(F.count(F.lit(1)).alias("n_outside")))
    grid = recording_ids.select(S.RECORDING, F.explode(F.array(*[F.lit(c) for c in channels])).alias("channel"))
    return (grid.join(fences, [S.RECORDING, "channel"], "left")
            .join(outside, [S.RECORDING, "channel"], "left")
            .select(S.RECORDING, "channel",
                    F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), "q1", "q3", "lower", "upper",
                    F.when(F.col("n_values").isNotNull(), F.coalesce("n_outside", F.lit(0)))
                    .cast("long").alias("n_outside")))


def pair_moments(values: np.ndarray) -> dict[str, np.ndarray]:
    """Moments of every pair of columns a < b over the rows where both have a value (not NaN)."""
    known = ~np.isnan(values)
    shift = np.nanmean(np.where(known.any(axis=0), values, 0.0), axis=0)  # near the values, so that squares keep their digits
    centred, both = np.where(known, values - shift, 0.0), known.astype(float)
    n, sums, squares = both.T @ both, centred.T @ both, (centred ** 2).T @ both
    a, b = np.triu_indices(values.shape[1], 1)
    rows = np.maximum(n, 1)
    means = sums / rows
    spread = np.maximum(squares - sums * means, 0.0)
    for i in range(values.shape[1]):  # rounding must not give a constant column a spread
        some = values[known[:, i]]
        if len(some):
            spread[np.fmin.reduce(some, axis=0) == np.fmax.reduce(some, axis=0), i] = 0.0
    return {"a": a, "b": b, "n": n[a, b].astype(np.int64), "mean_a": (means + shift[:, None])[a, b], "mean_b": (means + shift[:, None])[b, a],
            "saa": spread[a, b], "sbb": spread[b, a], "sab": (centred.T @ centred - sums * means.T)[a, b]}


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (recording_id, channels...) to one row per recording and channel pair."""
    for batch in batches:
        recordings = batch.column(0).to_numpy()
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]])
        for recording in np.unique(recordings):
            moments = pair_moments(values[recordings == recording])
            yield pa.record_batch({RECORDING: np.full(len(moments["a"]), recording), **moments})


def pairwise_correlations(df: DataFrame, channels: list[str]) -> DataFrame:
    """Pearson r of every unordered channel pair (a < b by byte order) per recording.

    Each Arrow batch of lines is reduced to counts, means and centred products per recording
    and pair, and those are merged, about their common means. r is null with fewer than two
    rows or when either channel is constant there; every pair gets a row.
    """
    ordered = sorted(channels, key=lambda c: c.encode())
    keys = [S.RECORDING, "a", "b"]
    parts = df.select(S.RECORDING, *ordered).mapInArrow(
        _batch_moments, f"{S.RECORDING} bigint, a bigint, b bigint, n bigint, mean_a double, mean_b double, saa double, sbb double, sab double")
    ensure_checkpoint_dir(df.sparkSession)
    parts = parts.checkpoint()
    means = parts.groupBy(*keys).agg(F.sum("n").alias("n_pairs"), *[
        (F.sum(F.col("n") * F.col(f"mean_{x}")) / F.greatest(F.sum("n"), F.lit(1))).alias(f"all_{x}") for x in "ab"],
        *[(F.min(F.when(F.col("n") > 0, F.col(f"mean_{x}"))) == F.max(F.when(F.col("n") > 0, F.col(f"mean_{x}")))).alias(f"same_{x}") for x in "ab"])
    off = {x: F.when(F.col(f"same_{x}"), 0.0).otherwise(F.col(f"mean_{x}") - F.col(f"all_{x}")) for x in "ab"}
    stats = parts.join(means, keys).groupBy(*keys, "n_pairs").agg(*[
        F.sum(F.col(f"s{x}{y}") + F.col("n") * off[x] * off[y]).alias(f"s{x}{y}") for x, y in ("aa", "bb", "ab")])
    r = F.expr("CASE WHEN n_pairs >= 2 AND saa > 0 AND sbb > 0 THEN greatest(-1.0D, least(1.0D, sab / sqrt(saa * sbb))) END")
    names = F.array(*map(F.lit, ordered))
    return stats.select(S.RECORDING, F.get(names, F.col("a").cast("int")).alias("channel_a"), F.get(names, F.col("b").cast("int")).alias("channel_b"),
                        "n_pairs", r.alias("r"))


def perfect_pairs(correlations: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """Pairs with |r| >= 1 - tolerance, with the sign of r."""
    return correlations.filter(F.col("r").isNotNull() & (F.abs("r") >= 1 - tolerance)).select(
        S.RECORDING, "channel_a", "channel_b", F.when(F.col("r") > 0, 1).otherwise(-1).cast("int").alias("sign"))
