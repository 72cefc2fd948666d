"""Time-ordered windows, the joint sample table and window statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.cleaning import prepare_recordings, zero_fill_and_merge_wheels
from drivelens.operators.windows import (assign_windows, long_window_features, stat_aggregates,
                                         variance_ratios, wide_window_features, window_memberships, time_rank)
from drivelens.sources.sinks import published
from drivelens.plans import sql_fragments as F_
from drivelens.sources.tables import Tables

JOINT_SAMPLE_COLUMNS = [S.RECORDING, "driver_id", S.LINE, "window_id", S.TIME] + S.JOINT_CHANNELS


def windowed_samples(samples: DataFrame, recordings: DataFrame, size: int = S.ENSEMBLE_WINDOW,
                     labelled_only: bool = False) -> DataFrame:
    """Prepared lines with their time rank and window; timestamps as before zero fill."""
    if labelled_only:
        recordings = recordings.filter(F.col("driver_id").isNotNull())
        samples = samples.join(F.broadcast(recordings.select(S.RECORDING)), S.RECORDING, "left_semi")
    return assign_windows(prepare_recordings(samples, recordings), size)


def joint_samples(samples: DataFrame, recordings: DataFrame, size: int = S.ENSEMBLE_WINDOW,
                  labelled_only: bool = True) -> DataFrame:
    """Windowed, zero-filled lines with wheel speeds merged (the joint sample table)."""
    return zero_fill_and_merge_wheels(windowed_samples(samples, recordings, size, labelled_only))


def window_feature_table(samples: DataFrame, recordings: DataFrame, size: int = S.ENSEMBLE_WINDOW,
                         labelled_only: bool = False) -> DataFrame:
    """Wide window features (<channel>_<stat>) of every recording's windows."""
    return wide_window_features(joint_samples(samples, recordings, size, labelled_only))


def time_window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned line's time rank and 50-line window within its recording."""
    t = Tables(spark, tables_dir)
    return windowed_samples(t.samples, t.recordings).select(S.RECORDING, S.LINE, "rank", "window_id")


def export_joint_samples(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Joint sample table of the labelled recordings, written as CSV with a header and no index column."""
    t = Tables(spark, tables_dir)
    return published(joint_samples(t.samples, t.recordings).select(*JOINT_SAMPLE_COLUMNS), "joint-samples", path, "csv")


def export_window_features(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Training table as CSV: per labelled recording and window, four statistics per joint channel."""
    t = Tables(spark, tables_dir)
    wide = window_feature_table(t.samples, t.recordings, labelled_only=True)
    feature_cols = [f"{c}_{s}" for c in S.JOINT_CHANNELS for s in S.STATS]
    return published(wide.select(S.RECORDING, "window_id", "driver_id", *feature_cols), "window-features", path, "csv")


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long window features of every recording, labelled or not."""
    t = Tables(spark, tables_dir)
    return long_window_features(window_feature_table(t.samples, t.recordings))


def sliding_window_features(spark: SparkSession, tables_dir: str, size: int = S.ENSEMBLE_WINDOW,
                            step: int = S.ENSEMBLE_WINDOW // 2) -> DataFrame:
    """Window features over overlapping windows (``size`` lines starting every ``step``)."""
    t = Tables(spark, tables_dir)
    prepared = prepare_recordings(t.samples, t.recordings)
    ranked = time_rank(prepared, "rank")
    joint = zero_fill_and_merge_wheels(window_memberships(ranked, size, step))
    return long_window_features(wide_window_features(joint))


def driver_separating_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each statistic of each joint channel tells the known drivers apart: candidates for a smaller model."""
    t = Tables(spark, tables_dir)
    wide = window_feature_table(t.samples, t.recordings, labelled_only=True)
    entries = F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(s).alias("stat"), F.coalesce(f"{c}_{s}", F.lit(0.0)).alias("value"))
                        for c in S.JOINT_CHANNELS for s in S.STATS])
    scored = variance_ratios(wide.select("driver_id", F.inline(entries)), "driver_id", ["channel", "stat"], "value")
    return scored.select("channel", "stat", F.col("n").alias("n_windows"), F.col("k").alias("n_drivers"), "f_value")


def window_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct windows of the joint samples with label, size and cutoff time."""
    t = Tables(spark, tables_dir)
    joint = joint_samples(t.samples, t.recordings)
    return joint.groupBy(S.RECORDING, "window_id", "driver_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(S.TIME).alias("cutoff_time"))


def window_cutoff_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window statistics over only the samples stamped at or before each window's cutoff."""
    t = Tables(spark, tables_dir)
    joint = joint_samples(t.samples, t.recordings)
    cutoffs = joint.groupBy(S.RECORDING, "window_id").agg(F.max(S.TIME).alias("cutoff_time"))
    keys = [S.RECORDING, "window_id"]
    visible = joint.join(cutoffs, keys).filter(F.col(S.TIME) <= F.col("cutoff_time"))
    return long_window_features(wide_window_features(visible))


def driver_rollup_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known driver and joint channel: rows and mean, min, max, sample std over all rows."""
    t = Tables(spark, tables_dir)
    joint = joint_samples(t.samples, t.recordings)
    wide = joint.groupBy("driver_id").agg(F.count(F.lit(1)).alias("n_rows"), *stat_aggregates(S.JOINT_CHANNELS))
    entries = F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(f"{c}_mean").alias("mean"), F.col(f"{c}_min").alias("min"),
                 F.col(f"{c}_max").alias("max"), F.col(f"{c}_std").alias("std"))
        for c in S.JOINT_CHANNELS])
    return wide.select("driver_id", "n_rows", F.inline(entries)).select(
        "driver_id", "channel", "n_rows", "mean", "min", "max", "std")


def dense_sample_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint sample rows numbered 0..n-1 by recording, then time order, then line."""
    t = Tables(spark, tables_dir)
    joint = windowed_samples(t.samples, t.recordings, labelled_only=True)
    sizes = joint.groupBy(S.RECORDING).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(S.RECORDING).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(S.RECORDING, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return joint.join(F.broadcast(offsets), S.RECORDING).select(
        S.RECORDING, S.LINE, (F.col("_offset") + F.col("rank")).cast("long").alias("sample_id"))


def _features_long(labelled_only: bool) -> str:
    return (f"WITH {F_.windowed_ctes(labelled_only=labelled_only)} "
            + F_.long_stats("joint", "recording_id, window_id", S.JOINT_CHANNELS))


TIME_WINDOW_ASSIGNMENT_SQL = (f"WITH {F_.windowed_ctes()} SELECT recording_id, line_no, rank, rank // 50 AS window_id "
                              "FROM windowed")

EXPORT_JOINT_SAMPLES_SQL = (f"WITH {F_.windowed_ctes(labelled_only=True)} SELECT "
                            + ", ".join(F_.qi(c) for c in JOINT_SAMPLE_COLUMNS) + " FROM joint")

EXPORT_WINDOW_FEATURES_SQL = (f"WITH {F_.windowed_ctes(labelled_only=True)} SELECT recording_id, window_id, "
                              f"driver_id, {F_.stats_select(S.JOINT_CHANNELS)} FROM joint "
                              "GROUP BY recording_id, window_id, driver_id")

WINDOW_FEATURES_SQL = _features_long(False)

SLIDING_WINDOW_FEATURES_SQL = (
    f"WITH {F_.windowed_ctes()}, sliding AS (SELECT * EXCLUDE (window_id), unnest(range("
    f"CAST(greatest(0, ceil((rank - 49) / 25.0)) AS BIGINT), rank // 25 + 1)) AS window_id FROM joint) "
    + F_.long_stats("sliding", "recording_id, window_id", S.JOINT_CHANNELS))

WINDOW_ENTITIES_SQL = (f"WITH {F_.windowed_ctes(labelled_only=True)} SELECT recording_id, window_id, driver_id, "
                       "count(*) AS n_rows, max(timestamp) AS cutoff_time FROM joint "
                       "GROUP BY recording_id, window_id, driver_id")

WINDOW_CUTOFF_FEATURES_SQL = _features_long(True)

DRIVER_ROLLUP_FEATURES_SQL = (
    f"WITH {F_.windowed_ctes(labelled_only=True)} "
    + " UNION ALL ".join(
        f"SELECT driver_id, '{c}' AS channel, count(*) AS n_rows, avg({F_.qi(c)}) AS mean, min({F_.qi(c)}) AS min, "
        f"max({F_.qi(c)}) AS max, stddev_samp({F_.qi(c)}) AS std FROM joint GROUP BY driver_id"
        for c in S.JOINT_CHANNELS))

DENSE_SAMPLE_IDS_SQL = (f"WITH {F_.windowed_ctes(labelled_only=True)} SELECT recording_id, line_no, "
                        "row_number() OVER (ORDER BY recording_id, timestamp ASC NULLS LAST, line_no) - 1 "
                        "AS sample_id FROM windowed")

# One-way variance ratio of every window feature over the known drivers, a missing deviation as 0.
DRIVER_SEPARATING_FEATURES_SQL = (
    f"WITH w AS ({WINDOW_FEATURES_SQL}), v AS (SELECT driver_id, channel, unnest(['mean', 'min', 'max', 'std']) AS stat, "
    "unnest([mean, min, max, coalesce(std, 0)]) AS value FROM w WHERE driver_id IS NOT NULL), "
    "m AS (SELECT *, avg(value) OVER (PARTITION BY channel, stat) AS all_mean, "
    "avg(value) OVER (PARTITION BY channel, stat, driver_id) AS own_mean, "
    "min(value) OVER (PARTITION BY channel, stat, driver_id) < max(value) OVER (PARTITION BY channel, stat, driver_id) AS varied FROM v) "
    "SELECT channel, stat, count(*) AS n_windows, count(DISTINCT driver_id) AS n_drivers, "
    "CASE WHEN n_drivers > 1 AND n_windows > n_drivers AND bool_or(varied) THEN sum((own_mean - all_mean) ** 2) / (n_drivers - 1) "
    "/ (sum((value - own_mean) ** 2) / (n_windows - n_drivers)) END AS f_value FROM m GROUP BY channel, stat")
