"""Window and driver feature vectors, standardisation, density clusters and topic mixtures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.clustering import dbscan, single_link_clusters, standardize
from drivelens.operators.topics import topic_mixtures
from drivelens.plans.windows import driver_rollup_features, joint_samples, window_features
from drivelens.session import ensure_checkpoint_dir
from drivelens.sources.tables import Tables

WINDOW_KEYS = [S.RECORDING, "window_id"]


def window_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and channel: [mean, min, max, std] with a missing std as 0."""
    wf = window_features(spark, tables_dir)
    return wf.select(*WINDOW_KEYS, "channel", "driver_id",
                     F.array("mean", "min", "max", F.coalesce("std", F.lit(0.0))).alias("vec"))


def standardized_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-scored window vectors of labelled recordings, per channel and vector position."""
    vecs = window_feature_vectors(spark, tables_dir).filter(F.col("driver_id").isNotNull())
    return standardize(vecs, "channel", "vec", 4).select(*WINDOW_KEYS, "channel", "zvec")


def window_group_clusters(spark: SparkSession, tables_dir: str, eps: float = 0.7) -> DataFrame:
    """Per channel, clusters of labelled windows whose standardized vectors chain within eps."""
    z = standardized_window_features(spark, tables_dir)
    return single_link_clusters(z, "channel", "zvec", 4, eps, WINDOW_KEYS).select(*WINDOW_KEYS, "channel", "cluster")


def window_topic_mixtures(spark: SparkSession, tables_dir: str, k: int = 29) -> DataFrame:
    """29-topic mixture per labelled window, with its channels' cluster numbers as word counts."""
    clusters = window_group_clusters(spark, tables_dir)
    docs = clusters.groupBy(*WINDOW_KEYS).agg(F.map_from_entries(F.collect_list(
        F.struct("channel", "cluster"))).alias("_by_channel")).select(
        *WINDOW_KEYS, F.array(*[F.coalesce(F.col("_by_channel")[c], F.lit(0)) for c in S.JOINT_CHANNELS])
        .alias("counts"))
    return topic_mixtures(docs, "counts", k).select(*WINDOW_KEYS, "topics")


def driver_density_clusters(spark: SparkSession, tables_dir: str, eps: float = 0.5,
                            min_samples: int = 3) -> DataFrame:
    """Density clusters of known drivers by (mean, std) of throttle and of brakes."""
    roll = driver_rollup_features(spark, tables_dir).filter(F.col("channel").isin("throttle", "brakes"))
    pts = roll.select("driver_id", "channel", F.array("mean", F.coalesce("std", F.lit(0.0))).alias("vec"))
    return dbscan(pts, "channel", "vec", 2, eps, min_samples, ["driver_id"]).select("driver_id", "channel", "cluster")


def profile_driver_styles(spark: SparkSession, tables_dir: str, eps: float = 0.5, min_samples: int = 3,
                          k: int = 2) -> DataFrame:
    """Per known driver: pedal-profile density clusters and a two-topic mixture."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    joint = joint_samples(t.samples, t.recordings)
    # One row per driver, stored, so that the many small steps below don't each carry the plan that cleans the lines.
    prof = joint.groupBy("driver_id").agg(
        F.avg("throttle").alias("tm"), F.stddev_samp("throttle").alias("ts"),
        F.avg("brakes").alias("bm"), F.stddev_samp("brakes").alias("bs")).checkpoint()
    pts = prof.select("driver_id", F.lit("throttle").alias("channel"),
                      F.array("tm", F.coalesce("ts", F.lit(0.0))).alias("vec")).unionByName(
        prof.select("driver_id", F.lit("brakes").alias("channel"),
                    F.array("bm", F.coalesce("bs", F.lit(0.0))).alias("vec")))
    cl = dbscan(pts, "channel", "vec", 2, eps, min_samples, ["driver_id"])
    wide = cl.groupBy("driver_id").agg(
        F.max(F.when(F.col("channel") == "throttle", F.col("cluster"))).alias("throttle_cluster"),
        F.max(F.when(F.col("channel") == "brakes", F.col("cluster"))).alias("brakes_cluster"))
    docs = wide.withColumn("counts", F.array("throttle_cluster", "brakes_cluster"))
    mixed = topic_mixtures(docs, "counts", k)
    return mixed.select("driver_id", "throttle_cluster", "brakes_cluster",
                        F.col("topics")[0].alias("topic_0"), F.col("topics")[1].alias("topic_1"))
