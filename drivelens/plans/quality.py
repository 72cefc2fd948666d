"""Data-quality and delivery jobs: quality report, quarantine, arrivals, coverage, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.functions.parsing import parse_number
from drivelens.operators.audit import header_names
from drivelens.operators.cleaning import without_start_lines
from drivelens.operators.lines import distinct_lines
from drivelens.plans import sql_fragments as F_
from drivelens.operators.quality import (bad_cell_total, bad_columns, missing_cell_count, prefix_max_before,
                                         suffix_min_after)
from drivelens.sources.sinks import published
from drivelens.sources.tables import Tables


def _body_lines(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct lines of each recording without its two lowest line numbers (raw text)."""
    return distinct_lines(without_start_lines(samples), columns)


def recording_quality_report(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Stored report per recording: lines, repeats, missing and unparseable cells, absent columns, time reversals."""
    t = Tables(spark, tables_dir)
    body = _body_lines(t.samples, S.ALL_CHANNEL_COLUMNS).withColumn("_ts", parse_number(S.TIME))
    reversals = prefix_max_before(body, "_ts", "_prior_max")
    per_line = reversals.select(
        S.RECORDING, missing_cell_count().alias("_missing"), bad_cell_total().alias("_bad"),
        (F.col("_ts") < F.col("_prior_max")).cast("long").alias("_reversal"))
    content = per_line.groupBy(S.RECORDING).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("_missing").alias("n_missing"),
        F.sum("_bad").alias("n_bad"), F.sum(F.coalesce("_reversal", F.lit(0))).alias("n_time_reversals"))
    deliveries = (t.samples.groupBy(S.RECORDING, S.LINE).agg(F.count(F.lit(1)).alias("_copies"))
                  .groupBy(S.RECORDING).agg(F.sum(F.col("_copies") - 1).alias("n_repeated")))
    names = header_names()
    absent = sum((F.when(F.array_contains(names, c), 0).otherwise(1) for c in S.ALL_CHANNEL_COLUMNS), F.lit(0))
    manifest = t.recordings.select(S.RECORDING, absent.cast("int").alias("n_absent_columns"))
    report = (manifest.join(content, S.RECORDING, "left").join(deliveries, S.RECORDING, "left")
              .select(S.RECORDING,
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["n_lines", "n_repeated", "n_missing", "n_bad"]],
                      "n_absent_columns",
                      F.coalesce("n_time_reversals", F.lit(0)).cast("long").alias("n_time_reversals")))
    return published(report, "quality-report", path)


def split_bad_lines(samples: DataFrame, path: str | None = None) -> DataFrame:
    """Body lines with their cells and ``bad_columns``, stored apart by ``quarantined``: whether a cell is unparseable."""
    body = bad_columns(_body_lines(samples, S.ALL_CHANNEL_COLUMNS)).select(S.RECORDING, S.LINE, *S.ALL_CHANNEL_COLUMNS, "bad_columns")
    return published(body.withColumn("quarantined", F.size("bad_columns") > 0), "checked-lines", path, partition_by=["quarantined"])


def quarantine_bad_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Lines holding unparseable cells, naming the offending columns; all others are stored beside them."""
    checked = split_bad_lines(Tables(spark, tables_dir).samples, path)
    return checked.filter("quarantined").select(S.RECORDING, S.LINE, "bad_columns")


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recording: lines that arrived after some line written later in the file."""
    t = Tables(spark, tables_dir)
    arrivals = (distinct_lines(t.samples, ["ingested_at"])
                .withColumn("_arrival", F.unix_micros(F.col("ingested_at").cast("timestamp"))))
    later = suffix_min_after(arrivals, "_arrival", "_later_min")
    flagged = later.select(S.RECORDING, F.when(F.col("_arrival") > F.col("_later_min"),
                                               (F.col("_arrival") - F.col("_later_min")) / 1e6).alias("_delay"))
    return flagged.groupBy(S.RECORDING).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("_delay").alias("n_out_of_order"),
        F.max("_delay").alias("max_delay_seconds"))


def recording_progress(samples: DataFrame) -> DataFrame:
    """Per recording: distinct lines, re-delivered rows, highest line and first/last arrival."""
    per_line = samples.groupBy(S.RECORDING, S.LINE).agg(
        F.count(F.lit(1)).alias("_copies"), F.min("ingested_at").alias("_first"), F.max("ingested_at").alias("_last"))
    return per_line.groupBy(S.RECORDING).agg(
        F.count(F.lit(1)).alias("n_lines"), (F.sum("_copies") - F.count(F.lit(1))).alias("n_redelivered"),
        F.max(S.LINE).alias("max_line_no"), F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"))


def recording_progress_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival progress per recording over the whole samples table."""
    return recording_progress(Tables(spark, tables_dir).samples)


def driver_recording_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known driver: name, recordings, delivered lines, recorded seconds, session starts."""
    t = Tables(spark, tables_dir)
    lines = distinct_lines(t.samples, [S.TIME]).withColumn("_ts", parse_number(S.TIME))
    per_rec = lines.groupBy(S.RECORDING).agg(
        F.count(F.lit(1)).alias("_n_lines"),
        F.when(F.count("_ts") >= 2, F.max("_ts") - F.min("_ts")).otherwise(F.lit(0.0)).alias("_seconds"))
    rec = t.recordings.filter(F.col("driver_id").isNotNull()).join(per_rec, S.RECORDING, "left")
    summary = rec.groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("n_recordings"),
        F.coalesce(F.sum("_n_lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.sum("_seconds"), F.lit(0.0)).alias("seconds"),
        F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"))
    return summary.join(t.drivers.select("driver_id", "driver_name"), "driver_id", "left").select(
        "driver_id", "driver_name", "n_recordings", F.col("n_lines").cast("long"), "seconds",
        "first_start", "last_start")


def request_candidate_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per identification request: candidate counts, usable candidates, probe lines, repeats."""
    t = Tables(spark, tables_dir)
    with_lines = t.samples.select(S.RECORDING).distinct()
    rec_lines = t.recordings.select(S.RECORDING, "driver_id").join(with_lines, S.RECORDING)
    # Per driver: recordings with lines, and one of them; enough to decide usability for any probe.
    per_driver = rec_lines.filter(F.col("driver_id").isNotNull()).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("_n_rec"), F.min(S.RECORDING).alias("_one_rec"))
    requests = t.id_requests.select("request_id", S.RECORDING, "requested_at",
                                    F.array_sort(F.array_distinct("candidate_driver_ids")).alias("_cands"))
    cands = requests.select("request_id", S.RECORDING, F.explode("_cands").alias("driver_id"))
    known = t.drivers.select("driver_id", F.lit(True).alias("_known"))
    scored = cands.join(known, "driver_id", "left").join(per_driver, "driver_id", "left").select(
        "request_id",
        F.col("_known").isNull().cast("int").alias("_unknown"),
        ((F.col("_n_rec") >= 2) | ((F.col("_n_rec") == 1) & (F.col("_one_rec") != F.col(S.RECORDING))))
        .cast("int").alias("_usable"))
    counts = scored.groupBy("request_id").agg(F.sum("_unknown").alias("n_unknown"),
                                               F.sum(F.coalesce("_usable", F.lit(0))).alias("n_usable"))
    probe = (t.samples.select(S.RECORDING, S.LINE).distinct().groupBy(S.RECORDING)
             .agg(F.count(F.lit(1)).alias("probe_lines")))
    earlier = Window.partitionBy(S.RECORDING, "_cands").orderBy("requested_at", "request_id")
    return (requests.withColumn("_order", F.row_number().over(earlier))
            .join(counts, "request_id", "left").join(probe, S.RECORDING, "left")
            .select("request_id", F.size("_cands").cast("int").alias("n_candidates"),
                    F.coalesce("n_unknown", F.lit(0)).cast("int").alias("n_unknown"),
                    F.coalesce("n_usable", F.lit(0)).cast("int").alias("n_usable"),
                    F.coalesce("probe_lines", F.lit(0)).cast("long").alias("probe_lines"),
                    (F.col("_order") > 1).alias("repeated")))


# Per known driver: name, recordings, distinct delivered lines, recorded seconds and session starts.
DRIVER_RECORDING_SUMMARY_SQL = (
    "WITH lines AS (SELECT DISTINCT ON (recording_id, line_no) recording_id, line_no, "
    f"{F_.parse(S.TIME)} AS ts FROM samples), "
    "per_rec AS (SELECT recording_id, count(*) AS n_lines, "
    "CASE WHEN count(ts) >= 2 THEN max(ts) - min(ts) ELSE 0.0 END AS seconds FROM lines GROUP BY recording_id) "
    "SELECT r.driver_id, d.driver_name, count(*) AS n_recordings, coalesce(sum(p.n_lines), 0) AS n_lines, "
    "coalesce(sum(p.seconds), 0.0) AS seconds, min(r.started_at) AS first_start, max(r.started_at) AS last_start "
    "FROM recordings r LEFT JOIN per_rec p USING (recording_id) LEFT JOIN drivers d USING (driver_id) "
    "WHERE r.driver_id IS NOT NULL GROUP BY r.driver_id, d.driver_name")
