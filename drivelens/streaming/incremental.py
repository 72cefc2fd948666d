"""Micro-batch jobs that keep telemetry tables current as chunks arrive.

Every job reads its input as a stream with a checkpoint, so a stopped job resumes at the
first unprocessed micro-batch. Each batch is made idempotent: lines already stored are
dropped by an anti-join on (recording_id, line_no), and derived tables are rewritten
only for the recordings that received lines, by dynamic partition overwrite. Re-running a
batch after a failure therefore adds nothing twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from drivelens import schema as S
from drivelens.operators.lines import distinct_lines
from drivelens.plans.cleaning import TYPED_SAMPLE_COLUMNS, typed_samples
from drivelens.plans.quality import recording_progress
from drivelens.plans.windows import long_window_features, window_feature_table
from drivelens.session import scratch_path
from drivelens.sources.tables import read_table, table_path

RAW_COLUMNS = [S.RECORDING, S.LINE, "ingested_at"] + S.ALL_CHANNEL_COLUMNS

#: A micro-batch takes waiting files up to this size: each batch works on all lines of the recordings it touches.
BATCH_BYTES = 1 << 30


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stored tables and stream checkpoint."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def _status(spark: SparkSession, path: str):
    """The file status of a path on any file system that Spark reads, or None if there is none."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows stored at ``path``; none if nothing was written yet or a first write was stopped."""
    if _status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A table as a stream of arriving Parquet files (chunks), as many in a micro-batch as fit its size.

    A table stored as a folder of part files streams the folder; a table stored as one
    file streams its parent folder restricted to that file name.
    """
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(tables_dir, name)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def sample_stream(spark: SparkSession, tables_dir: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The samples table as a stream of arriving files (chunks)."""
    return table_stream(spark, tables_dir, "samples", max_bytes_per_trigger)


def new_lines_only(batch: DataFrame, store_path: str, store_schema: StructType) -> DataFrame:
    """The batch's distinct lines that the store lacks now: its files are listed here, so the lines may be appended to it."""
    lines = distinct_lines(batch, RAW_COLUMNS[2:]).select(*RAW_COLUMNS)
    known = stored(batch.sparkSession, store_path, store_schema).select(S.RECORDING, S.LINE)
    return lines.join(known, [S.RECORDING, S.LINE], "left_anti")


def replace_recordings(df: DataFrame, path: str) -> None:
    """Rewrite only the recording partitions present in ``df`` (dynamic partition overwrite), each as one file unless it is very large."""
    df.hint("rebalance", S.RECORDING).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(S.RECORDING).parquet(path)


def run_to_completion(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def ingest_incremental(spark: SparkSession, tables_dir: str, run_dir: str) -> str:
    """Stream sample chunks into the typed sample table at ``run_dir``/typed; returns its path."""
    recordings = read_table(spark, tables_dir, "recordings")
    typed_path = os.path.join(run_dir, "typed")

    def batch(df: DataFrame, batch_id: int) -> None:
        # The typed table itself tells which lines are new, so a stop at any point loses none.
        schema = typed_samples(df.select(*RAW_COLUMNS), recordings).schema
        typed_samples(new_lines_only(df, typed_path, schema), recordings).write.mode("append").partitionBy(S.RECORDING).parquet(typed_path)

    run_to_completion(sample_stream(spark, tables_dir).writeStream.foreachBatch(batch),
                      os.path.join(run_dir, "checkpoint"))
    return typed_path


def ingest_recordings_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sample table built from a stream of chunks, safe to stop and restart."""
    run_dir = new_run_dir(spark, "ingest")
    path = ingest_incremental(spark, tables_dir, run_dir)
    return spark.read.parquet(path).select(*TYPED_SAMPLE_COLUMNS)


def upsert_window_features(existing_path: str, new_lines: DataFrame, raw_store: str,
                           recordings: DataFrame) -> None:
    """Merge newly arrived lines into a stored window-feature table.

    Lines are added to the raw line store; every recording in ``new_lines`` has its windows
    recomputed from all of its lines and its partition replaced, also if its lines were
    stored before. So windows that no longer exist disappear, a repeated merge changes
    nothing, and one that was stopped between the two writes is made good by repeating it.
    """
    spark = new_lines.sparkSession
    schema = new_lines.select(*RAW_COLUMNS).schema
    fresh = new_lines_only(new_lines, raw_store, schema)
    if _status(spark, raw_store) is not None:
        # Comparing with stored lines spreads each recording over all tasks, and each would write a file of its own for it.
        fresh = fresh.hint("rebalance", S.RECORDING)
    fresh.write.mode("append").partitionBy(S.RECORDING).parquet(raw_store)
    touched = new_lines.select(S.RECORDING).distinct()
    if touched.limit(1).count() > 0:
        lines = stored(spark, raw_store, schema).join(F.broadcast(touched), S.RECORDING, "left_semi")
        features = long_window_features(window_feature_table(lines, recordings))
        replace_recordings(features, existing_path)


def streaming_window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window features kept current while sample chunks stream in."""
    run_dir = new_run_dir(spark, "window-features")
    recordings = read_table(spark, tables_dir, "recordings")
    features_path = os.path.join(run_dir, "window_features")
    raw_path = os.path.join(run_dir, "raw_lines")

    def batch(df: DataFrame, batch_id: int) -> None:
        upsert_window_features(features_path, df, raw_path, recordings)

    run_to_completion(sample_stream(spark, tables_dir).writeStream.foreachBatch(batch),
                      os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(features_path).select(
        S.RECORDING, "window_id", "channel", "driver_id", "n_rows", "mean", "min", "max", "std")


def upsert_window_features_job(spark: SparkSession, tables_dir: str, split_at: str | None = None) -> DataFrame:
    """Build the window-feature table from lines arrived up to ``split_at``, then merge the rest.

    ``split_at`` defaults to the median arrival time, so both steps have work to do.
    The merge is run twice to show that it is idempotent.
    """
    samples = read_table(spark, tables_dir, "samples")
    recordings = read_table(spark, tables_dir, "recordings")
    run_dir = new_run_dir(spark, "upsert")
    features_path = os.path.join(run_dir, "window_features")
    raw_path = os.path.join(run_dir, "raw_lines")
    if split_at is None:
        split_at = samples.select(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), 0.5)
                                  .alias("m")).first()["m"]
    arrival = F.unix_micros(F.col("ingested_at").cast("timestamp"))
    upsert_window_features(features_path, samples.filter(arrival <= F.lit(split_at)), raw_path, recordings)
    later = samples.filter(arrival > F.lit(split_at))
    upsert_window_features(features_path, later, raw_path, recordings)
    upsert_window_features(features_path, later, raw_path, recordings)
    return spark.read.parquet(features_path).select(
        S.RECORDING, "window_id", "channel", "driver_id", "n_rows", "mean", "min", "max", "std")


def replace_batch(df: DataFrame, path: str) -> None:
    """Write the rows of one micro-batch, in place of those that an earlier try of it left."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def latest_progress(summaries: DataFrame) -> DataFrame:
    """Each recording's summary from the last micro-batch that touched it."""
    columns = ["n_lines", "n_redelivered", "max_line_no", "first_ingested_at", "last_ingested_at"]
    return summaries.groupBy(S.RECORDING).agg(F.max_by(F.struct(*columns), "batch_id").alias("latest")).select(S.RECORDING, "latest.*")


def streaming_recording_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival progress per recording, maintained as chunks stream in.

    Every delivered row is kept, keyed by its micro-batch, so a replayed batch overwrites
    its own rows instead of adding them again. Touched recordings are re-summarised, and the
    summaries are kept in the same way: a recording's latest one counts. So the number of files
    grows with the batches, not with the recordings.
    """
    run_dir = new_run_dir(spark, "progress")
    arrivals_path = os.path.join(run_dir, "arrivals")
    progress_path = os.path.join(run_dir, "progress")

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select(S.RECORDING, S.LINE, "ingested_at").withColumn("batch_id", F.lit(batch_id))
        replace_batch(rows, arrivals_path)
        touched = rows.select(S.RECORDING).distinct()
        history = df.sparkSession.read.parquet(arrivals_path).join(F.broadcast(touched), S.RECORDING, "left_semi")
        replace_batch(recording_progress(history).withColumn("batch_id", F.lit(batch_id)), progress_path)

    run_to_completion(sample_stream(spark, tables_dir).writeStream.foreachBatch(batch),
                      os.path.join(run_dir, "checkpoint"))
    return latest_progress(spark.read.parquet(progress_path))


def streaming_dtw_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer identification requests as they arrive, one answer per request."""
    from drivelens.plans.similarity import stored_sequences, verdicts

    run_dir = new_run_dir(spark, "dtw-requests")
    answers_path = os.path.join(run_dir, "answers")
    stream, sequences = table_stream(spark, tables_dir, "id_requests"), stored_sequences(spark, tables_dir)

    def batch(df: DataFrame, batch_id: int) -> None:
        requests = df.dropDuplicates(["request_id"])
        done = stored(df.sparkSession, answers_path, df.select("request_id").schema)
        requests = requests.join(done, "request_id", "left_anti").checkpoint(eager=True)
        if requests.limit(1).count() > 0:
            answers = verdicts(spark, tables_dir, requests, sequences)
            answers.checkpoint(eager=True).write.mode("append").parquet(answers_path)

    run_to_completion(stream.writeStream.foreachBatch(batch), os.path.join(run_dir, "checkpoint"))
    return spark.read.parquet(answers_path).select("request_id", S.RECORDING, "driver_id",
                                                   "reference_recording_id", "distance")
