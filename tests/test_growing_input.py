"""What a task reads and how often a step runs must not grow with the input."""

import os

from pyspark.sql import functions as F

from drivelens import schema as S
from drivelens.operators.cleaning import prepare_recordings
from drivelens.operators.lines import distinct_lines
from drivelens.operators.profiling import tukey_fences
from drivelens.operators.windows import time_rank
from drivelens.sources import tables
from drivelens.sources.tables import INITIAL_PARTITIONS
from drivelens.streaming import incremental


def lines(spark, recordings=3, rows=40):
    cells = [F.when(F.col("id") % 7 > 0, (F.col("id") * (i + 1) % 11).cast("string")).alias(c) for i, c in enumerate(S.ALL_CHANNEL_COLUMNS)]
    return spark.range(recordings * rows).select((F.col("id") % recordings).alias(S.RECORDING), F.floor(F.col("id") / recordings).alias(S.LINE),
                                                 F.lit("2026-01-01").cast("timestamp").alias("ingested_at"), *cells)


def plan_without_small_tables(spark, job):
    """The plan of a job when no table is known to be small."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return job()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_joins_no_lines_by_recording(spark):
    recordings = spark.createDataFrame([(0, 1), (1, None), (2, 5)], f"{S.RECORDING} bigint, driver_id bigint")
    assert "SortMergeJoin" not in plan_without_small_tables(spark, lambda: prepare_recordings(lines(spark), recordings))


def test_fences_join_no_values_by_channel(spark):
    values = lines(spark).select(S.RECORDING, F.lit("throttle").alias("channel"), F.col("throttle").cast("double").alias("value")).dropna()
    plan = plan_without_small_tables(spark, lambda: tukey_fences(values, values.select(S.RECORDING).distinct(), ["throttle"], True))
    assert plan.count("BroadcastHashJoin") >= 2


def test_shuffles_get_partitions_for_the_table(spark, tmp_path, monkeypatch):
    lines(spark).write.parquet(tables.table_path(str(tmp_path), "samples"))
    monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 100)
    try:
        tables.read_table(spark, str(tmp_path), "samples")
        many = int(spark.conf.get(tables.INITIAL_PARTITIONS))
        assert many > int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.setattr(tables, "BYTES_PER_PARTITION", 1 << 20)
        tables.read_table(spark, str(tmp_path), "samples")
        assert int(spark.conf.get(tables.INITIAL_PARTITIONS)) == many
    finally:
        spark.conf.unset(tables.INITIAL_PARTITIONS)


def test_waiting_files_share_a_batch(spark, tmp_path):
    lines(spark).repartition(6).write.parquet(tables.table_path(str(tmp_path), "samples"))
    sizes = []
    incremental.run_to_completion(incremental.sample_stream(spark, str(tmp_path)).writeStream.foreachBatch(
        lambda df, batch_id: sizes.append(df.count())), str(tmp_path / "checkpoint"))
    assert sizes == [120]


def test_a_replaced_recording_is_one_file(spark, tmp_path):
    path = str(tmp_path / "features")
    incremental.replace_recordings(lines(spark).select(S.RECORDING, S.LINE).repartition(6), path)
    folders = [f for f in os.listdir(path) if f.startswith(S.RECORDING)]
    assert len(folders) == 3
    assert all(len([f for f in os.listdir(os.path.join(path, folder)) if f.endswith(".parquet")]) == 1 for folder in folders)


def test_progress_has_no_folder_per_recording(spark, tmp_path, monkeypatch):
    lines(spark).write.parquet(tables.table_path(str(tmp_path), "samples"))
    monkeypatch.setattr(incremental, "new_run_dir", lambda session, name: str(tmp_path / name))
    assert incremental.streaming_recording_progress(spark, str(tmp_path)).count() == 3
    assert [f for f in os.listdir(tmp_path / "progress" / "progress") if "=" in f] == ["batch_id=0"]


def test_the_latest_summary_of_a_recording_counts(spark):
    rows = spark.createDataFrame([(1, 5, 0, 0), (1, 9, 2, 1), (2, 4, 0, 0)], "recording_id bigint, n_lines bigint, n_redelivered bigint, batch_id int")
    times = rows.select("*", F.col("n_lines").alias("max_line_no"), F.lit(None).cast("timestamp").alias("first_ingested_at"),
                        F.lit(None).cast("timestamp").alias("last_ingested_at"))
    assert {tuple(r)[:3] for r in incremental.latest_progress(times).collect()} == {(1, 9, 2), (2, 4, 0)}


def test_a_merge_adds_one_file_per_recording(spark, tmp_path):
    recordings = spark.createDataFrame([(0, 1), (1, None), (2, 5)], f"{S.RECORDING} bigint, driver_id bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows would share a task otherwise
    try:
        for part in ("line_no < 20", "line_no >= 20"):
            incremental.upsert_window_features(str(tmp_path / "features"), lines(spark).filter(part), str(tmp_path / "lines"), recordings)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [len(list(folder.glob("*.parquet"))) for folder in (tmp_path / "lines").glob(f"{S.RECORDING}=*")] == [2, 2, 2]


def test_tasks_that_hold_lines_get_no_more_of_them_from_a_larger_table(spark):
    """Adaptive execution would merge the few made-up lines into one partition."""
    before = spark.conf.get(INITIAL_PARTITIONS, None)
    spark.conf.set(INITIAL_PARTITIONS, "6")
    try:
        lines = spark.range(600).selectExpr("id % 60 AS recording_id", "id AS line_no", "IF(id > 3, CAST(id AS double), NULL) AS timestamp")
        assert distinct_lines(lines, ["timestamp"]).rdd.getNumPartitions() == 6
        assert time_rank(lines).rdd.getNumPartitions() == 6
    finally:
        spark.conf.unset(INITIAL_PARTITIONS) if before is None else spark.conf.set(INITIAL_PARTITIONS, before)
