import pytest

from drivelens.sources.tables import read_table
from drivelens.streaming import incremental


def test_merge_stopped_between_its_writes_is_made_good(spark, sf001, monkeypatch, tmp_path):
    samples, recordings = read_table(spark, sf001, "samples"), read_table(spark, sf001, "recordings")
    some = [r.recording_id for r in samples.select("recording_id").distinct().orderBy("recording_id").limit(2).collect()]
    lines = samples.filter(samples.recording_id.isin(some))

    def merged(name):
        incremental.upsert_window_features(str(tmp_path / name), lines, str(tmp_path / f"{name}_lines"), recordings)
        return sorted(map(str, spark.read.parquet(str(tmp_path / name)).select("recording_id", "window_id", "channel", "n_rows").collect()))

    expected = merged("whole")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "replace_recordings", stop)
        with pytest.raises(RuntimeError):
            merged("broken")
    assert expected and merged("broken") == expected


def test_ingest_after_a_first_write_left_an_empty_folder(spark, sf001, tmp_path):
    (tmp_path / "typed").mkdir()
    path = incremental.ingest_incremental(spark, sf001, str(tmp_path))
    lines = read_table(spark, sf001, "samples").select("recording_id", "line_no").distinct().count()
    assert spark.read.parquet(path).count() == lines
