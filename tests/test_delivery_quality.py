"""Quality report, quarantine, late arrivals and request coverage on tables made up for the test."""

import datetime as dt

import pytest

from drivelens import schema as S
from drivelens.plans import quality

START = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Recording 1 has two start lines and three others, the last one delivered twice; recordings 2 and 3 have no lines."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def line(number, arrival, **cells):
        good = {**dict.fromkeys(S.NUMERIC_COLUMNS, "1.0"), S.POSITION: "1,2,3", S.QUATERNION: "0,0,0,1"} | cells
        return (1, number, START + dt.timedelta(seconds=arrival), *[good[c] for c in S.ALL_CHANNEL_COLUMNS])

    last = line(4, 20, timestamp="2", brakes="1,5", rrp_pos="1,2")
    samples = [line(0, 0, throttle="ratio"), line(1, 10), line(2, 4), line(3, 5, timestamp="0.5", throttle="-", brakes=None), last, last]
    channels = ", ".join(f"`{c}` string" for c in S.ALL_CHANNEL_COLUMNS)
    header = ",".join(c for c in S.ALL_CHANNEL_COLUMNS if c != "brakes")
    made = {
        "samples": (samples, f"recording_id long, line_no long, ingested_at timestamp, {channels}"),
        "recordings": ([(1, 40, header), (2, None, ",".join(S.ALL_CHANNEL_COLUMNS)), (3, 41, header)], "recording_id long, driver_id long, header string"),
        "drivers": ([(40, "A"), (41, "B")], "driver_id long, driver_name string"),
        "id_requests": ([(1, 2, [40, 41, 41, 99], START), (2, 2, [99, 41, 40], START + dt.timedelta(1)), (3, 1, [40], START)],
                        "request_id long, recording_id long, candidate_driver_ids array<long>, requested_at timestamp"),
    }
    for name, (rows, kind) in made.items():
        spark.createDataFrame(rows, kind).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_report_counts_each_fault_once(spark, tables):
    found = {r.recording_id: r.asDict() for r in quality.recording_quality_report(spark, tables).collect()}
    none = dict.fromkeys(["n_lines", "n_repeated", "n_missing", "n_bad", "n_absent_columns", "n_time_reversals"], 0)
    assert found[1] == {"recording_id": 1, "n_lines": 3, "n_repeated": 1, "n_missing": 1, "n_bad": 2, "n_absent_columns": 1, "n_time_reversals": 1}
    assert found[2] == none | {"recording_id": 2} and found[3] == none | {"recording_id": 3, "n_absent_columns": 1}


def test_quarantine_names_unreadable_cells_and_stores_the_rest(spark, tables, tmp_path):
    path = str(tmp_path / "checked")
    assert [tuple(r) for r in quality.quarantine_bad_lines(spark, tables, path).collect()] == [(1, 4, ["brakes", "rrp_pos"])]
    stored = spark.read.parquet(path)
    assert sorted((r.line_no, r.quarantined) for r in stored.collect()) == [(2, "false"), (3, "false"), (4, "true")]  # folder names


def test_late_lines_are_those_that_a_later_line_overtook(spark, tables):
    assert [tuple(r) for r in quality.out_of_order_arrivals(spark, tables).collect()] == [(1, 5, 1, 6.0)]


def test_coverage_counts_candidates_that_can_be_trained(spark, tables):
    found = {r.request_id: tuple(r)[1:] for r in quality.request_candidate_coverage(spark, tables).collect()}
    # candidates, unknown, usable, probe lines, asked before; a driver's only recording is of no use to a request about it
    assert found == {1: (3, 1, 1, 0, False), 2: (3, 1, 1, 0, True), 3: (1, 0, 0, 5, False)}
