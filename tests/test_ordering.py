"""Chunked ranking and gap filling equal a whole-recording computation at any chunk size."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from drivelens.operators.filling import fill_gaps
from drivelens.operators.ordering import LINE_CHUNK, chunked_rank, with_line_chunk
from drivelens.operators.windows import time_rank

# Made-up lines: gaps at the start, middle and end, sparse line numbers, timestamp ties
# and missing timestamps, and a recording with one line.
ROWS = [
    (1, 0, 0.0, None, 5.0), (1, 1, 1.0, 2.0, None), (1, 2, 1.0, None, None), (1, 5, 3.0, None, 7.0),
    (1, 7, None, 8.0, None), (1, 8, 2.5, None, 1.0), (1, 9, 9.0, None, None), (1, 13, None, 4.0, None),
    (1, 14, 10.0, None, 3.0), (1, 20, 11.0, None, None),
    (2, 3, None, None, 1.0), (2, 4, 5.0, 1.0, 1.0), (2, 6, 5.0, None, 1.0), (2, 11, 4.0, 3.0, None),
    (3, 100, 2.0, None, None),
]
SCHEMA = "recording_id long, line_no long, timestamp double, a double, b double"


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def brute_fill(pdf: pd.DataFrame, col: str) -> dict:
    out = {}
    for _, g in pdf.groupby("recording_id"):
        g = g.sort_values("pos")
        known = g[g[col].notna()]
        for _, r in g.iterrows():
            key = (r.recording_id, r.line_no)
            if not math.isnan(r[col]):
                out[key] = r[col]
                continue
            before = known[known.pos < r.pos]
            after = known[known.pos > r.pos]
            if before.empty:
                out[key] = None
            elif after.empty:
                out[key] = before.iloc[-1][col]
            else:
                p0, v0 = before.iloc[-1].pos, before.iloc[-1][col]
                p1, v1 = after.iloc[0].pos, after.iloc[0][col]
                out[key] = v0 + (v1 - v0) * (r.pos - p0) / (p1 - p0)
    return out


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 3, 1 << 20])
def test_chunked_rank_and_fill_match_brute_force(lines, lines_per_chunk):
    chunked = with_line_chunk(lines, "line_no", lines_per_chunk)
    ranked = chunked_rank(chunked, ["recording_id"], [F.col("line_no")], [LINE_CHUNK], "pos")
    filled = fill_gaps(ranked, ["a", "b"])
    got = {(r.recording_id, r.line_no): r for r in filled.collect()}

    pdf = pd.DataFrame(ROWS, columns=["recording_id", "line_no", "timestamp", "a", "b"])
    pdf["pos"] = pdf.groupby("recording_id")["line_no"].rank(method="first").astype(int) - 1
    assert {k: v.pos for k, v in got.items()} == {(r.recording_id, r.line_no): r.pos for r in pdf.itertuples()}
    for col in ["a", "b"]:
        expected = brute_fill(pdf, col)
        for key, value in expected.items():
            actual = got[key][col]
            if value is None:
                assert actual is None, (col, key, actual)
            else:
                assert actual == pytest.approx(value), (col, key)


@pytest.mark.parametrize("seconds_per_chunk,lines_per_chunk", [(0.5, 1), (2.0, 3), (600.0, 1 << 20)])
def test_time_rank_matches_sort(lines, seconds_per_chunk, lines_per_chunk):
    ranked = time_rank(lines, "rank", seconds_per_chunk=seconds_per_chunk, lines_per_chunk=lines_per_chunk)
    got = {(r.recording_id, r.line_no): r["rank"] for r in ranked.collect()}
    pdf = pd.DataFrame(ROWS, columns=["recording_id", "line_no", "timestamp", "a", "b"])
    expected = {}
    for rec, g in pdf.groupby("recording_id"):
        g = g.sort_values(["timestamp", "line_no"], na_position="last")
        for i, line in enumerate(g.line_no):
            expected[(rec, line)] = i
    assert got == expected
