"""Vote rules on small made-up tables, and streaming ingest against the batch job."""

import os

import pytest
from drivelens.plans.quality import recording_progress_batch
from drivelens.streaming import incremental as I


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streaming_progress_matches_batch(spark, sf001):
    stream = I.streaming_recording_progress(spark, sf001)
    batch = recording_progress_batch(spark, sf001).select(*stream.columns)
    assert _rows(stream) == _rows(batch)
