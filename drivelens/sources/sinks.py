"""Outputs of jobs: written to a folder of their own, then read back as the job's result."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from drivelens.session import scratch_path


def published(df: DataFrame, name: str, path: str | None = None, file_format: str = "parquet", partition_by: Sequence[str] = (),
              gather: bool = True) -> DataFrame:
    """Write ``df`` to a new folder and return the table that is now there.

    The folder is ``path``, which must not exist yet, or one named after ``name`` under
    ``spark.checkpoint.dir``. CSV files have a header and no index column. Rows that share
    their ``partition_by`` values are brought together first, a very large group into
    several files, so that folders don't fill with small ones. With few folders and much data,
    ``gather=False`` saves that shuffle: each task writes a file to every folder it has rows for.
    """
    path = path or scratch_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    rows = df.hint("rebalance", *partition_by) if partition_by and gather else df
    options = {"header": True, "escape": '"'} if file_format == "csv" else {}
    rows.write.partitionBy(*partition_by).format(file_format).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).options(**options).load(path).select(df.columns)
