"""Reading the telemetry tables stored as one Parquet file (or folder) per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_TABLES = ["samples", "recordings", "drivers", "id_requests", "channels"]

#: Shuffles start with a partition for so many bytes of the largest table read; adaptive execution merges small ones.
BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread_shuffles(spark: SparkSession, path: str) -> None:
    """Let the session's shuffles start with enough partitions for the table at ``path``; never with fewer than before.

    With a fixed number, what a task reads and holds would grow with the table.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    length = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hadoop_path).getLength()
    before = int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if length > before * BYTES_PER_PARTITION:
        spark.conf.set(INITIAL_PARTITIONS, str(-(-length // BYTES_PER_PARTITION)))


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring ``rows`` with equal ``keys`` together, for tasks that hold much more than they read.

    Once :func:`spread_shuffles` has set a number of partitions, it is kept, so that a task gets no
    more rows from a larger table; adaptive execution would merge partitions up to a fixed size.
    """
    number = rows.sparkSession.conf.get(INITIAL_PARTITIONS, None)
    return rows.repartition(int(number), *keys) if number else rows.repartition(*keys)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; column pruning and filters reach the scan."""
    table = spark.read.parquet(table_path(tables_dir, name))
    if name in TELEMETRY_TABLES:
        spread_shuffles(spark, table_path(tables_dir, name))
    return table


class Tables:
    """Lazy accessors for the telemetry tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TELEMETRY_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
