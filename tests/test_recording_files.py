"""CSV recordings with differing headers: reading, and a round trip through written files."""

import pytest
from pyspark.sql import functions as F
from drivelens.sources.sinks import published


@pytest.mark.parametrize("file_format, partition_by", [("csv", ()), ("parquet", ("k",))])
def test_published_tables_are_what_was_written(spark, tmp_path, file_format, partition_by):
    df = spark.createDataFrame([(1, 0.1, 'a "x", b', 5), (2, None, None, 6), (1, 1e-300, "-", 7)], "k bigint, v double, t string, n int")
    stored = published(df, "rows", str(tmp_path / "out"), file_format, partition_by)
    assert stored.schema.simpleString() == df.schema.simpleString() and sorted(stored.collect(), key=lambda r: r.n) == df.collect()
    if file_format == "csv":
        assert {f.read_text().splitlines()[0] for f in (tmp_path / "out").glob("part-*.csv")} == {"k,v,t,n"}
    with pytest.raises(Exception, match="already exists"):
        published(df, "rows", str(tmp_path / "out"), file_format)


def test_few_folders_are_written_without_moving_rows(spark, tmp_path):
    df = spark.range(0, 40, 1, 4).select("id", (F.col("id") % 2).alias("k"))
    stored = published(df, "rows", str(tmp_path / "out"), partition_by=["k"], gather=False)
    assert sorted(map(tuple, stored.collect())) == [(i, i % 2) for i in range(40)]
    assert [len(list((tmp_path / "out" / f"k={k}").glob("*.parquet"))) for k in (0, 1)] == [4, 4]
