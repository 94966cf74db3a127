"""CSV round trips, declared-schema reads and write-once publishing."""

from __future__ import annotations

from pyspark.sql import types as T

from touchline.sources.csv_io import csv_scan, csv_sink
from touchline.sources.store import committed_path, publish, read_published


def test_csv_round_trip_with_awkward_names(spark, tmp_path):
    schema = T.StructType([T.StructField("Game", T.StringType()), T.StructField("Cost Per 30s Ad", T.StringType()),
                           T.StructField("Average U.S. Viewers", T.LongType())])
    rows = [("I", "42,000", 24430000), ("II", ' "quoted" ', None), ("III", "", 1)]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "ads")
    csv_sink(df, path)
    back = csv_scan(spark, path, schema)
    assert back.columns == ["Game", "Cost Per 30s Ad", "Average U.S. Viewers"]
    got = sorted((r[0], r[1], r[2]) for r in back.collect())
    assert got == rows


def test_nested_columns_are_written_as_json(spark, tmp_path):
    df = spark.createDataFrame([(1, {"a": [1, 2]})], "id int, doc struct<a: array<int>>")
    path = str(tmp_path / "nested")
    csv_sink(df, path)
    text = spark.read.option("header", "true").option("escape", '"').csv(path).first()
    assert text.doc == '{"a":[1,2]}'


def test_publish_writes_once_per_version(spark, tmp_path):
    root = str(tmp_path / "pub")
    df = spark.range(5)
    first = publish(df, root, "t", "v1")
    again = publish(spark.range(7), root, "t", "v1")
    assert first == again == committed_path(spark, root, "t", "v1")
    assert read_published(spark, root, "t", "v1").count() == 5
    assert publish(spark.range(7), root, "t", "v2") != first
