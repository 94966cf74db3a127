"""Tables that come as headered CSV instead of Parquet."""

from __future__ import annotations

import datetime

import pytest

from touchline.plans import ads, franchise
from touchline.sources.csv_io import csv_scan, csv_sink
from touchline.sources.tables import read_table

TABLES = ["ad_broadcasts", "team_seasons", "player_contracts"]


@pytest.fixture(scope="module")
def as_csv(spark, sf0001, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("exports")
    for t in TABLES:
        csv_sink(read_table(spark, sf0001, t), str(folder / f"{t}.csv"))
    return str(folder)


@pytest.mark.parametrize("query", [ads.ad_history_clean, ads.ad_price_kpis, franchise.franchise_revenue_mix,
                                   franchise.payroll_efficiency], ids=lambda q: q.__name__)
def test_same_result_from_csv_and_parquet(spark, sf0001, as_csv, query):
    a, b = (sorted(map(str, query(spark, d).collect())) for d in (sf0001, as_csv))
    assert a == b and a


def test_values_survive_a_round_trip(spark, tmp_path):
    # Texts made up for the test: padding, quotes, line breaks, empty and missing.
    texts = [" padded ", 'say "a, b"', "two\nlines", "dos\r\nlines", "back\\slash\\", "", None, "ünï", '"', "\\"]
    at = datetime.datetime(2024, 3, 1, 12, 30, 15, 123456)
    rows = [(i, t, at if i % 2 else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, t string, at timestamp_ntz")
    csv_sink(df, str(tmp_path / "t"))
    assert sorted(map(tuple, csv_scan(spark, str(tmp_path / "t"), df.schema).collect())) == rows


def test_odd_texts_survive_export_and_import(spark, tmp_path):
    texts = [None, "", "\0", "\0x", " ", '"', "a,b\nc", "null", "#"]  # made up for this test
    table = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "id int, first string, last string")
    for order in (["id", "first", "last"], ["first", "last", "id"]):
        path = str(tmp_path / order[0])
        csv_sink(table.select(*order), path)
        back = csv_scan(spark, path, table.select(*order).schema).select(*table.columns)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, table.collect()))
