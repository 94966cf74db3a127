"""Odd payloads, padded exports, late deliveries and changed settings; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from touchline.plans import feeds, players, valuation
from touchline.sources.csv_io import KEEP_TEXT
from touchline.sources.feeds import classify
from touchline.sources.store import publish
from touchline.sources.tables import read_table
from touchline.streaming.concessions import concession_totals, start_concession_totals

PAYLOAD = "payload_id long, endpoint string, league_id string, request_team_id string, fetched_at timestamp_ntz, body string"


def test_empty_lists_and_trailing_text(spark):
    team = {"sports": [{"leagues": [{"teams": [{"team": {"id": "7"}}]}]}]}
    bodies = [json.dumps(b) for b in ({"sports": []}, {"sports": [{"leagues": []}]}, team)] + [json.dumps(team) + " xx"]
    rows = [(i, "teams", "l", None, dt.datetime(2026, 1, 1), b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, PAYLOAD)
    judged = classify(table)
    assert {r.payload_id: r.accepted for r in judged.collect()} == {0: True, 1: True, 2: True, 3: False}
    assert [r.team_id for r in feeds.flatten_teams(judged.where("accepted")).collect()] == ["7"]
    assert {(r.key, r.payloads) for r in feeds.shape_profile(table).collect()} == {("sports", 3)}


def test_published_text_keeps_blanks_and_quotes(spark, tmp_path):
    row = (' padded ', 'a "quoted", word')
    path = publish(spark.createDataFrame([row], "a string, b string"), str(tmp_path), "t", "1", fmt="csv", **KEEP_TEXT)
    assert [tuple(r) for r in spark.read.options(**KEEP_TEXT).csv(path).collect()] == [row]


def test_concessions_loaded_far_out_of_order_count(spark, tmp_path):
    schema = ("concessions_id long, gate_id long, category string, units_sold int, revenue decimal(12,2), "
              "sold_at timestamp_ntz, loaded_at timestamp_ntz")
    sold = dt.datetime(2026, 1, 5)
    for n, (key, days) in enumerate([(1, 200), (2, 100), (1, 200), (3, 0)]):
        spark.createDataFrame([(key, 1, "Food", 1, Decimal(10), sold, sold + dt.timedelta(days=days))], schema).write.parquet(
            str(tmp_path / "in" / str(n)))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in" / "*"))
        start_concession_totals(stream, str(tmp_path / "out"), str(tmp_path / "state")).processAllAvailable()
        for q in spark.streams.active:
            q.stop()
    gates = spark.createDataFrame([(1, "North")], "gate_id long, gate_name string")
    assert [(r.batches, r.revenue) for r in concession_totals(spark, str(tmp_path / "out"), gates).collect()] == [(3, 30)]


def test_changed_settings_make_a_new_model(spark, sf0001, tmp_path):
    small = valuation.Valuation(spark, sf0001, str(tmp_path), trees=2, depth=2)
    other = valuation.Valuation(spark, sf0001, str(tmp_path), trees=3, depth=2)
    assert small.version == other.version
    assert (small.model("forest").getNumTrees, other.model("forest").getNumTrees) == (2, 3)


def test_a_squad_lists_all_its_players_by_gap(spark, sf0001, tmp_path):
    rows = valuation.squad_best_deals(spark, sf0001, root=str(tmp_path)).collect()
    gaps = [r.value_gap_pct for r in rows]
    assert rows and gaps == sorted(gaps, reverse=True) and [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_tied_deliveries_do_not_depend_on_row_order(spark, odd_dir):
    rows = read_table(spark, odd_dir, "player_match_stats")
    other = rows.repartition(5).orderBy(F.rand(3))
    first, second = players.current_match_rows(rows), players.current_match_rows(other)
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).isEmpty()
