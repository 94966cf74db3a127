"""League-feed ingest, flattening and summaries against plain SQL."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from touchline.plans import feeds as FD
from touchline.sources.feeds import classify, latest_status

from oracle import assert_same_rows, duckdb_over

CASES = [
    (FD.feed_ingest, FD.FEED_INGEST_SQL),
    (FD.feed_teams, FD.FEED_TEAMS_SQL),
    (FD.feed_standings, FD.FEED_STANDINGS_SQL),
    (FD.feed_rosters, FD.FEED_ROSTERS_SQL),
    (FD.feed_player_enriched, FD.FEED_PLAYER_ENRICHED_SQL),
    (FD.simple_roster_flatten, FD.SIMPLE_ROSTER_FLATTEN_SQL),
    (FD.standings_summary, FD.STANDINGS_SUMMARY_SQL),
    (FD.team_standings_ranked, FD.TEAM_STANDINGS_RANKED_SQL),
    (FD.roster_summary, FD.ROSTER_SUMMARY_SQL),
    (FD.experience_vs_wins, FD.EXPERIENCE_VS_WINS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert assert_same_rows(fn(spark, sf001), duckdb_over(sf001), sql) > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "payload_id long, endpoint string, league_id string, "
                                       "request_team_id string, fetched_at timestamp_ntz, body string")


def test_classification_and_latest_wins(spark):
    import datetime as dt
    t = dt.datetime(2025, 9, 1)
    # Made-up payloads: good, truncated, array, missing field, and two fetches of one request.
    rows = [
        (1, "roster", "L1", "7", t, json.dumps({"athletes": []})),
        (2, "roster", "L1", "7", t + dt.timedelta(hours=1), json.dumps({"athletes": []})),
        (3, "roster", "L1", "7", t + dt.timedelta(hours=2), '{"athletes": [{"items": ['),
        (4, "teams", "L1", None, t, "[1, 2]"),
        (5, "teams", "L1", None, t, json.dumps({"sport": []})),
        (6, "teams", "L1", None, t, json.dumps({"sports": []})),
        (7, "teams", "L1", None, t, json.dumps({"sports": [1]})),
    ]
    out = {r.payload_id: (r.status, r.reason) for r in latest_status(classify(_payloads(spark, rows))).collect()}
    assert out[1] == ("superseded", None) and out[2] == ("current", None)
    assert out[3][0] == "rejected" and out[4] == ("rejected", "not a JSON object")
    assert out[5] == ("rejected", "missing top-level field sports")
    # equal fetch times: the greater payload id is current, and NULL team ids group together
    assert out[7] == ("current", None) and out[6] == ("superseded", None)


def test_flatten_defaults_and_repeated_stats(spark):
    import datetime as dt
    t = dt.datetime(2025, 9, 1)
    standings = {"children": [{"name": "C1", "children": [{"name": "D1", "standings": {"entries": [
        {"team": {"id": "1", "abbreviation": "AA"},
         "stats": [{"name": "wins", "value": 3.0}, {"name": "wins", "value": 5.0}]},
        {"team": {"id": "2", "abbreviation": "BB"}, "stats": []}]}}]}]}
    teams = {"sports": [{"leagues": [{"id": "L1", "teams": [
        {"team": {"id": "1", "displayName": "A", "logos": []}},
        {"team": {"id": "2", "displayName": "B", "color": "fff", "logos": [{"href": "x"}, {"href": "y"}]}}]}]}]}
    p = _payloads(spark, [(1, "standings", "L1", None, t, json.dumps(standings)),
                          (2, "teams", "L1", None, t, json.dumps(teams))])
    cur = latest_status(classify(p)).where("status = 'current'")
    st = {r.team_id: r for r in FD.flatten_standings(cur).collect()}
    assert st["1"].wins == 5.0 and st["1"].losses == 0.0 and st["1"].streak is None
    assert st["2"].wins == 0.0
    tm = {r.team_id: (r.color, r.logo_url) for r in FD.flatten_teams(cur).collect()}
    assert tm == {"1": ("", ""), "2": ("fff", "x")}


def test_ingest_rerun_is_idempotent(spark, sf0001, tmp_path):
    root = str(tmp_path / "feed")
    a = sorted(tuple(r) for r in FD.feed_ingest(spark, sf0001, root).collect())
    b = sorted(tuple(r) for r in FD.feed_ingest(spark, sf0001, root).collect())
    assert a == b
    rejected = spark.read.parquet(*[str(p) for p in (tmp_path / "feed" / "quarantine").glob("v=*/attempt=*")])
    assert rejected.count() == sum(1 for r in a if r[5] == "rejected")
    assert rejected.where(F.col("reason").isNull()).count() == 0
