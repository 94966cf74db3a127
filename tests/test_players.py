"""Player rollups, rates, scores and team tables against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.operators.ranking import within_group_percentiles
from touchline.plans import players as P
from touchline.sources.tables import read_table

from oracle import assert_same_rows, duckdb_over

CASES = [
    ("player_rollup", P.PLAYER_ROLLUP_SQL),
    ("player_per90", P.PLAYER_PER90_SQL),
    ("player_value_scores", P.PLAYER_VALUE_SCORES_SQL),
    ("team_best_player", P.TEAM_BEST_PLAYER_SQL),
    ("player_leaderboards", P.PLAYER_LEADERBOARDS_SQL),
    ("team_totals", P.TEAM_TOTALS_SQL),
    ("team_rates", P.TEAM_RATES_SQL),
    ("team_table", P.TEAM_TABLE_SQL),
    ("team_goal_chance", P.TEAM_GOAL_CHANCE_SQL),
    ("transfer_summary", P.TRANSFER_SUMMARY_SQL),
    ("elite_scorers", P.ELITE_SCORERS_SQL),
    ("top_value_players", P.TOP_VALUE_PLAYERS_SQL),
    ("player_position_counts", P.PLAYER_POSITION_COUNTS_SQL),
    ("reconcile_totals", P.RECONCILE_TOTALS_SQL),
    ("constant_per_key", P.CONSTANT_PER_KEY_SQL),
    ("team_radar", P.TEAM_RADAR_SQL),
    ("team_compare", P.TEAM_COMPARE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    n = assert_same_rows(getattr(P, name)(spark, sf001), duckdb_over(sf001), sql)
    # Nobody reaches 10 goals and 50 million at this scale; every other result has rows.
    assert n > 0 or name == "elite_scorers"


def test_percentiles_average_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, "a", 2.0), (3, "a", 2.0), (4, "a", 5.0), (5, "a", None), (6, "a", 9.0),
         (7, "b", 3.0), (8, None, 4.0)],
        "id long, g string, v double")
    out = {r.id: r.v_pct for r in within_group_percentiles(df, "id", "g", ["v"]).collect()}
    assert out == {1: 20.0, 2: 50.0, 3: 50.0, 4: 80.0, 5: None, 6: 100.0, 7: 100.0, 8: None}


def test_percentiles_do_not_depend_on_partitioning(spark):
    rows = [(i, "g%d" % (i % 3), float((i * 7) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v double")
    a = {r.id: r.v_pct for r in within_group_percentiles(df.repartition(1), "id", "g", ["v"]).collect()}
    b = {r.id: r.v_pct for r in within_group_percentiles(df.repartition(13), "id", "g", ["v"]).collect()}
    assert a == b
    # brute force: average rank of ties over the group's count
    import pandas as pd
    pdf = pd.DataFrame(rows, columns=["id", "g", "v"])
    pdf["want"] = pdf.groupby("g")["v"].rank(pct=True) * 100
    for r in pdf.itertuples():
        assert abs(a[r.id] - r.want) < 1e-9


def test_best_player_skips_null_team_and_score(spark, odd_dir):
    out = P.team_best_player(spark, odd_dir)
    assert out.where(F.col("team").isNull() | F.col("value_score").isNull()).count() == 0
    assert out.count() == out.select("team").distinct().count()


def test_approximate_distinct_counts_are_close(spark, sf001):
    exact = {r.team: r for r in read_table(spark, sf001, "player_match_stats").groupBy("team").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("player_id").alias("players"),
        F.countDistinct("match_id").alias("matches")).collect() if r.team is not None}
    found = P.distinct_players_approx(spark, sf001).collect()
    assert {r.team for r in found} == set(exact)
    for r in found:
        assert r["rows"] == exact[r.team]["rows"]
        for c in ("players", "matches"):
            assert abs(r[c] - exact[r.team][c]) <= max(2, 0.1 * exact[r.team][c])
