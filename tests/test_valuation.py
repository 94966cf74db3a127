"""Valuation models: laws of features, split, metrics, projections and deal boards."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from touchline.functions.columns import band_factor
from touchline.plans import ingest as IN
from touchline.plans import valuation as V
from touchline.sources.tables import read_table

from oracle import assert_same_rows, duckdb_over


def test_features_and_indicators(spark, sf001):
    f = V.player_value_features(spark, sf001)
    assert f.columns == ["player_id", V.TARGET, *V.FEATURES, "is_complete"]
    bad = f.where((F.col("pos_forward") + F.col("pos_goalkeeper") + F.col("pos_midfielder")) > 1).count()
    assert bad == 0
    assert f.where(F.col("is_complete") & F.col(V.TARGET).isNull()).count() == 0


def test_split_is_a_function_of_the_key(spark, sf001):
    a = {r.player_id: r.is_holdout for r in V.player_holdout_split(spark, sf001).collect()}
    ids = spark.createDataFrame([(k,) for k in list(a)[:500]], "player_id long").repartition(7)
    b = {r.player_id: r.h for r in ids.select("player_id", V.holdout_flag("player_id", 42).alias("h")).collect()}
    assert all(a[k] == v for k, v in b.items())
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) <= 0.02


def test_model_metric_laws(spark, sf001):
    rows = V.player_model_comparison(spark, sf001).collect()
    assert {(r.model, r.split) for r in rows} == {(m, s) for m in ("linear", "forest") for s in ("train", "test")}
    for r in rows:
        assert 0 <= r.mae_eur <= r.rmse_eur and r.r2_log <= 1
    lin_train = [r for r in rows if r.model == "linear" and r.split == "train"][0]
    assert lin_train.r2_log >= 0
    forest_test = [r for r in rows if r.model == "forest" and r.split == "test"][0]
    assert forest_test.r2_log > 0
    assert len({r.model for r in rows if r.is_better}) == 1
    complete = V.player_value_features(spark, sf001).where("is_complete").count()
    assert sum(r.n_rows for r in rows if r.model == "forest") == complete


def test_importances_sum_to_one(spark, sf001):
    rows = V.forest_feature_importance(spark, sf001).collect()
    assert len(rows) == 14 and abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert all(0 <= r.importance <= 1 for r in rows)
    assert sorted(r.rank for r in rows) == list(range(1, 15))


def test_projection_laws(spark, sf001):
    rows = V.player_projected_value(spark, sf001).collect()
    assert rows
    for r in rows:
        assert math.isclose(r.projected_value, r.performance_implied_value * r.age_factor, rel_tol=1e-12)
        assert r.performance_implied_value > 0


def test_band_factor_edges(spark):
    ages = [20, 21, 23, 24, 29, 30, 32, 33, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.f for r in df.select(band_factor("age").alias("f")).collect()]
    assert got == [1.12, 1.06, 1.06, 1.0, 1.0, 0.9, 0.9, 0.78, 0.78]


def test_deal_boards_are_ordered(spark, sf001):
    rows = V.player_best_deals(spark, sf001).collect()
    best = sorted([r for r in rows if r.board == "best"], key=lambda r: r.rank)
    assert len(best) == 15
    assert all(a.value_gap_pct >= b.value_gap_pct for a, b in zip(best, best[1:]))
    over = sorted([r for r in rows if r.board == "overvalued"], key=lambda r: r.rank)
    assert all(a.value_gap_pct <= b.value_gap_pct for a, b in zip(over, over[1:]))
    for r in rows:
        assert math.isclose(r.value_gap_eur, r.projected_value - r.market_value_eur, rel_tol=1e-9, abs_tol=1e-6)
    teams = [r.team_key for r in rows if r.board == "team_best"]
    assert len(teams) == len(set(teams))


def test_report_document_parses(spark, sf001):
    doc = json.loads(V.valuation_report_json(spark, sf001).first().document)
    assert {"teams", "top_by_position", "deals", "headline"} <= doc.keys()
    assert all(len(v) <= 8 for v in doc["top_by_position"].values())


def test_team_regression_laws(spark, sf001):
    rows = V.team_value_regression(spark, sf001).collect()
    for r in rows:
        assert 0 <= r.mae <= r.rmse
    for fs in ("attacking", "possession"):
        assert [r.r2 for r in rows if r.feature_set == fs and r.split == "train"][0] >= 0
    n = {(r.feature_set, r.split): r.n_rows for r in rows}
    assert n[("attacking", "train")] == n[("possession", "train")]


def test_match_ingest_matches_sql(spark, sf001):
    assert assert_same_rows(IN.match_stats_ingest(spark, sf001), duckdb_over(sf001), IN.MATCH_STATS_INGEST_SQL) > 0


def test_match_ingest_keys_unique_and_rerun_stable(spark, odd_dir, tmp_path):
    root = str(tmp_path / "m")
    a = IN.match_stats_ingest(spark, odd_dir, root)
    assert a.count() == a.select("player_id", "match_id").distinct().count()
    b = IN.match_stats_ingest(spark, odd_dir, root)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_features_match_sql(spark, sf001):
    assert assert_same_rows(V.player_value_features(spark, sf001), duckdb_over(sf001), V.PLAYER_VALUE_FEATURES_SQL,
                            rel_tol=1e-12) > 0


def test_valuation_run_laws(spark, sf001, tmp_path):
    root = str(tmp_path / "val")
    out = V.player_valuation_run(spark, sf001, root)
    rows = out.collect()
    assert len(rows) == len({r.player_id for r in rows}) > 0
    modelled = [r for r in rows if r.performance_implied_value is not None]
    assert modelled and all(r.performance_implied_value > 0 and r.projected_value > 0 for r in modelled)
    for r in modelled:
        assert math.isclose(r.projected_value, r.performance_implied_value * r.age_factor, rel_tol=1e-12)
        assert math.isclose(r.value_gap_eur, r.projected_value - r.market_value_eur, rel_tol=1e-9, abs_tol=1e-6)
    import glob
    assert glob.glob(f"{root}/reports/valuation_report/v=*/attempt=*/_SUCCESS")


def test_invalid_rows_reach_neither_scores_nor_models(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "player_match_stats")
    wrong = rows.limit(3).withColumns({"player_id": F.lit(-5).cast("long"), "minutes_played": F.lit(500).cast("long")})
    rows.unionByName(wrong).write.parquet(f"{tmp_path}/in/player_match_stats.parquet")
    out = V.player_valuation_run(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert out.count() > 0 and out.where("player_id = -5").isEmpty()
    for name in ("players", "player_features"):
        table = spark.read.parquet(f"{tmp_path}/out/tables/{name}/v=*/attempt=*")
        assert table.count() > 0 and table.where("player_id = -5").isEmpty()
