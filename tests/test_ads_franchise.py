"""Broadcast history and franchise finance against plain SQL."""

from __future__ import annotations

import pytest

from touchline.functions.columns import clean_number, year_from_text
from touchline.plans import ads as A
from touchline.plans import franchise as FR

from oracle import assert_same_rows, duckdb_over

CASES = [
    (A.ad_history_clean, A.AD_HISTORY_CLEAN_SQL),
    (A.ad_price_kpis, A.AD_PRICE_KPIS_SQL),
    (A.ad_top_costs, A.AD_TOP_COSTS_SQL),
    (A.ad_network_means, A.AD_NETWORK_MEANS_SQL),
    (A.ad_standout_games, A.AD_STANDOUT_GAMES_SQL),
    (FR.franchise_revenue_mix, FR.FRANCHISE_REVENUE_MIX_SQL),
    (FR.franchise_price_vs_demand, FR.FRANCHISE_PRICE_VS_DEMAND_SQL),
    (FR.payroll_efficiency, FR.PAYROLL_EFFICIENCY_SQL),
    (FR.contract_value, FR.CONTRACT_VALUE_SQL),
    (FR.franchise_trend_lines, FR.FRANCHISE_TREND_LINES_SQL),
    (FR.income_trend, FR.INCOME_TREND_SQL),
    (FR.franchise_finance_run, FR.FRANCHISE_FINANCE_RUN_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, fn, sql):
    assert assert_same_rows(fn(spark, sf001), duckdb_over(sf001), sql, rel_tol=1e-9) > 0


@pytest.mark.parametrize("fn,sql", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duckdb_over(odd_dir), sql, rel_tol=1e-9)


def test_text_parsing(spark):
    df = spark.createDataFrame([("1/15/67", "5,000,000"), ("1/15/1967", "  "), ("2/2/05", " 4,000 "), ("x", "abc")],
                               "d string, c string")
    got = [(r.y, r.c) for r in df.select(year_from_text("d").alias("y"), clean_number("c").alias("c")).collect()]
    assert got == [(1967, 5000000), (1967, None), (1905, 4000), (None, None)]
