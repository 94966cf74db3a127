"""Squad comparisons, match results, gate load, previews and CSV reloads against plain SQL."""

from __future__ import annotations

import pytest

from touchline.functions.columns import euro_label, thousands_label
from touchline.plans import event_ops as E
from touchline.plans import profiling as PR
from touchline.plans import squads as S

from oracle import assert_same_rows, duckdb_over

CASES = [
    (S.player_scores_by_team, S.PLAYER_SCORES_BY_TEAM_SQL),
    (S.player_alternatives, S.PLAYER_ALTERNATIVES_SQL),
    (S.team_dashboard_sheet, S.TEAM_DASHBOARD_SHEET_SQL),
    (S.player_value_history, S.PLAYER_VALUE_HISTORY_SQL),
    (S.match_results_run, S.MATCH_RESULTS_RUN_SQL),
    (E.gate_overload, E.GATE_OVERLOAD_SQL),
    (E.staffing_cost, E.STAFFING_COST_SQL),
    (E.budget_variance, E.BUDGET_VARIANCE_SQL),
    (E.event_profit_run, E.EVENT_PROFIT_RUN_SQL),
    (PR.table_preview, PR.TABLE_PREVIEW_SQL),
    (PR.table_csv_reload, PR.TABLE_CSV_RELOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert assert_same_rows(fn(spark, sf001), duckdb_over(sf001), sql) > 0


ODD = [c for c in CASES if c[0].__module__ == E.__name__ or c[0] in (PR.table_preview, PR.table_csv_reload)]


@pytest.mark.parametrize("fn,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_labels(spark):
    df = spark.createDataFrame([(999_960,), (12_350_000,), (999,), (1_234_000_000,), (None,)], "v long")
    got = [tuple(r) for r in df.select(euro_label("v"), thousands_label("v")).collect()]
    assert got == [("€1000K", "999,960"), ("€12.4M", "12,350,000"), ("€999", "999"),
                   ("€1234.0M", "1,234,000,000"), (None, None)]
