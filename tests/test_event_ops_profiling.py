"""Event-operations reports, audits and table profiles against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import event_ops as E
from touchline.plans import profiling as PR

from oracle import assert_same_rows, duckdb_over

CASES = [
    (E.ticket_revenue, E.TICKET_REVENUE_SQL),
    (E.gate_waits, E.GATE_WAITS_SQL),
    (E.concession_revenue, E.CONCESSION_REVENUE_SQL),
    (E.sponsor_revenue, E.SPONSOR_REVENUE_SQL),
    (E.incident_matrix, E.INCIDENT_MATRIX_SQL),
    (E.event_revenue, E.EVENT_REVENUE_SQL),
    (E.gate_hour_profile, E.GATE_HOUR_PROFILE_SQL),
    (E.ops_key_audit, E.OPS_KEY_AUDIT_SQL),
    (E.ops_orphan_audit, E.OPS_ORPHAN_AUDIT_SQL),
    (E.ops_star_load, E.OPS_STAR_LOAD_SQL),
    (E.event_ops_report, E.EVENT_OPS_REPORT_SQL),
    (PR.table_profile, PR.TABLE_PROFILE_SQL),
    (PR.null_profile, PR.NULL_PROFILE_SQL),
    (PR.describe_numeric, PR.DESCRIBE_NUMERIC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert assert_same_rows(fn(spark, sf001), duckdb_over(sf001), sql) > 0


@pytest.mark.parametrize("fn,sql", CASES[:11], ids=[c[0].__name__ for c in CASES[:11]])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_same_rows(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_report_rerun_writes_nothing_new(spark, sf0001, tmp_path):
    root = str(tmp_path / "ops")
    first = {r.report: r.rows for r in E.event_ops_report(spark, sf0001, root).collect()}
    second = {r.report: r.rows for r in E.event_ops_report(spark, sf0001, root).collect()}
    assert first == second
    import glob
    # one committed attempt per report table, however often the job runs
    assert len(glob.glob(f"{root}/reports/ticket_revenue/v=*/attempt=*")) == 1


def test_approx_quartiles_within_rank_error(spark, sf001):
    approx = {r.column_name: r for r in PR.describe_numeric_approx(spark, sf001, "ops_gate_entries").collect()}
    exact = {r.column_name: r for r in PR.describe_numeric(spark, sf001, "ops_gate_entries").collect()}
    raw = spark.read.parquet(f"{sf001}/ops_gate_entries.parquet")
    for col, row in approx.items():
        assert row["count"] == exact[col]["count"] and row["max"] == exact[col]["max"]
        vals = sorted(v[0] for v in raw.select(F.col(col).cast("double")).where(F.col(col).isNotNull()).collect())
        n = len(vals)
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_budget_variance_spot_values(spark):
    import decimal
    D = decimal.Decimal
    deps = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "department_id int, department_name string")
    budgets = spark.createDataFrame(
        [(1, D("300.00"), D("401.00")), (2, D("64.00"), D("63.00")), (3, D("0.00"), D("5.00"))],
        "department_id int, budgeted_amount decimal(14,2), actual_amount decimal(14,2)")
    got = {r.department_name: (r.variance_amount, r.variance_pct)
           for r in E.budget_variance_from(budgets, deps).collect()}
    assert got == {"A": (D("101.00"), D("33.67")), "B": (D("-1.00"), D("-1.56")), "C": (D("5.00"), None)}


def test_staffing_cost_is_exact_and_per_crew(spark):
    import decimal
    D = decimal.Decimal
    deps = spark.createDataFrame([(1, "Security"), (2, "Catering")], "department_id int, department_name string")
    vendors = spark.createDataFrame([(7, "V")], "vendor_id int, vendor_name string")
    staffing = spark.createDataFrame(
        [(1, 1, 7, 12, D("8.50"), D("24.75")), (2, 2, 7, 3, D("4.25"), D("19.99")), (3, 1, 9, 1, D("1.00"), D("1.00"))],
        "staffing_id long, department_id int, vendor_id int, workers_scheduled int, hours_per_worker decimal(5,2), "
        "hourly_rate decimal(8,2)")
    rows = E.staffing_cost_from(staffing, deps, vendors).collect()
    assert [r.department_name for r in rows] == ["Catering", "Security"]
    assert rows[1].total_cost == D("2524.5000") and rows[0].total_cost == D("254.8725")
