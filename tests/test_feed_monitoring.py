"""Team histories, roster gaps and event days against plain SQL, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import event_ops as E
from touchline.plans import feed_monitoring as M
from touchline.sources.tables import read_table

from oracle import assert_same_rows, duckdb_over

CASES = [(M.feed_team_history, M.FEED_TEAM_HISTORY_SQL), (M.feed_roster_gaps, M.FEED_ROSTER_GAPS_SQL),
         (E.event_day_sheet, E.EVENT_DAY_SHEET_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd_dir, fn, sql):
    assert assert_same_rows(fn(spark, sf001), duckdb_over(sf001), sql) > 0
    assert_same_rows(fn(spark, odd_dir), duckdb_over(odd_dir), sql)


def test_history_does_not_depend_on_the_order_of_payloads(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "standings_payloads")
    first, second = M.team_history(payloads), M.team_history(payloads.repartition(5).orderBy(F.rand(1)))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    assert first.where("is_current").select("league_id", "payload_id").distinct().groupBy("league_id").count().where(
        "count > 1").isEmpty()
