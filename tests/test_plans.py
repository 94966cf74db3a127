"""Physical-plan checks: the shapes that keep these queries scalable."""

from __future__ import annotations

from touchline.plans import event_ops as E
from touchline.plans import feeds as FD
from touchline.plans import franchise as FR
from touchline.plans import players as P
from touchline.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def columns_read(df) -> list[set[str]]:
    """The columns that each file scan of a plan reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [set(leaves.apply(k).requiredSchema().fieldNames()) for k in range(leaves.size())]


def test_latest_delivery_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(P.current_match_rows(read_table(spark, sf001, "player_match_stats")))
    assert "WindowGroupLimit" in plan
    # the partial limit sits below the exchange on (player_id, match_id)
    assert plan.index("Exchange hashpartitioning(player_id") < plan.rindex("WindowGroupLimit")


def test_players_are_summed_where_their_current_rows_were_chosen(spark, sf001):
    lines = plan_of(P.rated_players(read_table(spark, sf001, "player_match_stats"))).splitlines()
    steps = [line.lstrip(" +-:").split("(")[0].split(" ")[0] for line in lines]
    # Match rows are moved and sorted once; what is moved after that are sums per player.
    assert [s for s in steps if s in ("Exchange", "Sort", "SortAggregate", "FileScan")] == [
        "SortAggregate", "Sort", "Exchange", "SortAggregate", "Sort", "Exchange", "FileScan"]


def test_team_sums_read_only_what_they_add_up(spark, sf001):
    assert columns_read(P.team_totals(spark, sf001)) == [{"team", *P.TEAM_TOTAL_STATS, "pass_accuracy", "save_percentage"}]
    goals = P.read_current_match_rows(spark, sf001).groupBy("team").sum("goals")
    assert columns_read(goals) == [{"team", "goals"}]


def test_flat_feed_tables_do_not_parse_payloads_again(spark, sf001):
    for query in (FD.feed_player_enriched, FD.standings_summary, FD.team_standings_ranked):
        assert all("body" not in read for read in columns_read(query(spark, sf001)))
    assert "PartitionFilters: [isnotnull(laid_out_by" in plan_of(FD.simple_roster_flatten(spark, sf001))


def test_dimensions_are_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(E.gate_waits(spark, sf001))
    assert "BroadcastHashJoin" in plan_of(E.ticket_revenue(spark, sf001))


def test_latest_season_is_a_scalar_subquery_not_a_join(spark, sf001):
    plan = plan_of(FR.franchise_price_vs_demand(spark, sf001))
    assert "Subquery" in plan and "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_scoring_has_no_row_at_a_time_python(spark, sf001):
    scored = P.player_value_scores(spark, sf001)
    assert "BatchEvalPython" not in plan_of(scored)
    assert "ArrowEvalPython" not in plan_of(scored)


def test_group_rollups_combine_before_the_shuffle(spark, sf001):
    plan = plan_of(P.team_totals(spark, sf001))
    assert "partial_sum" in plan
