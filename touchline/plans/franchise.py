"""Franchise finance: revenue mix, pricing, payroll efficiency and contract value.

"Latest season" is the greatest season of the whole table, found with a
scalar subquery and applied as an ordinary filter, so each query still scans
only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import nullable_ratio, round_even
from touchline.operators.aggregate import distinct_rows, table_scalar
from touchline.operators.ranking import best_per_group, rank_dimension
from touchline.operators.stats import least_squares
from touchline.sources.store import input_version, publish, read_published
from touchline.sources.tables import read_table, table_path
from touchline.session import work_dir

REVENUE_STREAMS = ["ticket_revenue_m", "sponsorship_revenue_m", "media_revenue_m", "merch_revenue_m"]


def seasons(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "team_seasons"))


def contracts(spark: SparkSession, base: str) -> DataFrame:
    return distinct_rows(read_table(spark, base, "player_contracts"))


def latest(df: DataFrame) -> DataFrame:
    """Rows of the table-wide greatest season."""
    return df.where(F.col("season") == table_scalar(df, F.max("season")))


def franchise_revenue_mix(spark: SparkSession, base: str) -> DataFrame:
    """The four revenue streams of each team in the latest season, one row per stream."""
    return (latest(seasons(spark, base)).select("team_name", *REVENUE_STREAMS)
            .unpivot(["team_name"], REVENUE_STREAMS, "revenue_type", "amount_m"))


def franchise_price_vs_demand(spark: SparkSession, base: str) -> DataFrame:
    """Latest-season attendance, ticket price, revenue and market size per team."""
    return latest(seasons(spark, base)).select("team_name", "market_size", "avg_attendance_pct",
                                               "avg_ticket_price", "total_revenue_m")


def wins_per_payroll() -> Column:
    """Wins per million of payroll to 3 places; NULL for a zero or missing payroll."""
    return round_even(nullable_ratio("wins", "payroll_m"), 3)


def payroll_efficiency_from(latest_seasons: DataFrame) -> DataFrame:
    eff = latest_seasons.select("team_name", "wins", "payroll_m",
                                wins_per_payroll().alias("wins_per_payroll_m"))
    return rank_dimension(eff, [("wins_per_payroll_m", True), ("team_name", False)])


def payroll_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Wins per million of payroll in the latest season, ranked."""
    return payroll_efficiency_from(latest(seasons(spark, base)))


def performance_score() -> Column:
    """ppg + 0.7·rpg + 0.9·apg + 0.5·per (NULL if any part is NULL)."""
    return F.col("ppg") + F.lit(0.7) * F.col("rpg") + F.lit(0.9) * F.col("apg") + F.lit(0.5) * F.col("per")


def scored_contracts(latest_contracts: DataFrame) -> DataFrame:
    return latest_contracts.withColumn("performance_score", performance_score()).withColumn(
        "value_ratio", round_even(nullable_ratio("performance_score", "salary_m"), 2))


def best_contracts(latest_contracts: DataFrame) -> DataFrame:
    s = scored_contracts(latest_contracts).where(F.col("value_ratio").isNotNull())
    best = best_per_group(s, ["team_name"], [("value_ratio", True), ("player_name", False), ("position", False)])
    return best.select("team_name", "player_name", "position", "salary_m", "performance_score", "value_ratio")


def contract_value(spark: SparkSession, base: str) -> DataFrame:
    """Each team's best performance per salary dollar in the latest season."""
    return best_contracts(latest(contracts(spark, base)))


def franchise_trend_lines(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares lines of win rate on payroll, and of salary on performance."""
    pay = least_squares(seasons(spark, base), "payroll_m", "win_pct").select(
        F.lit("payroll_vs_win").alias("trend"), "n", "slope", "intercept", "r2")
    sal = least_squares(scored_contracts(latest(contracts(spark, base))), "performance_score", "salary_m").select(
        F.lit("salary_vs_performance").alias("trend"), "n", "slope", "intercept", "r2")
    return pay.unionByName(sal)


def income_trend(spark: SparkSession, base: str) -> DataFrame:
    """Mean operating income by season and market size."""
    return seasons(spark, base).groupBy("season", "market_size").agg(
        F.avg("operating_income_m").alias("avg_operating_income_m"), F.count(F.lit(1)).alias("teams"))


def team_sheet(latest_seasons: DataFrame, latest_contracts: DataFrame) -> DataFrame:
    best = best_contracts(latest_contracts).select(
        "team_name", F.col("player_name").alias("best_value_player"), F.col("value_ratio").alias("best_value_ratio"))
    sheet = latest_seasons.select("team_name", *REVENUE_STREAMS, "total_revenue_m", "wins", "payroll_m",
                                  wins_per_payroll().alias("wins_per_payroll_m"))
    return sheet.join(best, "team_name", "left")


def franchise_finance_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Franchise job: declared-schema reads, repeats dropped, one latest-season team sheet written."""
    root = root or f"{work_dir(spark)}/franchise"
    version = input_version(spark, [table_path(base, "team_seasons"), table_path(base, "player_contracts")])
    sheet = team_sheet(latest(seasons(spark, base)), latest(contracts(spark, base)))
    publish(sheet, root, "team_sheet", version)
    return read_published(spark, root, "team_sheet", version)


# ------------------------------------------------------- reference SQL (DuckDB)

_RE = "round_even(({x}) * {s}, 0) / {s}"

SEASONS_CTE_SQL = """
ts AS (SELECT DISTINCT * FROM team_seasons),
lts AS (SELECT * FROM ts WHERE season = (SELECT max(season) FROM ts)),
pc AS (SELECT DISTINCT * FROM player_contracts),
lpc AS (SELECT *, ppg + 0.7 * rpg + 0.9 * apg + 0.5 * per AS performance_score
        FROM pc WHERE season = (SELECT max(season) FROM pc)),
vpc AS (SELECT *, CASE WHEN salary_m = 0 THEN NULL ELSE """ + _RE.format(x="performance_score / salary_m", s="100.0") + """ END AS value_ratio
        FROM lpc),
best AS (SELECT * FROM vpc WHERE value_ratio IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY team_name ORDER BY value_ratio DESC, player_name, position) = 1)"""

_WPP = "CASE WHEN payroll_m = 0 THEN NULL ELSE " + _RE.format(x="wins / payroll_m", s="1000.0") + " END"

FRANCHISE_REVENUE_MIX_SQL = "WITH " + SEASONS_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT team_name, '{c}' AS revenue_type, {c} AS amount_m FROM lts" for c in REVENUE_STREAMS)

FRANCHISE_PRICE_VS_DEMAND_SQL = "WITH " + SEASONS_CTE_SQL + """
SELECT team_name, market_size, avg_attendance_pct, avg_ticket_price, total_revenue_m FROM lts"""

PAYROLL_EFFICIENCY_SQL = "WITH " + SEASONS_CTE_SQL + """
SELECT team_name, wins, payroll_m, """ + _WPP + """ AS wins_per_payroll_m,
       CAST(row_number() OVER (ORDER BY """ + _WPP + """ DESC NULLS LAST, team_name) AS INTEGER) AS rank
FROM lts"""

CONTRACT_VALUE_SQL = "WITH " + SEASONS_CTE_SQL + """
SELECT team_name, player_name, position, salary_m, performance_score, value_ratio FROM best"""


def _line_sql(x: str, y: str, source: str, label: str) -> str:
    return f"""SELECT '{label}' AS trend, count(*) AS n,
  CASE WHEN count(*) < 2 OR var_pop({x}) = 0 THEN NULL ELSE regr_slope({y}, {x}) END AS slope,
  CASE WHEN count(*) < 2 OR var_pop({x}) = 0 THEN NULL ELSE regr_intercept({y}, {x}) END AS intercept,
  CASE WHEN count(*) < 2 OR var_pop({x}) = 0 OR var_pop({y}) = 0 THEN NULL
       ELSE power(corr({y}, {x}), 2) END AS r2
FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


FRANCHISE_TREND_LINES_SQL = "WITH " + SEASONS_CTE_SQL + "\n" + _line_sql(
    "payroll_m", "win_pct", "ts", "payroll_vs_win") + "\nUNION ALL\n" + _line_sql(
    "performance_score", "salary_m", "lpc", "salary_vs_performance")

INCOME_TREND_SQL = "WITH " + SEASONS_CTE_SQL + """
SELECT season, market_size, avg(operating_income_m) AS avg_operating_income_m, count(*) AS teams
FROM ts GROUP BY season, market_size"""

FRANCHISE_FINANCE_RUN_SQL = "WITH " + SEASONS_CTE_SQL + """
SELECT l.team_name, """ + ", ".join(REVENUE_STREAMS) + """, total_revenue_m, wins, payroll_m,
       """ + _WPP + """ AS wins_per_payroll_m, b.player_name AS best_value_player, b.value_ratio AS best_value_ratio
FROM lts l LEFT JOIN best b USING (team_name)"""
