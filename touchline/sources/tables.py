"""Declared schemas of the raw input tables and the readers that apply them.

Every table is read under its declared schema rather than an inferred one, so
that a drifting export fails loudly at scan time instead of silently changing
types further down a plan.  Parquet gives column pruning and predicate pushdown
for free; nothing here forces a full scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sources.csv_io import csv_scan
from touchline.sources.store import csv_twin, path_exists

LONG, INT, DOUBLE, STRING = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
TS, DATE = T.TimestampNTZType(), T.DateType()


def _fields(names: list[str], dtype: T.DataType) -> list[T.StructField]:
    return [T.StructField(n, dtype, True) for n in names]


# Identity columns of a match row: a player's "first non-NULL" value is taken.
MATCH_IDENTITY_TEXT = ["player_name", "team", "position", "nationality", "club_name", "preferred_foot"]
MATCH_IDENTITY_LONG = ["age", "height_cm", "jersey_number", "market_value_eur"]
MATCH_IDENTITY = MATCH_IDENTITY_TEXT + MATCH_IDENTITY_LONG

# Counting stats summed per player (minutes_played included).
MATCH_COUNTS = [
    "goals", "assists", "shots", "shots_on_target", "key_passes", "successful_passes",
    "total_passes", "dribbles_attempted", "successful_dribbles", "crosses",
    "successful_crosses", "tackles", "interceptions", "clearances", "blocks",
    "aerial_duels_won", "aerial_duels_lost", "recoveries", "defensive_actions",
    "fouls_committed", "fouls_suffered", "yellow_cards", "red_cards", "saves",
    "clean_sheet", "goals_conceded", "penalty_saves", "player_of_match_awards",
    "minutes_played", "offsides",
]
# Fractional stats that are summable.
MATCH_SUMMABLE_DOUBLES = ["expected_goals_xg", "expected_assists_xa"]
# Per-match rates that are averaged per player.
MATCH_RATES = [
    "pass_accuracy", "save_percentage", "distance_covered_km", "sprint_distance_km",
    "top_speed_kmh", "accelerations", "decelerations", "stamina_score", "player_rating",
    "performance_score", "offensive_contribution", "defensive_contribution",
    "possession_impact", "pressure_resistance", "creativity_score", "consistency_score",
    "clutch_performance_score", "tournament_rating",
]
# Supplied tournament totals (known to be unreliable).
MATCH_SUPPLIED_TOTALS = ["total_goals_tournament", "total_assists_tournament", "total_minutes_tournament"]

PLAYER_MATCH_STATS = T.StructType(
    [T.StructField("player_id", LONG, True), T.StructField("match_id", LONG, True),
     T.StructField("match_date", TS, True), T.StructField("ingested_at", TS, True)]
    + _fields(MATCH_IDENTITY_TEXT, STRING)
    + _fields(MATCH_IDENTITY_LONG, LONG)
    + _fields(MATCH_COUNTS, LONG)
    + _fields(MATCH_SUMMABLE_DOUBLES, DOUBLE)
    + _fields(MATCH_RATES, DOUBLE)
    + _fields(MATCH_SUPPLIED_TOTALS, LONG)
)

FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", LONG, True), T.StructField("endpoint", STRING, True),
    T.StructField("league_id", STRING, True), T.StructField("request_team_id", STRING, True),
    T.StructField("fetched_at", TS, True), T.StructField("body", STRING, True),
])

TEAM_SEASONS = T.StructType(
    [T.StructField("team_name", STRING, True), T.StructField("market_size", STRING, True),
     T.StructField("season", INT, True), T.StructField("wins", INT, True)]
    + _fields(["win_pct", "payroll_m", "ticket_revenue_m", "sponsorship_revenue_m",
               "media_revenue_m", "merch_revenue_m", "total_revenue_m", "operating_income_m",
               "avg_attendance_pct", "avg_ticket_price"], DOUBLE)
)

PLAYER_CONTRACTS = T.StructType(
    _fields(["player_name", "team_name", "position"], STRING)
    + _fields(["season", "age"], INT)
    + _fields(["salary_m", "ppg", "rpg", "apg", "per"], DOUBLE)
)

AD_BROADCASTS = T.StructType(
    _fields(["event", "game", "game_date", "winning_team", "network", "cost_per_30s_ad",
             "average_us_viewers"], STRING)
    + [T.StructField("household_rating", DOUBLE, True), T.StructField("attendance", STRING, True)]
)


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


OPS_GATES = T.StructType([
    T.StructField("gate_id", LONG, True), T.StructField("gate_name", STRING, True),
    T.StructField("zone", STRING, True), T.StructField("max_capacity_per_hour", INT, True),
])
OPS_TICKET_TIERS = T.StructType([
    T.StructField("tier_id", LONG, True), T.StructField("tier_name", STRING, True),
    T.StructField("face_value", _dec(10, 2), True), T.StructField("gate_id", LONG, True),
])
OPS_TICKET_SALES = T.StructType([
    T.StructField("sale_id", LONG, True), T.StructField("tier_id", LONG, True),
    T.StructField("quantity_sold", INT, True), T.StructField("gross_revenue", _dec(14, 2), True),
    T.StructField("sold_at", TS, True), T.StructField("loaded_at", TS, True),
])
OPS_GATE_ENTRIES = T.StructType([
    T.StructField("entry_id", LONG, True), T.StructField("gate_id", LONG, True),
    T.StructField("event_date", DATE, True), T.StructField("entry_hour", INT, True),
    T.StructField("fans_entered", INT, True),
    T.StructField("avg_wait_time_minutes", _dec(5, 2), True), T.StructField("loaded_at", TS, True),
])
OPS_CONCESSIONS = T.StructType([
    T.StructField("concessions_id", LONG, True), T.StructField("gate_id", LONG, True),
    T.StructField("category", STRING, True), T.StructField("units_sold", INT, True),
    T.StructField("revenue", _dec(12, 2), True), T.StructField("sold_at", TS, True),
    T.StructField("loaded_at", TS, True),
])
OPS_INCIDENTS = T.StructType([
    T.StructField("incident_id", LONG, True), T.StructField("gate_id", LONG, True),
    T.StructField("incident_type", STRING, True), T.StructField("severity", STRING, True),
    T.StructField("incident_hour", INT, True),
    T.StructField("response_time_minutes", _dec(5, 2), True),
    T.StructField("event_date", DATE, True), T.StructField("loaded_at", TS, True),
])
OPS_SPONSORSHIP_REVENUE = T.StructType([
    T.StructField("revenue_id", LONG, True), T.StructField("sponsor_id", LONG, True),
    T.StructField("revenue_category", STRING, True), T.StructField("amount", _dec(14, 2), True),
    T.StructField("booked_at", TS, True),
])

OPS_PARTIES = T.StructType([
    T.StructField("party_id", LONG, True), T.StructField("party_type", STRING, True),
    T.StructField("party_name", STRING, True), T.StructField("party_group", STRING, True),
    T.StructField("contract_amount", _dec(12, 2), True),
])
OPS_STAFFING = T.StructType([
    T.StructField("staffing_id", LONG, True), T.StructField("department_id", LONG, True),
    T.StructField("vendor_id", LONG, True), T.StructField("workers_scheduled", INT, True),
    T.StructField("hours_per_worker", _dec(5, 2), True), T.StructField("hourly_rate", _dec(8, 2), True),
    T.StructField("event_date", DATE, True),
])
OPS_DEPARTMENT_BUDGETS = T.StructType([
    T.StructField("budget_id", LONG, True), T.StructField("department_id", LONG, True),
    T.StructField("budgeted_amount", _dec(14, 2), True), T.StructField("actual_amount", _dec(14, 2), True),
    T.StructField("event_date", DATE, True),
])

SCHEMAS: dict[str, T.StructType] = {
    "player_match_stats": PLAYER_MATCH_STATS,
    "feed_payloads": FEED_PAYLOADS,
    "standings_payloads": FEED_PAYLOADS,
    "team_seasons": TEAM_SEASONS,
    "player_contracts": PLAYER_CONTRACTS,
    "ad_broadcasts": AD_BROADCASTS,
    "ops_gates": OPS_GATES,
    "ops_ticket_tiers": OPS_TICKET_TIERS,
    "ops_ticket_sales": OPS_TICKET_SALES,
    "ops_gate_entries": OPS_GATE_ENTRIES,
    "ops_concessions": OPS_CONCESSIONS,
    "ops_incidents": OPS_INCIDENTS,
    "ops_sponsorship_revenue": OPS_SPONSORSHIP_REVENUE,
    "ops_parties": OPS_PARTIES,
    "ops_staffing": OPS_STAFFING,
    "ops_department_budgets": OPS_DEPARTMENT_BUDGETS,
}

OPS_TABLES = [
    "ops_gates", "ops_ticket_tiers", "ops_ticket_sales", "ops_gate_entries",
    "ops_concessions", "ops_incidents", "ops_sponsorship_revenue",
]


def table_path(base: str, name: str) -> str:
    """Location of one table inside a folder of ``<name>.parquet`` exports."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``name`` from ``base`` under its declared schema (or as stored).

    Where there is no Parquet table, a headered ``<name>.csv`` is read instead.
    """
    if name in SCHEMAS and not path_exists(spark, table_path(base, name)):
        csv = csv_twin(table_path(base, name))
        if path_exists(spark, csv):
            return csv_scan(spark, csv, SCHEMAS[name])
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
