"""Event operations: typed star-schema load, constraint audits and report tables.

Dimensions (gates, ticket tiers) are small and are joined without a hint:
Spark broadcasts them when their measured size is under the broadcast
threshold and falls back to a sort-merge join (with skew splitting) when it is
not.  Facts are deduplicated on the whole row, since a repeated key always
means a repeated export row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.aggregate import distinct_rows
from touchline.operators.quality import key_audit, orphan_rows
from touchline.sources.store import input_version, publish, read_published
from touchline.sources.tables import OPS_TABLES, SCHEMAS, read_table, table_path
from touchline.session import work_dir

MONEY = "decimal(38,2)"

# Declared maximum lengths of the text columns of the ops tables.
TEXT_LIMITS = {
    "ops_gates": {"gate_name": 20, "zone": 20},
    "ops_ticket_tiers": {"tier_name": 50},
    "ops_concessions": {"category": 30},
    "ops_incidents": {"incident_type": 30, "severity": 10},
    "ops_sponsorship_revenue": {"revenue_category": 50},
}

# Child table → (key column, parent table, parent key).
REFERENCES = {
    "ops_ticket_tiers": ("gate_id", "ops_gates", "gate_id"),
    "ops_gate_entries": ("gate_id", "ops_gates", "gate_id"),
    "ops_concessions": ("gate_id", "ops_gates", "gate_id"),
    "ops_incidents": ("gate_id", "ops_gates", "gate_id"),
    "ops_ticket_sales": ("tier_id", "ops_ticket_tiers", "tier_id"),
}


def loaded(spark: SparkSession, base: str, name: str) -> DataFrame:
    """An ops table under its declared types with exact repeated rows once."""
    return distinct_rows(read_table(spark, base, name))


# ------------------------------------------------------------- report tables


def ticket_revenue_from(sales: DataFrame, tiers: DataFrame) -> DataFrame:
    return (sales.join(tiers.select("tier_id", "tier_name", "face_value"), "tier_id", "inner")
            .select("sale_id", "tier_name", "face_value", "quantity_sold", "gross_revenue"))


def ticket_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Ticket sales with tier name and face value (sales of unknown tiers dropped)."""
    return ticket_revenue_from(loaded(spark, base, "ops_ticket_sales"), loaded(spark, base, "ops_ticket_tiers"))


def gate_waits_from(entries: DataFrame, gates: DataFrame) -> DataFrame:
    return (entries.join(gates.select("gate_id", "gate_name", "zone"), "gate_id", "inner")
            .select("entry_id", "gate_name", "zone", "event_date", "entry_hour", "fans_entered",
                    "avg_wait_time_minutes"))


def gate_waits(spark: SparkSession, base: str) -> DataFrame:
    """Every turnstile reading with its gate's name and zone."""
    return gate_waits_from(loaded(spark, base, "ops_gate_entries"), loaded(spark, base, "ops_gates"))


def concession_revenue_from(concessions: DataFrame) -> DataFrame:
    return concessions.groupBy("category").agg(
        F.sum("revenue").cast(MONEY).alias("total_revenue"),
        F.sum("units_sold").cast("long").alias("total_units"))


def concession_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Concession revenue and units per category text, over every gate."""
    return concession_revenue_from(loaded(spark, base, "ops_concessions"))


def sponsor_revenue_from(bookings: DataFrame) -> DataFrame:
    return bookings.groupBy("sponsor_id").agg(
        F.sum("amount").cast(MONEY).alias("total_sponsorship_revenue"),
        F.count(F.lit(1)).alias("bookings"))


def sponsor_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Sponsorship revenue and bookings per sponsor id."""
    return sponsor_revenue_from(loaded(spark, base, "ops_sponsorship_revenue"))


def incident_matrix_from(incidents: DataFrame, gates: DataFrame) -> DataFrame:
    return (incidents.join(gates.select("gate_id", "gate_name"), "gate_id", "inner")
            .groupBy("gate_name", "incident_type", "severity")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.avg(F.col("response_time_minutes").cast("double")).alias("avg_response_minutes")))


def incident_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Incident count and mean response time per gate, type and severity."""
    return incident_matrix_from(loaded(spark, base, "ops_incidents"), loaded(spark, base, "ops_gates"))


def event_revenue_from(sales: DataFrame, concessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Three stream totals and their sum as one row; each total is one scalar aggregate."""
    t = sales.agg(F.sum("gross_revenue").cast(MONEY)).scalar()
    c = concessions.agg(F.sum("revenue").cast(MONEY)).scalar()
    s = bookings.agg(F.sum("amount").cast(MONEY)).scalar()
    return sales.sparkSession.range(1).select(
        t.alias("total_ticket_revenue"), c.alias("total_concessions_revenue"),
        s.alias("total_sponsorship_revenue"), (t + c + s).cast(MONEY).alias("total_event_revenue"))


def event_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Ticket, concession and sponsorship revenue and their sum."""
    return event_revenue_from(loaded(spark, base, "ops_ticket_sales"), loaded(spark, base, "ops_concessions"),
                              loaded(spark, base, "ops_sponsorship_revenue"))


def gate_hour_profile_from(waits: DataFrame) -> DataFrame:
    return waits.groupBy("gate_name", "entry_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct("event_date").alias("event_dates"),
        F.sum("fans_entered").cast("long").alias("fans"),
        F.max("avg_wait_time_minutes").alias("max_wait"),
        F.avg(F.col("avg_wait_time_minutes").cast("double")).alias("avg_wait"))


def gate_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Readings, fans and waits per gate and hour of day across event dates."""
    return gate_hour_profile_from(gate_waits(spark, base))


def gate_overload_from(entries: DataFrame, gates: DataFrame) -> DataFrame:
    hours = entries.groupBy("gate_id", "event_date", "entry_hour").agg(F.sum("fans_entered").alias("fans"))
    capacity = F.col("max_capacity_per_hour")
    # The greatest of these is the fullest hour, and of equally full ones the earliest.
    hour = F.struct("fans", (-F.unix_date("event_date")).alias("day"), (-F.col("entry_hour")).alias("hour"))
    per_gate = hours.join(gates.select("gate_id", "max_capacity_per_hour"), "gate_id").groupBy("gate_id").agg(
        F.count(F.lit(1)).alias("open_hours"), F.count_if(F.col("fans") > capacity).alias("hours_over"),
        F.max(hour).alias("peak"))
    zero = F.lit(0).cast("long")
    return gates.join(per_gate, "gate_id", "left").select(
        "gate_id", "gate_name", "max_capacity_per_hour", F.coalesce("open_hours", zero).alias("open_hours"),
        F.coalesce("hours_over", zero).alias("hours_over"), F.col("peak.fans").alias("peak_fans"),
        F.date_from_unix_date(-F.col("peak.day")).alias("peak_date"), (-F.col("peak.hour")).alias("peak_hour"),
        (F.try_divide(F.col("peak.fans").cast("double"), capacity.cast("double")) * F.lit(100.0)).alias("peak_load_pct"))


def event_day_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Each event day's spending, waiting, incidents and crew cost against the fans who came.

    Every table is summed by day before the days meet, so a day that only one of them has gets its row too.
    """
    fans, crew = F.col("fans_entered").cast("long"), F.col("workers_scheduled").cast("long")
    zero = {"fans": "long", "waited": "decimal(38,2)", "concession_revenue": MONEY, "incidents": "long",
            "workers": "long", "labour_cost": "decimal(38,4)"}

    def days(name: str, day, **sums) -> DataFrame:
        per_day = loaded(spark, base, name).groupBy(day.alias("event_date")).agg(*[s.alias(c) for c, s in sums.items()])
        return per_day.select("event_date", *[
            (F.col(c) if c in sums else F.lit(0)).cast(kind).alias(c) for c, kind in zero.items()])

    date = F.col("event_date")
    parts = [
        days("ops_gate_entries", date, fans=F.sum(fans), waited=F.sum(fans * F.col("avg_wait_time_minutes"))),
        days("ops_concessions", F.to_date("sold_at"), concession_revenue=F.sum("revenue")),
        days("ops_incidents", date, incidents=F.count(F.lit(1))),
        days("ops_staffing", date, workers=F.sum(crew), labour_cost=F.sum(crew * F.col("hours_per_worker") * F.col("hourly_rate"))),
    ]
    day = reduce(DataFrame.unionByName, parts).groupBy("event_date").agg(*[
        F.sum(c).cast(kind).alias(c) for c, kind in zero.items()])

    def per_fan(c: str, times: float = 1.0):
        return F.when(F.col("fans") != 0, F.col(c).cast("double") / F.col("fans") * F.lit(times))

    return day.select(
        "event_date", "fans", per_fan("waited").alias("avg_wait_minutes"), "concession_revenue",
        per_fan("concession_revenue").alias("revenue_per_fan"), "incidents",
        per_fan("incidents", 10_000.0).alias("incidents_per_10k_fans"), "workers", "labour_cost",
        per_fan("labour_cost").alias("labour_cost_per_fan"))


EVENT_DAY_SHEET_SQL = """
WITH g AS (SELECT event_date, sum(fans_entered) AS fans, sum(fans_entered * avg_wait_time_minutes::DOUBLE) AS waited
           FROM (SELECT DISTINCT * FROM ops_gate_entries) GROUP BY 1),
c AS (SELECT CAST(sold_at AS DATE) AS event_date, sum(revenue) AS r FROM (SELECT DISTINCT * FROM ops_concessions) GROUP BY 1),
i AS (SELECT event_date, count(*) AS n FROM (SELECT DISTINCT * FROM ops_incidents) GROUP BY 1),
s AS (SELECT event_date, sum(workers_scheduled) AS w,
             sum(CAST(workers_scheduled * hours_per_worker * hourly_rate AS DECIMAL(38,4))) AS cost
      FROM (SELECT DISTINCT * FROM ops_staffing) GROUP BY 1),
d AS (SELECT event_date, CAST(coalesce(fans, 0) AS BIGINT) AS fans, waited, CAST(coalesce(r, 0) AS DECIMAL(38,2)) AS r,
             coalesce(n, 0) AS n, CAST(coalesce(w, 0) AS BIGINT) AS w, CAST(coalesce(cost, 0) AS DECIMAL(38,4)) AS cost
      FROM g FULL JOIN c USING (event_date) FULL JOIN i USING (event_date) FULL JOIN s USING (event_date))
SELECT event_date, fans, waited / nullif(fans, 0) AS avg_wait_minutes, r AS concession_revenue,
       r::DOUBLE / nullif(fans, 0) AS revenue_per_fan, n AS incidents,
       n * 10000.0::DOUBLE / nullif(fans, 0) AS incidents_per_10k_fans, w AS workers, cost AS labour_cost,
       cost::DOUBLE / nullif(fans, 0) AS labour_cost_per_fan FROM d"""


def gate_overload(spark: SparkSession, base: str) -> DataFrame:
    """How often each gate takes in more fans in an hour than it is built for, and its fullest hour."""
    return gate_overload_from(loaded(spark, base, "ops_gate_entries"), loaded(spark, base, "ops_gates"))


def staffing_cost_from(staffing: DataFrame, departments: DataFrame, vendors: DataFrame) -> DataFrame:
    """Crew cost rows (workers × hours × rate, exact decimal) with department and vendor names.

    One row per crew, not a total; ordered by department name.
    """
    cost = (F.col("workers_scheduled").cast("decimal(10,0)") * F.col("hours_per_worker")
            * F.col("hourly_rate")).cast("decimal(25,4)")
    rows = (staffing.join(departments.select("department_id", "department_name"), "department_id", "inner")
            .join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "inner"))
    return rows.select("staffing_id", "department_name", "vendor_name", "workers_scheduled", "hours_per_worker",
                       "hourly_rate", cost.alias("total_cost")).orderBy("department_name", "staffing_id")


def budget_variance_from(budgets: DataFrame, departments: DataFrame) -> DataFrame:
    """Budget against actual per department: variance and variance percent to two decimals.

    The percent follows SQL decimal rounding (half away from zero); a zero
    budget gives NULL rather than an error.
    """
    variance = (F.col("actual_amount") - F.col("budgeted_amount")).cast("decimal(21,2)")
    pct = F.try_divide(variance * F.lit(100).cast("decimal(3,0)"), F.col("budgeted_amount")).cast("decimal(12,2)")
    return (budgets.join(departments.select("department_id", "department_name"), "department_id", "inner")
            .select("department_name", "budgeted_amount", "actual_amount", variance.alias("variance_amount"),
                    pct.alias("variance_pct")))


def _parties(spark: SparkSession, base: str, kind: str) -> DataFrame:
    parties = loaded(spark, base, "ops_parties").where(F.col("party_type") == kind)
    return parties.select(F.col("party_id").alias(f"{kind}_id"), F.col("party_name").alias(f"{kind}_name"))


def staffing_cost(spark: SparkSession, base: str) -> DataFrame:
    """What every scheduled crew costs, with its department and vendor."""
    return staffing_cost_from(loaded(spark, base, "ops_staffing"), _parties(spark, base, "department"),
                              _parties(spark, base, "vendor"))


def budget_variance(spark: SparkSession, base: str) -> DataFrame:
    """Budget against actual cost of each department over all its events."""
    totals = loaded(spark, base, "ops_department_budgets").groupBy("department_id").agg(*[
        F.coalesce(F.sum(c), F.lit(0)).cast("decimal(20,2)").alias(c) for c in ("budgeted_amount", "actual_amount")])
    return budget_variance_from(totals, _parties(spark, base, "department"))


def event_profit_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Monthly profit and loss: three revenue streams against operating cost, labour shown beside it.

    Labour is part of operating cost and is not subtracted again.  The
    statement is written as a table.
    """
    labour = F.col("workers_scheduled").cast("decimal(10,0)") * F.col("hours_per_worker") * F.col("hourly_rate")
    flows = {
        "ticket_revenue": ("ops_ticket_sales", F.col("gross_revenue"), "sold_at", MONEY),
        "concession_revenue": ("ops_concessions", F.col("revenue"), "sold_at", MONEY),
        "sponsorship_revenue": ("ops_sponsorship_revenue", F.col("amount"), "booked_at", MONEY),
        "operating_cost": ("ops_department_budgets", F.col("actual_amount"), "event_date", MONEY),
        "labour_cost": ("ops_staffing", labour, "event_date", "decimal(38,4)"),
    }
    months = None
    for name, (table, amount, day, kind) in flows.items():
        part = loaded(spark, base, table).where(F.col(day).isNotNull()).groupBy(
            F.trunc(F.to_date(day), "month").alias("month")).agg(F.sum(amount).cast(kind).alias(name))
        months = part if months is None else months.unionByName(part, allowMissingColumns=True)
    out = months.groupBy("month").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, (_, _, _, kind) in flows.items()])
    revenue = F.col("ticket_revenue") + F.col("concession_revenue") + F.col("sponsorship_revenue")
    out = out.select("month", "ticket_revenue", "concession_revenue", "sponsorship_revenue",
                     revenue.cast(MONEY).alias("total_revenue"), "operating_cost", "labour_cost",
                     (revenue - F.col("operating_cost")).cast(MONEY).alias("net_income"))
    root = root or f"{work_dir(spark)}/event_profit"
    version = input_version(spark, [table_path(base, table) for table, *_ in flows.values()])
    publish(out, root, "monthly", version)
    return read_published(spark, root, "monthly", version)


# --------------------------------------------------------------------- audits


def ops_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """Duplicate and missing keys, missing values and over-long text, per ops table as stored."""
    parts = [key_audit(read_table(spark, base, t), t, TEXT_LIMITS.get(t, {})) for t in OPS_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphans_from(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for child, (key, parent, parent_key) in REFERENCES.items():
        child_df = tables[child]
        parts.append(orphan_rows(child_df, child, child_df.columns[0], key, tables[parent], parent_key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ops_orphan_audit(spark: SparkSession, base: str) -> DataFrame:
    """Fact and tier rows whose gate or tier key has no dimension row."""
    return orphans_from({t: loaded(spark, base, t) for t in OPS_TABLES})


def star_load_summary(raw: dict[str, DataFrame], loaded_tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, distinct rows loaded, still-duplicated keys and orphan rows."""
    parts = []
    for name in OPS_TABLES:
        df = loaded_tables[name]
        key = df.columns[0]
        dup = df.groupBy(key).count().where(F.col("count") > 1)
        read_n = raw[name].agg(F.count(F.lit(1))).scalar()
        loaded_n = df.agg(F.count(F.lit(1))).scalar()
        dup_n = dup.agg(F.count(F.lit(1))).scalar()
        if name in REFERENCES:
            ref_key, parent, parent_key = REFERENCES[name]
            orphan_n = (df.join(loaded_tables[parent].select(F.col(parent_key).alias(ref_key)), ref_key, "left_anti")
                        .agg(F.count(F.lit(1))).scalar())
        else:
            orphan_n = F.lit(0).cast("long")
        parts.append(df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"), read_n.alias("rows_read"), loaded_n.alias("rows_loaded"),
            dup_n.alias("duplicate_keys"), orphan_n.alias("orphan_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_star(spark: SparkSession, base: str, root: str) -> tuple[dict[str, DataFrame], str]:
    """Write one typed, deduplicated table per ops export under ``root/star``.

    Returns the loaded tables (read back from their committed folders) and the
    input version they were written for.  Loading the same exports again
    writes nothing.
    """
    version = input_version(spark, [table_path(base, t) for t in OPS_TABLES])
    tables = {}
    for name in OPS_TABLES:
        publish(loaded(spark, base, name), f"{root}/star", name, version)
        tables[name] = read_published(spark, f"{root}/star", name, version)
    return tables, version


def ops_star_load(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load the seven ops exports into typed tables and report rows read, loaded and problems."""
    root = root or f"{work_dir(spark)}/event_ops"
    tables, _ = load_star(spark, base, root)
    raw = {t: read_table(spark, base, t) for t in OPS_TABLES}
    return star_load_summary(raw, tables)


REPORTS = ["ticket_revenue", "gate_waits", "concession_revenue", "sponsor_revenue", "incident_matrix",
           "event_revenue", "gate_hour_profile"]


def build_reports(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    waits = gate_waits_from(t["ops_gate_entries"], t["ops_gates"])
    return {
        "ticket_revenue": ticket_revenue_from(t["ops_ticket_sales"], t["ops_ticket_tiers"]),
        "gate_waits": waits,
        "concession_revenue": concession_revenue_from(t["ops_concessions"]),
        "sponsor_revenue": sponsor_revenue_from(t["ops_sponsorship_revenue"]),
        "incident_matrix": incident_matrix_from(t["ops_incidents"], t["ops_gates"]),
        "event_revenue": event_revenue_from(t["ops_ticket_sales"], t["ops_concessions"],
                                            t["ops_sponsorship_revenue"]),
        "gate_hour_profile": gate_hour_profile_from(waits),
    }


def event_ops_report(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Reporting job: load the star tables, audit them, write every report table.

    Each table is written once per input version, so a rerun on the same
    exports writes nothing new and reports the same counts.
    """
    root = root or f"{work_dir(spark)}/event_ops"
    tables, version = load_star(spark, base, root)
    publish(orphans_from(tables), f"{root}/audits", "orphans", version)
    publish(ops_key_audit(spark, base), f"{root}/audits", "keys", version)
    parts = []
    for name, df in build_reports(tables).items():
        publish(df, f"{root}/reports", name, version)
        written = read_published(spark, f"{root}/reports", name, version)
        parts.append(written.agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- reference SQL (DuckDB)

TICKET_REVENUE_SQL = """
SELECT s.sale_id, t.tier_name, t.face_value, s.quantity_sold, s.gross_revenue
FROM (SELECT DISTINCT * FROM ops_ticket_sales) s
JOIN (SELECT DISTINCT * FROM ops_ticket_tiers) t USING (tier_id)"""

GATE_WAITS_SQL = """
SELECT e.entry_id, g.gate_name, g.zone, e.event_date, e.entry_hour, e.fans_entered, e.avg_wait_time_minutes
FROM (SELECT DISTINCT * FROM ops_gate_entries) e
JOIN (SELECT DISTINCT * FROM ops_gates) g USING (gate_id)"""

CONCESSION_REVENUE_SQL = """
SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(sum(units_sold) AS BIGINT) AS total_units
FROM (SELECT DISTINCT * FROM ops_concessions) GROUP BY category"""

SPONSOR_REVENUE_SQL = """
SELECT sponsor_id, CAST(sum(amount) AS DECIMAL(38,2)) AS total_sponsorship_revenue, count(*) AS bookings
FROM (SELECT DISTINCT * FROM ops_sponsorship_revenue) GROUP BY sponsor_id"""

INCIDENT_MATRIX_SQL = """
SELECT g.gate_name, i.incident_type, i.severity, count(*) AS incident_count,
       avg(CAST(i.response_time_minutes AS DOUBLE)) AS avg_response_minutes
FROM (SELECT DISTINCT * FROM ops_incidents) i JOIN (SELECT DISTINCT * FROM ops_gates) g USING (gate_id)
GROUP BY g.gate_name, i.incident_type, i.severity"""

EVENT_REVENUE_SQL = """
SELECT t, c, s, CAST(t + c + s AS DECIMAL(38,2)) AS total_event_revenue FROM (
  SELECT (SELECT CAST(sum(gross_revenue) AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM ops_ticket_sales)) AS t,
         (SELECT CAST(sum(revenue) AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM ops_concessions)) AS c,
         (SELECT CAST(sum(amount) AS DECIMAL(38,2)) FROM (SELECT DISTINCT * FROM ops_sponsorship_revenue)) AS s)
""".replace("SELECT t, c, s,", "SELECT t AS total_ticket_revenue, c AS total_concessions_revenue, "
            "s AS total_sponsorship_revenue,")

GATE_HOUR_PROFILE_SQL = "WITH w AS (" + GATE_WAITS_SQL + """)
SELECT gate_name, entry_hour, count(*) AS readings, count(DISTINCT event_date) AS event_dates,
       CAST(sum(fans_entered) AS BIGINT) AS fans, max(avg_wait_time_minutes) AS max_wait,
       avg(CAST(avg_wait_time_minutes AS DOUBLE)) AS avg_wait
FROM w GROUP BY gate_name, entry_hour"""

OPS_ORPHAN_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, CAST(c.{SCHEMAS[child].names[0]} AS BIGINT) AS child_id, "
    f"'{key}' AS key_column, CAST(c.{key} AS BIGINT) AS key_value "
    f"FROM (SELECT DISTINCT * FROM {child}) c "
    f"WHERE NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key})"
    for child, (key, parent, parent_key) in REFERENCES.items())


def _key_audit_sql(table: str) -> str:
    cols = SCHEMAS[table].names
    key = cols[0]
    parts = [f"SELECT '{table}' AS table_name, 'duplicate_key' AS \"check\", '{key}' AS column_name, "
             f"(SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)) AS violations"]
    for c in cols:
        parts.append(f"SELECT '{table}', 'null', '{c}', (SELECT count(*) FROM {table} WHERE {c} IS NULL)")
    for c, limit in TEXT_LIMITS.get(table, {}).items():
        parts.append(f"SELECT '{table}', 'too_long', '{c}', "
                     f"(SELECT count(*) FROM {table} WHERE length({c}) > {limit})")
    return "\nUNION ALL\n".join(parts)


OPS_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_key_audit_sql(t) for t in OPS_TABLES)


def _star_load_sql(table: str) -> str:
    key = SCHEMAS[table].names[0]
    if table in REFERENCES:
        ref_key, parent, parent_key = REFERENCES[table]
        orphan = (f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) c WHERE NOT EXISTS "
                  f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{ref_key}))")
    else:
        orphan = "CAST(0 AS BIGINT)"
    return (f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, "
            f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows_loaded, "
            f"(SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY {key} HAVING count(*) > 1)) AS duplicate_keys, {orphan} AS orphan_rows")


OPS_STAR_LOAD_SQL = "\nUNION ALL\n".join(_star_load_sql(t) for t in OPS_TABLES)

EVENT_OPS_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in [("ticket_revenue", TICKET_REVENUE_SQL), ("gate_waits", GATE_WAITS_SQL),
                      ("concession_revenue", CONCESSION_REVENUE_SQL), ("sponsor_revenue", SPONSOR_REVENUE_SQL),
                      ("incident_matrix", INCIDENT_MATRIX_SQL), ("event_revenue", EVENT_REVENUE_SQL),
                      ("gate_hour_profile", GATE_HOUR_PROFILE_SQL)])

GATE_OVERLOAD_SQL = """
WITH h AS (SELECT gate_id, event_date, entry_hour, sum(fans_entered) AS fans
           FROM (SELECT DISTINCT * FROM ops_gate_entries) GROUP BY ALL),
g AS (SELECT DISTINCT * FROM ops_gates),
r AS (SELECT h.*, count(*) OVER w AS open_hours,
             count(*) FILTER (WHERE fans > g.max_capacity_per_hour) OVER w AS hours_over
      FROM h JOIN g USING (gate_id) WINDOW w AS (PARTITION BY gate_id)
      QUALIFY row_number() OVER (PARTITION BY gate_id ORDER BY fans DESC NULLS LAST, event_date, entry_hour) = 1)
SELECT g.gate_id, g.gate_name, g.max_capacity_per_hour, coalesce(open_hours, 0) AS open_hours,
       coalesce(hours_over, 0) AS hours_over, CAST(fans AS BIGINT) AS peak_fans, event_date AS peak_date,
       entry_hour AS peak_hour,
       CASE WHEN max_capacity_per_hour <> 0 THEN fans * 100.0 / max_capacity_per_hour END AS peak_load_pct
FROM g LEFT JOIN r USING (gate_id)"""

STAFFING_COST_SQL = """
SELECT staffing_id, d.party_name AS department_name, v.party_name AS vendor_name, workers_scheduled, hours_per_worker,
       hourly_rate, CAST(workers_scheduled * hours_per_worker * hourly_rate AS DECIMAL(25,4)) AS total_cost
FROM (SELECT DISTINCT * FROM ops_staffing) s
JOIN (SELECT DISTINCT * FROM ops_parties WHERE party_type = 'department') d ON d.party_id = s.department_id
JOIN (SELECT DISTINCT * FROM ops_parties WHERE party_type = 'vendor') v ON v.party_id = s.vendor_id"""

BUDGET_VARIANCE_SQL = """
WITH b AS (SELECT department_id, coalesce(sum(budgeted_amount), 0) AS budgeted_amount,
                  coalesce(sum(actual_amount), 0) AS actual_amount
           FROM (SELECT DISTINCT * FROM ops_department_budgets) GROUP BY department_id)
SELECT party_name AS department_name, budgeted_amount, actual_amount, actual_amount - budgeted_amount AS variance_amount,
       CASE WHEN budgeted_amount <> 0
            THEN round((actual_amount - budgeted_amount) * 100.0 / budgeted_amount, 2) END AS variance_pct
FROM b JOIN (SELECT DISTINCT * FROM ops_parties WHERE party_type = 'department') ON party_id = department_id"""

EVENT_PROFIT_RUN_SQL = """
WITH f AS (
  SELECT sold_at AS d, gross_revenue AS t, 0 AS c, 0 AS s, 0 AS o, 0 AS l FROM (SELECT DISTINCT * FROM ops_ticket_sales)
  UNION ALL SELECT sold_at, 0, revenue, 0, 0, 0 FROM (SELECT DISTINCT * FROM ops_concessions)
  UNION ALL SELECT booked_at, 0, 0, amount, 0, 0 FROM (SELECT DISTINCT * FROM ops_sponsorship_revenue)
  UNION ALL SELECT event_date, 0, 0, 0, actual_amount, 0 FROM (SELECT DISTINCT * FROM ops_department_budgets)
  UNION ALL SELECT event_date, 0, 0, 0, 0, workers_scheduled * hours_per_worker * hourly_rate
            FROM (SELECT DISTINCT * FROM ops_staffing))
SELECT CAST(date_trunc('month', d) AS DATE) AS month, coalesce(sum(t), 0) AS ticket_revenue,
       coalesce(sum(c), 0) AS concession_revenue, coalesce(sum(s), 0) AS sponsorship_revenue,
       coalesce(sum(t), 0) + coalesce(sum(c), 0) + coalesce(sum(s), 0) AS total_revenue,
       coalesce(sum(o), 0) AS operating_cost, coalesce(sum(l), 0) AS labour_cost,
       coalesce(sum(t), 0) + coalesce(sum(c), 0) + coalesce(sum(s), 0) - coalesce(sum(o), 0) AS net_income
FROM f WHERE d IS NOT NULL GROUP BY ALL"""
