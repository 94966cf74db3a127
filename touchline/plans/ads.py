"""Championship broadcast history: text cleaning, price KPIs, trends and networks.

The export stores dates, prices and audiences as text ("1/15/67",
"4,000,000").  ``clean_ad_history`` types them once; every other query works
on the cleaned rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import clean_number, label_concat, round_even, year_from_text
from touchline.operators.aggregate import distinct_rows
from touchline.operators.ranking import rank_dimension, top_n_per_group
from touchline.sources.store import input_version, publish, read_published
from touchline.sources.tables import read_table, table_path
from touchline.session import work_dir


def clean_ad_history(raw: DataFrame) -> DataFrame:
    """Typed rows: year from the date text, ad cost, viewers and attendance from grouped digits."""
    cost = clean_number("cost_per_30s_ad")
    return distinct_rows(raw).select(
        "event", "game", year_from_text("game_date").alias("year"), "winning_team", "network",
        cost.alias("ad_cost"), (cost / F.lit(1000.0)).alias("ad_cost_k"),
        (clean_number("average_us_viewers") / F.lit(1e6)).alias("viewers_m"),
        F.col("household_rating").alias("rating"), clean_number("attendance").alias("attendance"))


def ad_history(spark: SparkSession, base: str) -> DataFrame:
    return clean_ad_history(read_table(spark, base, "ad_broadcasts"))


def ad_history_clean(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Parse the exported history into a typed table, written once per input version."""
    root = root or f"{work_dir(spark)}/ads"
    version = input_version(spark, [table_path(base, "ad_broadcasts")])
    publish(ad_history(spark, base), root, "ad_history", version)
    return read_published(spark, root, "ad_history", version)


def ad_price_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per series: games, lowest and highest cost (not first and last), means, peaks."""
    h = ad_history(spark, base)
    # Cost of the earliest and latest year; ties within a year go to the first game text.
    per_year = (h.where(F.col("year").isNotNull()).groupBy("event", "year")
                .agg(F.min_by("ad_cost", F.col("game")).alias("year_cost")))
    ends = per_year.groupBy("event").agg(F.min_by("year_cost", F.col("year")).alias("first_year_cost"),
                                         F.max_by("year_cost", F.col("year")).alias("last_year_cost"))
    kpis = h.groupBy("event").agg(
        F.count(F.lit(1)).alias("games"), F.min("ad_cost").alias("min_cost"), F.max("ad_cost").alias("max_cost"),
        F.avg("ad_cost").alias("avg_cost"), F.max("viewers_m").alias("max_viewers_m"),
        F.avg("viewers_m").alias("avg_viewers_m"), F.avg("attendance").alias("avg_attendance"))
    return kpis.join(ends, "event", "left").select(
        "event", "games", "min_cost", "max_cost", "avg_cost", "first_year_cost", "last_year_cost",
        "max_viewers_m", "avg_viewers_m", "avg_attendance")


def ad_top_costs(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The most expensive broadcasts of each series, ranked."""
    h = ad_history(spark, base).where(F.col("ad_cost").isNotNull())
    top = top_n_per_group(h, ["event"], [("ad_cost", True), ("year", True), ("game", False)], n)
    return top.select("event", F.col("rank").cast("int").alias("rank"), "game", "year", "winning_team",
                      "network", "ad_cost_k", "viewers_m")


def ad_network_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean ad cost in thousands per network, shared broadcasts left out, highest first."""
    h = ad_history(spark, base).where(F.col("network").isNotNull() & ~F.col("network").contains("/"))
    means = h.groupBy("network").agg(F.count(F.lit(1)).alias("games"),
                                     round_even(F.avg("ad_cost_k"), 1).alias("avg_cost_k"))
    return rank_dimension(means, [("avg_cost_k", True), ("network", False)])


def ad_standout_games(spark: SparkSession, base: str) -> DataFrame:
    """Broadcasts with an ad cost above 4,000 thousand or an audience above 110 million."""
    h = ad_history(spark, base)
    hit = F.coalesce(F.col("ad_cost_k") > 4000, F.lit(False)) | F.coalesce(F.col("viewers_m") > 110, F.lit(False))
    return h.where(hit).select("event", "game", "year", "ad_cost_k", "viewers_m",
                               label_concat("game", "year").alias("label"))


# ------------------------------------------------------- reference SQL (DuckDB)


def _num_sql(col: str) -> str:
    return f"TRY_CAST(nullif(trim(replace({col}, ',', '')), '') AS BIGINT)"


AD_HISTORY_CTE_SQL = """
h AS (
  SELECT event, game,
         CASE WHEN TRY_CAST(trim(split_part(game_date, '/', -1)) AS INTEGER) < 100
              THEN TRY_CAST(trim(split_part(game_date, '/', -1)) AS INTEGER) + 1900
              ELSE TRY_CAST(trim(split_part(game_date, '/', -1)) AS INTEGER) END AS year,
         winning_team, network,
         """ + _num_sql("cost_per_30s_ad") + """ AS ad_cost,
         """ + _num_sql("cost_per_30s_ad") + """ / 1000.0 AS ad_cost_k,
         """ + _num_sql("average_us_viewers") + """ / 1e6 AS viewers_m,
         household_rating AS rating,
         """ + _num_sql("attendance") + """ AS attendance
  FROM (SELECT DISTINCT * FROM ad_broadcasts)
)"""

AD_HISTORY_CLEAN_SQL = "WITH " + AD_HISTORY_CTE_SQL + "\nSELECT * FROM h"

AD_PRICE_KPIS_SQL = "WITH " + AD_HISTORY_CTE_SQL + """,
py AS (SELECT event, year, arg_min_null(ad_cost, game) AS year_cost FROM h WHERE year IS NOT NULL GROUP BY event, year),
ends AS (SELECT event, arg_min_null(year_cost, year) AS first_year_cost, arg_max_null(year_cost, year) AS last_year_cost
         FROM py GROUP BY event)
SELECT event, count(*) AS games, min(ad_cost) AS min_cost, max(ad_cost) AS max_cost, avg(ad_cost) AS avg_cost,
       any_value(first_year_cost) AS first_year_cost, any_value(last_year_cost) AS last_year_cost,
       max(viewers_m) AS max_viewers_m, avg(viewers_m) AS avg_viewers_m, avg(attendance) AS avg_attendance
FROM h LEFT JOIN ends USING (event) GROUP BY event"""

AD_TOP_COSTS_SQL = "WITH " + AD_HISTORY_CTE_SQL + """
SELECT event, CAST(row_number() OVER (PARTITION BY event ORDER BY ad_cost DESC, year DESC NULLS LAST, game)
                   AS INTEGER) AS rank,
       game, year, winning_team, network, ad_cost_k, viewers_m
FROM h WHERE ad_cost IS NOT NULL QUALIFY rank <= 10"""

AD_NETWORK_MEANS_SQL = "WITH " + AD_HISTORY_CTE_SQL + """,
m AS (SELECT network, count(*) AS games, round_even(avg(ad_cost_k) * 10.0, 0) / 10.0 AS avg_cost_k
      FROM h WHERE network IS NOT NULL AND NOT contains(network, '/') GROUP BY network)
SELECT network, games, avg_cost_k,
       CAST(row_number() OVER (ORDER BY avg_cost_k DESC NULLS LAST, network) AS INTEGER) AS rank FROM m"""

AD_STANDOUT_GAMES_SQL = "WITH " + AD_HISTORY_CTE_SQL + """
SELECT event, game, year, ad_cost_k, viewers_m, game || ' (' || year || ')' AS label
FROM h WHERE coalesce(ad_cost_k > 4000, false) OR coalesce(viewers_m > 110, false)"""
