"""Delivered match rows: declared-schema load, validation with quarantine, and
one published current row per player and match.

Validation is a column expression evaluated where the rows are read; the
current row per key is chosen in ranges of player and match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans.players import by_player_and_match, current_match_rows
from touchline.sources.store import input_version, publish, read_published
from touchline.sources.tables import read_table, table_path
from touchline.session import work_dir

PUBLISHED_COLUMNS = ["player_id", "match_id", "match_date", "ingested_at", "player_name", "team", "position",
                     "goals", "minutes_played", "market_value_eur"]


def rejection_reason() -> Column:
    """Why a delivered row is rejected (NULL when it is accepted)."""
    minutes, pa, sp = F.col("minutes_played"), F.col("pass_accuracy"), F.col("save_percentage")
    return (F.when(F.col("player_id").isNull(), F.lit("missing player_id"))
            .when(F.col("match_id").isNull(), F.lit("missing match_id"))
            .when(F.col("match_date").isNull(), F.lit("missing match_date"))
            .when((minutes < 0) | (minutes > 130), F.lit("minutes_played outside 0..130"))
            .when((pa < 0) | (pa > 1), F.lit("pass_accuracy outside 0..1"))
            .when((sp < 0) | (sp > 1), F.lit("save_percentage outside 0..1")))


def validate(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reject_reason", rejection_reason())


def current_accepted(validated: DataFrame) -> DataFrame:
    """Accepted rows, exact repeats once, the latest delivery per (player_id, match_id)."""
    accepted = validated.where(F.col("reject_reason").isNull()).drop("reject_reason")
    # Latest delivery wins; the raw values are kept as delivered (no cleaning).
    return current_match_rows(by_player_and_match(accepted), clean=False)


def accepted_current_rows(spark: SparkSession, base: str) -> DataFrame:
    return current_accepted(validate(read_table(spark, base, "player_match_stats")))


def match_stats_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Ingest job: quarantine rejected rows with their reason and publish the current match table.

    Both tables are written once per input version, so a rerun or a restart
    after a stop publishes the same rows without duplicates.
    """
    root = root or f"{work_dir(spark)}/match_stats"
    version = input_version(spark, [table_path(base, "player_match_stats")])
    validated = validate(read_table(spark, base, "player_match_stats"))
    publish(validated.where(F.col("reject_reason").isNotNull()), root, "quarantine", version)
    publish(current_accepted(validated), root, "current", version)
    return read_published(spark, root, "current", version).select(*PUBLISHED_COLUMNS)


MATCH_STATS_INGEST_SQL = """
WITH v AS (
  SELECT * FROM (SELECT DISTINCT * FROM player_match_stats)
  WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND match_date IS NOT NULL
    AND NOT coalesce(minutes_played < 0 OR minutes_played > 130, false)
    AND NOT coalesce(pass_accuracy < 0 OR pass_accuracy > 1, false)
    AND NOT coalesce(save_percentage < 0 OR save_percentage > 1, false))
SELECT """ + ", ".join(PUBLISHED_COLUMNS) + """ FROM v
QUALIFY row_number() OVER (PARTITION BY player_id, match_id ORDER BY ingested_at DESC NULLS LAST,
        minutes_played DESC NULLS LAST, goals DESC NULLS LAST, market_value_eur DESC NULLS LAST,
        assists DESC NULLS LAST) = 1"""
