"""Stream sinks and jobs on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.streaming.match_totals import latest_deliveries, player_totals, start_player_totals
from touchline.streaming.sinks import batch_writer, committed_batches, fold_latest, merge_log

ROWS = ("player_id long, match_id long, ingested_at timestamp_ntz, minutes_played long, goals long, "
        "market_value_eur long, assists long")
DAY = dt.datetime(2026, 3, 1)


def hours(n: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=n)


def test_corrections_repeats_and_late_rows_over_a_restart(spark, tmp_path):
    landed = [
        [(1, 10, hours(1), 90, 2, 5, 0), (1, 11, hours(1), 90, 1, 5, None), (2, 10, hours(1), None, None, None, None)],
        [(1, 10, hours(3), 80, 1, 5, 1), (1, 10, hours(3), 80, 1, 5, 1)],      # a correction, delivered twice
        [(1, 10, hours(2), 90, 9, 5, 9), (1, 11, hours(1), 90, None, 5, 3)],   # late, and tied with fewer goals
    ]
    for n, rows in enumerate(landed):
        spark.createDataFrame(rows, ROWS).write.parquet(str(tmp_path / "in" / str(n)))
        stream = spark.readStream.schema(ROWS).parquet(str(tmp_path / "in" / "*"))
        query = start_player_totals(stream, str(tmp_path / "out"), str(tmp_path / "state"))
        query.processAllAvailable()
        query.stop()
        totals = sorted(map(tuple, player_totals(spark, str(tmp_path / "out")).collect()))
    assert totals == [(1, 2, 2, 1, 170, hours(3)), (2, 1, 0, 0, 0, hours(1))]


def test_totals_before_the_first_batch_are_empty(spark, tmp_path):
    assert player_totals(spark, str(tmp_path)).count() == 0


def test_a_replayed_batch_is_logged_once(spark, tmp_path):
    write = batch_writer(str(tmp_path), "log")
    write(spark.range(3), 0)
    write(spark.range(5), 0)
    assert spark.read.parquet(*committed_batches(spark, str(tmp_path), "log").values()).count() == 3


def test_a_merge_reads_only_new_batches_and_stops_where_told(spark, tmp_path):
    root, seen = str(tmp_path), []

    def fold(log):
        seen.append(log.count())
        return fold_latest(log, ["id"])

    write = batch_writer(root, "log")
    for n in range(4):
        write(spark.range(100).select((F.col("id") % 10).alias("id"), F.lit(n).alias("value")), n)
        if n == 1:
            assert merge_log(spark, root, "log", fold, upto=0).select("value").distinct().collect() == [(0,)]
    assert merge_log(spark, root, "log", fold).select("value").distinct().collect() == [(3,)]
    assert merge_log(spark, root, "log", fold).count() == 10
    assert seen == [100, 310]


def test_merging_in_steps_equals_merging_at_once(spark):
    rows = spark.createDataFrame([(p % 3, m % 4, hours(p * m % 7), p, m, None if m % 2 else 1, p) for p in range(9)
                                  for m in range(9)], ROWS)
    deliveries = rows.select("player_id", "match_id", F.struct("ingested_at", "minutes_played", "goals").alias("delivery"))
    first, rest = deliveries.where("delivery.goals < 4"), deliveries.where("delivery.goals >= 4")
    steps = latest_deliveries(latest_deliveries(first).unionByName(rest))
    assert sorted(steps.collect()) == sorted(latest_deliveries(deliveries).collect())
