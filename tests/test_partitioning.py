"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from touchline.plans import players as P
from touchline.plans import profiling as PR


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("fn", [P.team_best_player, P.player_value_scores, PR.describe_numeric],
                         ids=["team_best_player", "player_value_scores", "describe_numeric"])
def test_same_rows_under_other_shuffle_partitions(spark, sf001, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(fn(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(fn(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b and a
