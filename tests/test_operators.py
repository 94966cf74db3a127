"""Small operators and column functions on rows built here, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import money_label, percent_label, round_even, row_mean, safe_ratio
from touchline.operators.aggregate import spec_rollup, table_scalar
from touchline.operators.models import RandomForestRegressor, coefficients_frame, fit_forest, fit_linear
from touchline.operators.quality import exact_quantiles, key_audit, null_profile, orphan_rows
from touchline.operators.ranking import best_per_group, preview_rows, top_n_per_group


def test_round_even_matches_pandas(spark):
    import pandas as pd
    vals = [0.125, 0.135, 1.015, 2.5, -2.5, 1234.5678, None]
    got = [r.v for r in spark.createDataFrame([(v,) for v in vals], "x double")
           .select(round_even("x", 2).alias("v")).collect()]
    want = [None if v is None else round(v, 2) for v in pd.Series(vals, dtype="float64").round(2).tolist()]
    assert [None if g is None else round(g, 10) for g in got] == [None if w != w else w for w in want]


def test_ratios_and_row_mean(spark):
    df = spark.createDataFrame([(1.0, 0.0, None), (3.0, 2.0, 5.0), (None, None, None)], "a double, b double, c double")
    rows = df.select(safe_ratio("a", "b").alias("r"), row_mean(["a", "b", "c"]).alias("m")).collect()
    assert [r.r for r in rows] == [0.0, 1.5, 0.0]
    assert [r.m for r in rows] == [0.5, 10.0 / 3, None]


def test_labels(spark):
    df = spark.createDataFrame([(1234567.0, 0.7456), (45600.0, 0.0), (7.0, 1.0)], "v double, p double")
    rows = df.select(money_label("v").alias("m"), percent_label("p").alias("p")).collect()
    assert [r.m for r in rows] == ["$1.23M", "$46K", "$7"]
    assert [r.p for r in rows] == ["74.6%", "0.0%", "100.0%"]


def test_first_non_null_follows_order_not_storage(spark):
    df = spark.createDataFrame([(1, 3, "c"), (1, 1, None), (1, 2, "b"), (2, 1, None)], "k int, o int, v string")
    out = {r.k: r.v for r in spark_rollup(df).collect()}
    assert out == {1: "b", 2: None}


def spark_rollup(df):
    return spec_rollup(df.repartition(3), ["k"], order=F.col("o"), firsts=["v"])


def test_best_and_top_n_ties_by_key(spark):
    df = spark.createDataFrame([("A", 1, 5.0), ("A", 2, 5.0), ("A", 3, 4.0), ("B", 4, None), ("B", 5, 1.0)],
                               "g string, id int, s double")
    best = {r.g: r.id for r in best_per_group(df, ["g"], [("s", True), ("id", False)]).collect()}
    assert best == {"A": 1, "B": 5}
    top = [(r.g, r.id, r["rank"]) for r in top_n_per_group(df, ["g"], [("s", True), ("id", False)], 2)
           .orderBy("g", "rank").collect()]
    assert top == [("A", 1, 1), ("A", 2, 2), ("B", 5, 1), ("B", 4, 2)]
    assert [r.id for r in preview_rows(df, [F.desc("id")], 2).collect()] == [5, 4]


def test_table_scalar(spark):
    df = spark.range(10)
    assert df.select((table_scalar(df, F.max("id")) - F.col("id")).alias("x")).agg(F.sum("x")).first()[0] == 45


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    vals = [3.0, 1.0, 2.0, 2.0, 10.0, None, 7.5]
    df = spark.createDataFrame([(v, float(i)) for i, v in enumerate(vals)], "a double, b double").repartition(4)
    got = {r.column_name: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75]).collect()}
    a = np.array([v for v in vals if v is not None])
    assert np.allclose(got["a"], np.quantile(a, [0.25, 0.5, 0.75]))
    assert np.allclose(got["b"], np.quantile(np.arange(7.0), [0.25, 0.5, 0.75]))


def test_key_audit_and_orphans(spark):
    # made-up rows: a duplicate key, a NULL, an over-long name and an orphan gate
    gates = spark.createDataFrame([(1, "Gate A"), (1, "Gate A"), (2, None), (3, "x" * 25)], "gate_id long, gate_name string")
    audit = {(r.check, r.column_name): r.violations for r in key_audit(gates, "g", {"gate_name": 20}).collect()}
    assert audit == {("duplicate_key", "gate_id"): 1, ("null", "gate_id"): 0, ("null", "gate_name"): 1,
                     ("too_long", "gate_name"): 1}
    facts = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "entry_id long, gate_id long")
    found = sorted((r.child_id, r.key_value) for r in orphan_rows(facts, "f", "entry_id", "gate_id", gates, "gate_id").collect())
    assert found == [(11, 9), (12, None)]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), None, ""), (1.0, 2, "x")], "a double, b int, c string")
    got = {r.column_name: (r.null_count, r.null_pct) for r in null_profile(df).collect()}
    assert got == {"a": (1, 50.0), "b": (1, 50.0), "c": (0, 0.0)}
    assert {r.column_name for r in null_profile(df, nonzero_only=True).collect()} == {"a", "b"}


def test_coefficients_carry_their_names_and_recover_the_line(spark):
    # Made-up points on y = 3 + 2a - 5b.
    rows = [(float(a), float(b), 3.0 + 2 * a - 5 * b) for a in range(6) for b in range(4)]
    model = fit_linear(spark.createDataFrame(rows, "a double, b double, y double"), ["a", "b"], "y")
    found = {r.term: r.coefficient for r in coefficients_frame(spark, model, ["a", "b"]).collect()}
    assert found.pop("a") == pytest.approx(2) and found.pop("b") == pytest.approx(-5)
    assert list(found.values()) == [pytest.approx(3)]


def test_forest_trains_on_no_more_partitions_than_tasks_run_at_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, rows: seen.append((rows.rdd.getNumPartitions(), rows.count())))
    most = spark.sparkContext.defaultParallelism
    fit_forest(spark.range(500).selectExpr("id / 7 AS a", "id * 2.0D AS y").repartition(5 * most), ["a"], "y")
    assert seen == [(most, 500)]
