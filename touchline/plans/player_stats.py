"""Statistical checks on players and teams: correlations, trend lines, shape
of the value distribution, densities and collinearity of team features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ranking import rank_dimension
from touchline.operators.stats import (
    corr_long, histogram, kernel_density, least_squares_lines, sample_skewness, target_corr, variance_inflation,
)
from touchline.plans import players as P

TEAM_CORR_COLUMNS = P.TEAM_TOTAL_STATS + ["avg_pass_accuracy", "avg_save_percentage"]


def corr_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of the 32 numeric team-total columns, long form, pairwise deletion."""
    return corr_long(P.team_totals(spark, base), TEAM_CORR_COLUMNS)


DEFAULT_TREND_PAIRS = [("goals", "market_value_eur"), ("player_rating", "market_value_eur"),
                       ("age", "market_value_eur")]


def trend_lines(spark: SparkSession, base: str, pairs: Sequence[tuple[str, str]] | None = None,
                table: DataFrame | None = None) -> DataFrame:
    """Slope, intercept and r² of y on x for each pair (players by default)."""
    df = table if table is not None else P.player_rollup(spark, base)
    return least_squares_lines(df, pairs or DEFAULT_TREND_PAIRS)


def density_curve(spark: SparkSession, base: str, column: str = "player_rating", points: int = 200) -> DataFrame:
    """Gaussian kernel density of one player column on an even grid."""
    return kernel_density(P.player_rollup(spark, base), column, points)


def market_value_shape(spark: SparkSession, base: str, bins: int = 40) -> DataFrame:
    """Skewness and histograms of market value and of ln(1 + value)."""
    p = P.player_rollup(spark, base).where(F.col("market_value_eur").isNotNull())
    parts = []
    for series, expr in (("raw", F.col("market_value_eur").cast("double")),
                         ("log", F.log1p(F.col("market_value_eur").cast("double")))):
        vals = p.select(expr.alias("v"))
        shape = vals.agg(F.struct(F.count("v").alias("n"), sample_skewness(F.col("v")).alias("sk"))).scalar()
        parts.append(histogram(vals, "v", bins).select(
            F.lit(series).alias("series"), F.col("bin").cast("int"), "lower", "upper", "count",
            shape["n"].alias("n"), shape["sk"].alias("skewness")))
    return parts[0].unionByName(parts[1])


# ------------------------------------------------------------- team features

TEAM_RATE_FEATURES = P.TEAM_TOTAL_STATS + ["avg_pass_accuracy", "avg_save_percentage"]
VIF_FEATURES = ["shots", "key_passes", "successful_dribbles", "successful_passes", "expected_assists_xa",
                "expected_goals_xg", "goals", "assists", "avg_pass_accuracy", "avg_save_percentage", "red_cards"]


def ranked_target_corr(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    r = target_corr(df, features, target).withColumn("abs_r", F.abs("r"))
    return rank_dimension(r, [("abs_r", True), ("feature", False)])


def target_corr_from(rates: DataFrame) -> DataFrame:
    return ranked_target_corr(rates, TEAM_RATE_FEATURES, "avg_market_value_eur").select(
        "feature", "r", "abs_r", "rank")


def team_value_target_corr(spark: SparkSession, base: str) -> DataFrame:
    """Team rate features ranked by |r| with mean team market value."""
    return target_corr_from(P.team_rates(spark, base))


def team_redundant_pairs(spark: SparkSession, base: str, top: int = 13, threshold: float = 0.85) -> DataFrame:
    """Among the strongest correlates of team value, pairs with |r| above the threshold."""
    return redundant_pairs_from(P.team_rates(spark, base), top, threshold)


def redundant_pairs_from(rates: DataFrame, top: int = 13, threshold: float = 0.85) -> DataFrame:
    spark = rates.sparkSession
    ranked = ranked_target_corr(rates, TEAM_RATE_FEATURES, "avg_market_value_eur")
    # Thirteen feature names reach the driver to build the pair list.
    names = [r.feature for r in ranked.where(F.col("rank") <= top).orderBy("rank").collect()]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    empty = T.StructType([T.StructField("feature_a", T.StringType()), T.StructField("feature_b", T.StringType()),
                          T.StructField("r", T.DoubleType())])
    if not pairs:
        return spark.createDataFrame([], empty)
    long = corr_long(rates, names, pairs=pairs)
    order = {n: i for i, n in enumerate(names)}
    better = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (long.where((better[F.col("col_a")] < better[F.col("col_b")]) & (F.abs("r") > threshold))
            .select(F.col("col_a").alias("feature_a"), F.col("col_b").alias("feature_b"), "r"))


def team_vif(spark: SparkSession, base: str, features: Sequence[str] = tuple(VIF_FEATURES)) -> DataFrame:
    """Variance inflation factor of each chosen team feature (+inf when collinear)."""
    return vif_from(P.team_rates(spark, base), features)


def vif_from(rates: DataFrame, features: Sequence[str] = tuple(VIF_FEATURES)) -> DataFrame:
    rows = variance_inflation(rates, list(features))
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("vif", T.DoubleType())])
    return rates.sparkSession.createDataFrame(rows, schema)


def team_confound_check(spark: SparkSession, base: str) -> DataFrame:
    """Team sums track playing time: correlations of total minutes, shots and passes."""
    sums = (P.read_current_match_rows(spark, base).where(F.col("team").isNotNull()).groupBy("team")
            .agg(F.sum("minutes_played").alias("total_minutes"), F.sum("shots").alias("shots_sum"),
                 F.sum("total_passes").alias("passes_sum")))
    return corr_long(sums, ["total_minutes", "shots_sum", "passes_sum"])


# ---------------------------------------------------------- player features

PLAYER_CORR_CANDIDATES = [
    "goals_p90", "assists_p90", "xg_p90", "xa_p90", "shots_p90", "shots_on_target_p90", "key_passes_p90",
    "successful_dribbles_p90", "pass_accuracy", "tackles_p90", "interceptions_p90", "clearances_p90",
    "blocks_p90", "recoveries_p90", "distance_covered_km", "stamina_score", "age", "matches_played",
    "minutes_played", "player_rating", "performance_score", "creativity_score", "consistency_score",
    "clutch_performance_score",
]


def player_feature_corr(spark: SparkSession, base: str) -> DataFrame:
    """Raw player features ranked by |r| with log market value (derived scores excluded)."""
    p = P.players_with_rates(spark, base).withColumn(
        "log_market_value", F.log1p(F.col("market_value_eur").cast("double")))
    r = ranked_target_corr(p, PLAYER_CORR_CANDIDATES, "log_market_value")
    return r.select("feature", "r", "rank")


def score_rating_corr(spark: SparkSession, base: str) -> DataFrame:
    """Correlation matrix of the value score with the supplied rating and performance score."""
    return corr_long(P.scored_players(spark, base), ["value_score", "player_rating", "performance_score"])


# ------------------------------------------------------- reference SQL (DuckDB)


def corr_long_sql(cols: Sequence[str], source: str, pairs: Sequence[tuple[str, str]] | None = None) -> str:
    """SQL of ``corr_long``: guarded pairwise correlations, each unordered pair once."""
    cols = list(cols)
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    sel, rows = [], []
    for k, (a, b) in enumerate(pairs):
        ya, xb = f"CAST({b} AS DOUBLE)", f"CAST({a} AS DOUBLE)"
        sel.append(f"CASE WHEN regr_count({ya}, {xb}) >= 2 AND regr_sxx({ya}, {xb}) > 0 AND "
                   f"regr_syy({ya}, {xb}) > 0 THEN greatest(-1.0, least(1.0, regr_sxy({ya}, {xb}) / "
                   f"sqrt(regr_sxx({ya}, {xb}) * regr_syy({ya}, {xb})))) END AS r{k}")
        val = f"CASE WHEN r{k} IS NULL THEN NULL ELSE 1.0 END" if a == b else f"r{k}"
        rows.append(f"('{a}', '{b}', {val})")
        if a != b:
            rows.append(f"('{b}', '{a}', r{k})")
    return (f"SELECT v.col_a, v.col_b, v.r FROM (SELECT {', '.join(sel)} FROM {source}) s, "
            f"LATERAL (VALUES {', '.join(rows)}) v(col_a, col_b, r)")


CORR_MATRIX_SQL = ("WITH " + P.CURRENT_ROWS_SQL + ", tt AS (" + P.TEAM_TOTALS_BODY_SQL + ")\n"
                   + corr_long_sql(TEAM_CORR_COLUMNS, "tt"))

TEAM_CONFOUND_CHECK_SQL = "WITH " + P.CURRENT_ROWS_SQL + """,
sums AS (SELECT team, sum(minutes_played) AS total_minutes, sum(shots) AS shots_sum,
                sum(total_passes) AS passes_sum FROM cur WHERE team IS NOT NULL GROUP BY team)
""" + corr_long_sql(["total_minutes", "shots_sum", "passes_sum"], "sums")

SCORE_RATING_CORR_SQL = "WITH " + P.SCORED_PLAYERS_CTE_SQL + "\n" + corr_long_sql(
    ["value_score", "player_rating", "performance_score"], "scored")


def _trend_sql(x: str, y: str, source: str) -> str:
    xs, ys = f"CAST({x} AS DOUBLE)", f"CAST({y} AS DOUBLE)"
    ok = f"regr_count({ys}, {xs}) >= 2 AND regr_sxx({ys}, {xs}) > 0"
    return (f"SELECT '{x}' AS x, '{y}' AS y, regr_count({ys}, {xs}) AS n, "
            f"CASE WHEN {ok} THEN regr_sxy({ys}, {xs}) / regr_sxx({ys}, {xs}) END AS slope, "
            f"CASE WHEN {ok} THEN regr_avgy({ys}, {xs}) - regr_sxy({ys}, {xs}) / regr_sxx({ys}, {xs}) "
            f"* regr_avgx({ys}, {xs}) END AS intercept, "
            f"CASE WHEN {ok} AND regr_syy({ys}, {xs}) > 0 THEN power(least(1.0, greatest(-1.0, "
            f"regr_sxy({ys}, {xs}) / sqrt(regr_sxx({ys}, {xs}) * regr_syy({ys}, {xs})))), 2) END AS r2 "
            f"FROM {source}")


TREND_LINES_SQL = "WITH " + P.PLAYER_ROLLUP_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    _trend_sql(x, y, "players") for x, y in DEFAULT_TREND_PAIRS)


def _ranked_target_sql(features: Sequence[str], target: str, source: str) -> str:
    pairs = [(f, target) for f in features]
    return (f"WITH c AS ({corr_long_sql([], source, pairs)}), t AS (SELECT col_a AS feature, r, abs(r) AS abs_r "
            f"FROM c WHERE col_b = '{target}') SELECT feature, r, abs_r, CAST(row_number() OVER "
            f"(ORDER BY abs_r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM t")


TEAM_RATES_CTE_SQL = P.CURRENT_ROWS_SQL + ", tr AS (" + P.TEAM_RATES_BODY_SQL + ")"

TEAM_VALUE_TARGET_CORR_SQL = ("WITH " + TEAM_RATES_CTE_SQL + "\nSELECT * FROM ("
                              + _ranked_target_sql(TEAM_RATE_FEATURES, "avg_market_value_eur", "tr") + ")")

PLAYER_FEATURE_CORR_SQL = ("WITH " + P.PLAYER_ROLLUP_CTE_SQL + ", lp AS (SELECT *, ln(1 + market_value_eur) "
                           "AS log_market_value FROM rated)\nSELECT feature, r, rank FROM ("
                           + _ranked_target_sql(PLAYER_CORR_CANDIDATES, "log_market_value", "lp") + ")")

MARKET_VALUE_SHAPE_SQL = "WITH " + P.PLAYER_ROLLUP_CTE_SQL + """,
vals AS (SELECT 'raw' AS series, CAST(market_value_eur AS DOUBLE) AS v FROM players WHERE market_value_eur IS NOT NULL
         UNION ALL
         SELECT 'log', ln(1 + CAST(market_value_eur AS DOUBLE)) FROM players WHERE market_value_eur IS NOT NULL),
st AS (SELECT series, count(v) AS n, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 40.0 AS w,
              CASE WHEN count(v) >= 3 AND stddev_pop(v) > 0 THEN skewness(v) END AS skewness
       FROM vals GROUP BY series),
b AS (SELECT series, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((v - lo) / w) AS INTEGER) + 1, 40) END AS bin
      FROM vals JOIN st USING (series)),
c AS (SELECT series, bin, count(*) AS count FROM b GROUP BY series, bin),
g AS (SELECT series, CAST(range AS INTEGER) AS bin FROM st, range(1, 41))
SELECT g.series, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.count, 0) AS count,
       n, skewness
FROM g JOIN st USING (series) LEFT JOIN c USING (series, bin)"""

DENSITY_CURVE_SQL = "WITH " + P.PLAYER_ROLLUP_CTE_SQL + """,
vals AS (SELECT player_rating AS v FROM players WHERE player_rating IS NOT NULL),
st AS (SELECT count(v) AS n, stddev_samp(v) * pow(count(v), -0.2) AS h, min(v) AS lo, max(v) AS hi FROM vals),
grid AS (SELECT CAST(range AS INTEGER) AS point_index, (lo - 3 * h) + range * ((hi + 3 * h - (lo - 3 * h)) / 199.0) AS x,
                h FROM st, range(0, 200) WHERE n >= 2 AND h > 0)
SELECT point_index, x, avg(exp(-pow((x - v) / h, 2) / 2.0) / (h * sqrt(2 * pi()))) AS density
FROM grid, vals GROUP BY point_index, x"""

TEAM_REDUNDANT_PAIRS_SQL = "WITH " + TEAM_RATES_CTE_SQL + """,
ranked AS (""" + _ranked_target_sql(TEAM_RATE_FEATURES, "avg_market_value_eur", "tr") + """),
top AS (SELECT feature, rank FROM ranked WHERE rank <= 13),
long AS (UNPIVOT tr ON """ + ", ".join(TEAM_RATE_FEATURES) + """ INTO NAME feature VALUE v),
pairs AS (SELECT a.feature AS feature_a, b.feature AS feature_b, a.team, a.v AS va, b.v AS vb
          FROM long a JOIN long b ON a.team = b.team
          JOIN top ta ON ta.feature = a.feature JOIN top tb ON tb.feature = b.feature
          WHERE ta.rank < tb.rank),
r AS (SELECT feature_a, feature_b,
        CASE WHEN regr_count(vb, va) >= 2 AND regr_sxx(vb, va) > 0 AND regr_syy(vb, va) > 0
             THEN greatest(-1.0, least(1.0, regr_sxy(vb, va) / sqrt(regr_sxx(vb, va) * regr_syy(vb, va)))) END AS r
      FROM pairs GROUP BY feature_a, feature_b)
SELECT feature_a, feature_b, r FROM r WHERE abs(r) > 0.85"""
