"""Player valuation models: features, a repeatable split, linear and forest
models of log market value, projections, value gaps and the published report.

The player feature table is materialised once per run; each model is fitted
once per input version and saved, and every later query scores with the
saved model instead of refitting it.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.regression import LinearRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import band_factor, label_concat, nullable_ratio
from touchline.operators.models import (
    coefficients_frame, fit_forest, fit_linear, holdout_flag, predict, regression_metrics, saved_or_fit,
)
from touchline.operators.ranking import rank_dimension, top_k, top_n_per_group
from touchline.plans import players as P
from touchline.sources.store import input_version, materialize, publish, read_published, written_once
from touchline.sources.tables import read_table, table_path
from touchline.session import work_dir

NUMERIC_FEATURES = ["goals_p90", "assists_p90", "xg_p90", "xa_p90", "shots_on_target_p90", "key_passes_p90",
                    "pass_accuracy", "player_rating", "performance_score", "age", "matches_played"]
# Position indicators; Defender (and any other text) is the baseline.
POSITION_LEVELS = {"pos_forward": "Forward", "pos_goalkeeper": "Goalkeeper", "pos_midfielder": "Midfielder"}
FEATURES = NUMERIC_FEATURES + list(POSITION_LEVELS)
TARGET = "log_market_value"
SEED = 42


IDENTITY = ["player_name", "team", "position", "market_value_eur"]


def value_features(players: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready rows: log target, eleven numeric features, three position indicators.

    ``carry`` names player columns kept beside the features.
    """
    cols = [F.col("player_id"), *[F.col(c) for c in carry],
            F.log1p(F.col("market_value_eur").cast("double")).alias(TARGET),
            *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
            *[F.coalesce(F.col("position") == lvl, F.lit(False)).cast("int").alias(n)
              for n, lvl in POSITION_LEVELS.items()]]
    feats = players.select(*cols)
    complete = F.col(TARGET).isNotNull()
    for c in NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull()
    return feats.withColumn("is_complete", complete)


def player_value_features(spark: SparkSession, base: str) -> DataFrame:
    """Log market value target and features of every player."""
    return value_features(P.players_with_rates(spark, base))


def player_holdout_split(spark: SparkSession, base: str) -> DataFrame:
    """Repeatable 80/20 split of players (seed 42), a function of the player id only."""
    ids = read_table(spark, base, "player_match_stats").select("player_id").distinct()
    return ids.select("player_id", holdout_flag("player_id", SEED).alias("is_holdout"))


class Valuation:
    """One valuation run over a folder of tables: shared features, saved models.

    ``players`` is the player table with rates to model; by default that of all current match rows.
    ``label`` keeps tables and models of another player table apart.
    """

    def __init__(self, spark: SparkSession, base: str, root: str | None = None,
                 trees: int = 300, depth: int = 8, seed: int = SEED, players: DataFrame | None = None, label: str = ""):
        self.spark, self.base = spark, base
        self.trees, self.depth, self.seed = trees, depth, seed
        self.root = root or f"{work_dir(spark)}/valuation"
        # The version covers the input files and the feature layout, so a
        # changed feature list never reuses tables or models of an older one.
        layout = hashlib.sha256(",".join(FEATURES + IDENTITY).encode()).hexdigest()[:8]
        self.version = input_version(spark, [table_path(base, "player_match_stats")]) + "-" + layout + label
        rated = P.players_with_rates(spark, base) if players is None else players
        feats = value_features(rated, tuple(IDENTITY)).withColumn("is_holdout", holdout_flag("player_id", SEED))
        # Written once per input version: every valuation query of the same
        # exports shares one feature table (and the models fitted on it), and
        # the identity it carries spares each query a new pass over the match rows.
        publish(feats, f"{self.root}/tables", "player_features", self.version)
        self.features = read_published(spark, f"{self.root}/tables", "player_features", self.version)
        self.complete = self.features.where("is_complete")
        self.train = self.complete.where(~F.col("is_holdout"))
        self._models: dict[str, object] = {}

    def model_version(self, kind: str) -> str:
        """Input, code and settings of a model: a change of any of them fits it anew."""
        return f"{self.version}-t{self.trees}-d{self.depth}-s{self.seed}" if kind == "forest" else self.version

    def model(self, kind: str):
        if kind not in self._models:
            if kind == "linear":
                m = saved_or_fit(self.spark, f"{self.root}/models", "linear", self.model_version(kind), LinearRegressionModel,
                                 lambda: fit_linear(self.train, FEATURES, TARGET))
            elif kind == "forest":
                m = saved_or_fit(self.spark, f"{self.root}/models", "forest", self.model_version(kind),
                                 RandomForestRegressionModel, lambda: fit_forest(
                                     self.train, FEATURES, TARGET, self.trees, self.depth, self.seed))
            else:
                raise ValueError(f"unknown model {kind!r}")
            self._models[kind] = m
        return self._models[kind]

    def scored(self, kind: str) -> DataFrame:
        return predict(self.model(kind), self.complete, FEATURES, "log_prediction")

    def metrics(self, kind: str) -> DataFrame:
        s = self.scored(kind).withColumn(
            "split", F.when(F.col("is_holdout"), F.lit("test")).otherwise(F.lit("train")))
        m = regression_metrics(s, "split", TARGET, "log_prediction", "market_value_eur")
        return m.select(F.lit(kind).alias("model"), "split", "n_rows", F.col("mae").alias("mae_eur"),
                        F.col("rmse").alias("rmse_eur"), F.col("r2").alias("r2_log"))

    def projected(self, kind: str = "forest") -> DataFrame:
        s = self.scored(kind)
        implied = F.expm1(F.col("log_prediction"))
        factor = band_factor("age")
        return s.select("player_id", F.col("age").cast("long").alias("age"), "market_value_eur",
                        implied.alias("performance_implied_value"), factor.alias("age_factor"),
                        (implied * factor).alias("projected_value"), "is_holdout")

    def identity(self) -> DataFrame:
        return self.features.select("player_id", "player_name", "team", "position")


# ------------------------------------------------------------------ queries


def player_linear_model(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Least squares of log market value, scored on training and held-out players.

    The coefficients are written with their feature names.
    """
    v = Valuation(spark, base, root)
    coefs = coefficients_frame(spark, v.model("linear"), FEATURES)
    publish(coefs, f"{v.root}/coefficients", "player_linear", v.version)
    return v.metrics("linear")


def player_forest_model(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Random forest (300 trees, depth 8, seed 42) of log market value, with held-out metrics."""
    return Valuation(spark, base, root).metrics("forest")


def comparison(v: Valuation) -> DataFrame:
    rows = v.metrics("linear").unionByName(v.metrics("forest"))
    test_r2 = rows.where(F.col("split") == "test").groupBy().pivot("model", ["linear", "forest"]).agg(
        F.first("r2_log"))
    winner = test_r2.select(F.when(F.coalesce(F.col("forest"), F.lit(float("-inf")))
                                   > F.coalesce(F.col("linear"), F.lit(float("-inf"))), F.lit("forest"))
                            .otherwise(F.lit("linear")).alias("w")).scalar()
    return rows.withColumn("is_better", F.col("model") == winner)


def player_model_comparison(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Linear model against forest on one split; the better held-out R² wins (ties to linear)."""
    return comparison(Valuation(spark, base, root))


def forest_feature_importance(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Impurity importances of the value forest, largest first."""
    v = Valuation(spark, base, root)
    imp = v.model("forest").featureImportances.toArray()
    rows = [(f, float(imp[i]) if i < len(imp) else 0.0) for i, f in enumerate(FEATURES)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return rank_dimension(df, [("importance", True), ("feature", False)])


def player_projected_value(spark: SparkSession, base: str, model: str = "forest",
                           root: str | None = None) -> DataFrame:
    """Model-implied value of every complete player, adjusted by an age band factor."""
    return Valuation(spark, base, root).projected(model)


def value_gaps(projected: DataFrame, identity: DataFrame) -> DataFrame:
    gaps = projected.join(identity, "player_id").withColumn(
        "value_gap_eur", F.col("projected_value") - F.col("market_value_eur").cast("double"))
    return gaps.withColumn("value_gap_pct",
                           nullable_ratio("value_gap_eur", "market_value_eur") * F.lit(100.0))


def deal_boards(gaps: DataFrame, top: int = 15) -> DataFrame:
    g = gaps.where(F.col("value_gap_pct").isNotNull()).withColumn("label", label_concat("player_name", "team"))
    cols = ["player_id", "label", "market_value_eur", "projected_value", "value_gap_eur", "value_gap_pct"]
    best = top_k(g, [("value_gap_pct", True), ("player_id", False)], top).select(
        F.lit("best").alias("board"), F.lit(None).cast("string").alias("team_key"),
        F.col("rank").cast("int").alias("rank"), *cols)
    over = top_k(g, [("value_gap_pct", False), ("player_id", False)], top).select(
        F.lit("overvalued").alias("board"), F.lit(None).cast("string").alias("team_key"),
        F.col("rank").cast("int").alias("rank"), *cols)
    team = top_n_per_group(g.where(F.col("team").isNotNull()), ["team"],
                           [("value_gap_pct", True), ("player_id", False)], 1).select(
        F.lit("team_best").alias("board"), F.col("team").alias("team_key"), F.col("rank").cast("int").alias("rank"),
        *cols)
    return best.unionByName(over).unionByName(team)


def player_best_deals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """15 best deals, 15 most overvalued players and each team's best deal by value gap."""
    v = Valuation(spark, base, root)
    return deal_boards(value_gaps(v.projected("forest"), v.identity()))


def squad_best_deals(spark: SparkSession, base: str, team: str | None = None,
                     root: str | None = None) -> DataFrame:
    """One team's players by value gap percent, best deal first.

    Without ``team`` the squad with the greatest total market value is shown.
    """
    v = Valuation(spark, base, root)
    ident = v.identity()
    if team is None:
        squads = v.features.where(F.col("team").isNotNull()).groupBy("team").agg(
            F.coalesce(F.sum("market_value_eur"), F.lit(0)).alias("total"))
        pick = squads.agg(F.max_by("team", F.struct("total", "team"))).scalar()
    else:
        pick = F.lit(team)
    g = value_gaps(v.projected("forest"), ident).where((F.col("team") == pick) & F.col("value_gap_pct").isNotNull())
    order = Window.partitionBy("team").orderBy(F.desc("value_gap_pct"), "player_id")
    return g.withColumn("rank", F.row_number().over(order)).select(F.col("rank").cast("int").alias("rank"), "player_id", "player_name", "position",
                         "market_value_eur", "projected_value", "value_gap_pct")


def player_valuation_run(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Flagship job: validated match rows → player table → scores → both models on one
    split → projections and value gaps; writes the player table, model metrics,
    the scored player table and the dashboard document."""
    from touchline.plans.ingest import accepted_current_rows

    tables = f"{root or work_dir(spark) + '/valuation'}/tables"
    version = input_version(spark, [table_path(base, "player_match_stats")]) + "-valid"
    # Scores, features, models and the document all come from this one table.
    scored = written_once(spark, tables, "players", version, lambda: P.value_scores(materialize(
        P.per90_rates(P.rollup_players(accepted_current_rows(spark, base))), "players")))
    v = Valuation(spark, base, root, players=scored, label="-valid")
    publish(comparison(v), tables, "model_metrics", v.version)
    proj = v.projected("forest").drop("age", "market_value_eur")
    out = scored.select("player_id", "player_name", "team", "position", F.col("age").cast("long").alias("age"),
                        "market_value_eur", "value_score").join(proj, "player_id", "left")
    out = out.withColumn("value_gap_eur", F.col("projected_value") - F.col("market_value_eur").cast("double"))
    out = out.withColumn("value_gap_pct", nullable_ratio("value_gap_eur", "market_value_eur") * F.lit(100.0))
    result = written_once(spark, tables, "scored_players", v.version, lambda: out)
    publish(report_document(spark, v, scored), f"{v.root}/reports", "valuation_report", v.version, fmt="json")
    return result


def report_document(spark: SparkSession, v: Valuation, scored: DataFrame) -> DataFrame:
    """One nested document: team table, leaderboards per position, deal boards, headline figures.

    ``scored`` is a written table of scored players; every part is
    derived from it, so the match rows are not read again.  Each part is
    bounded (one row per team, eight per position, fifteen per board), so it
    is packed into a single row.
    """
    teams = P.team_table_from(scored)
    boards = P.leaderboards(scored)
    deals = deal_boards(value_gaps(v.projected("forest"), v.identity()))
    team_doc = teams.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("teams"))
    pos = boards.where(F.col("board") == "position").groupBy("position_group").agg(
        F.sort_array(F.collect_list(F.struct("rank", "player_id", "player_name", "team", "value_score"))).alias("top"))
    pos_doc = pos.agg(F.map_from_entries(F.collect_list(F.struct("position_group", "top"))).alias("top_by_position"))
    deal_doc = deals.agg(F.sort_array(F.collect_list(F.struct("board", "team_key", "rank", "player_id", "label",
                                                              "value_gap_pct"))).alias("deals"))
    kpi = P.transfer_summary_from(scored)
    row = spark.range(1).select(
        team_doc.scalar().alias("teams"), pos_doc.scalar().alias("top_by_position"),
        deal_doc.scalar().alias("deals"), kpi.select(F.struct("*")).scalar().alias("headline"))
    return row.select(F.to_json(F.struct("teams", "top_by_position", "deals", "headline")).alias("document"))


def valuation_report_json(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The dashboard document as one JSON text."""
    return report_document(spark, Valuation(spark, base, root), P.scored_players(spark, base))


# ------------------------------------------------------------ team regression

ATTACKING = ["goals", "assists", "shots", "expected_goals_xg", "expected_assists_xa", "successful_dribbles"]
POSSESSION = ["key_passes", "successful_passes", "avg_pass_accuracy", "avg_save_percentage", "red_cards"]


def team_value_regression(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Team job: screen rate features, then attacking against possession least squares
    of mean team value on one shared 80/20 split of teams."""
    from touchline.plans import player_stats as S

    root = root or f"{work_dir(spark)}/team_regression"
    version = input_version(spark, [table_path(base, "player_match_stats")])
    rates = materialize(P.team_rates(spark, base), "team-rates")
    # The screening runs on the materialised rates: one pass over the match rows in all.
    publish(S.target_corr_from(rates), f"{root}/screening", "target_corr", version)
    publish(S.redundant_pairs_from(rates), f"{root}/screening", "redundant_pairs", version)
    publish(S.vif_from(rates), f"{root}/screening", "vif", version)
    target = "avg_market_value_eur"
    usable = rates.dropna(subset=[target, *ATTACKING, *POSSESSION]).withColumn(
        "is_holdout", holdout_flag("team", SEED)).withColumn(target, F.col(target).cast("double"))
    parts = []
    for name, feats in (("attacking", ATTACKING), ("possession", POSSESSION)):
        model = fit_linear(usable.where(~F.col("is_holdout")), feats, target)
        publish(coefficients_frame(spark, model, feats), f"{root}/coefficients", name, version)
        s = predict(model, usable, feats, "pred").withColumn(
            "split", F.when(F.col("is_holdout"), F.lit("test")).otherwise(F.lit("train")))
        m = regression_metrics(s, "split", target, "pred")
        parts.append(m.select(F.lit(name).alias("feature_set"), "split", "n_rows", "mae", "rmse", "r2"))
    return parts[0].unionByName(parts[1])



# ------------------------------------------------------- reference SQL (DuckDB)

PLAYER_VALUE_FEATURES_SQL = "WITH " + P.PLAYER_ROLLUP_CTE_SQL + """
SELECT player_id, ln(1 + CAST(market_value_eur AS DOUBLE)) AS log_market_value,
       """ + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC_FEATURES) + """,
       """ + ", ".join(f"CAST(coalesce(position = '{lvl}', false) AS INTEGER) AS {n}"
                       for n, lvl in POSITION_LEVELS.items()) + """,
       market_value_eur IS NOT NULL AND """ + " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_FEATURES) + """
         AS is_complete
FROM rated"""
