"""Correlations, trend lines, distribution shape, densities and VIF."""

from __future__ import annotations

import math

import numpy as np
import pytest
from touchline.plans import player_stats as S

from oracle import assert_same_rows, duckdb_over

CASES = [
    ("corr_matrix", S.CORR_MATRIX_SQL),
    ("team_confound_check", S.TEAM_CONFOUND_CHECK_SQL),
    ("score_rating_corr", S.SCORE_RATING_CORR_SQL),
    ("trend_lines", S.TREND_LINES_SQL),
    ("team_value_target_corr", S.TEAM_VALUE_TARGET_CORR_SQL),
    ("team_redundant_pairs", S.TEAM_REDUNDANT_PAIRS_SQL),
    ("player_feature_corr", S.PLAYER_FEATURE_CORR_SQL),
    ("market_value_shape", S.MARKET_VALUE_SHAPE_SQL),
    ("density_curve", S.DENSITY_CURVE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same_rows(getattr(S, name)(spark, sf001), duckdb_over(sf001), sql, rel_tol=1e-7, abs_tol=1e-9)


def test_team_vif_rows(spark, sf001):
    rows = S.team_vif(spark, sf001).collect()
    assert [r.feature for r in rows] == S.VIF_FEATURES
    assert all(r.vif >= 1.0 for r in rows)


def test_density_integrates_to_one(spark, sf001):
    rows = sorted(S.density_curve(spark, sf001).collect(), key=lambda r: r.point_index)
    step = rows[1].x - rows[0].x
    assert len(rows) == 200 and abs(sum(r.density for r in rows) * step - 1) < 0.02
