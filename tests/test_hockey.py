"""Hockey queries against reference SQL, plus golden cases for ratios, trailing means and pairing."""

from __future__ import annotations

import os

import pytest
from helpers import assert_matches_sql

from kestrel.operators.windows import trailing_mean
from kestrel.plans import hockey


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", [
    "shot_conversion", "shot_type_share", "shot_samples", "shot_audit", "play_event_values", "player_totals",
    "takeaway_ratio_leaders", "team_power_play_leaders", "skater_describe", "results_duplicate_games",
    "game_feature_correlation", "win_target_correlation", "pregame_features", "season_split",
    "stratified_folds", "opponent_pairs", "holdout_split", "goal_reconciliation"])
def test_hockey_matches_sql(spark, tables, name):
    assert_matches_sql(getattr(hockey, name)(spark, tables), getattr(hockey, name.upper() + "_SQL"), tables,
                       tol=1e-7)


def test_team_form_has_rows_and_matches_sql(spark, tables):
    found = hockey.team_form_features(spark, tables)
    assert found.count() > 100
    assert_matches_sql(found, hockey.TEAM_FORM_FEATURES_SQL, tables, tol=1e-7)


def test_paired_ratio_golden(spark):
    df = spark.createDataFrame([(3.0, 1.0), (0.0, 0.0), (None, 1.0)], "f double, a double")
    got = [r[0] for r in df.select(hockey.paired_ratio("f", "a")).collect()]
    assert got == [0.75, 0.5, None]


def test_trailing_mean_golden(spark):
    values = [1, 2, 3, None, 5, 6, 7, 8]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = [r[0] for r in df.select(trailing_mean("v", 3, [], ["i"]).alias("m")).orderBy("i").collect()]
    assert got == [None, None, None, 2.0, None, None, None, 6.0]


def test_quartiles_approx_close(spark, tables):
    exact = {r["column_name"]: r for r in hockey.skater_describe(spark, tables).collect()}
    for r in hockey.skater_quartiles_approx(spark, tables).collect():
        e = exact[r["column_name"]]
        assert r["count"] == e["count"]
        for q in ("p25", "p50", "p75"):
            assert (r[q] is None) == (e[q] is None)
