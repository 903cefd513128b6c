"""Win models on full seasons: which rows they predict, how well, and that the test season teaches them nothing."""

from __future__ import annotations

import os

import numpy as np
import pytest

from kestrel.operators.sampling import assign_folds, split_by_period
from kestrel.plans import hockey


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def form(spark, tables):
    return hockey.season_form(spark, tables, (1, 10)).persist()


def test_folds_split_and_pairs_on_full_seasons(form):
    train = split_by_period(form, "season", 2018).where("split = 'train'").select("season", "team", "gameId", "WON")
    rows = sorted(tuple(r) for r in train.collect())
    assert rows and max(r[0] for r in rows) == 2017
    folds = {(r.season, r.team, r.gameId): r.fold for r in assign_folds(train, "WON", 5, ["season", "team", "gameId"]).collect()}
    for won in (0, 1):
        of_class = [r[:3] for r in rows if r[3] == won]
        assert [folds[key] for key in of_class] == [i * 5 // len(of_class) for i in range(len(of_class))]
    pairs = hockey.pair_opponents(form).select("gameId", "team", "opp_team", "WON", "opp_WON").collect()
    assert len({r.gameId for r in pairs}) == len(pairs) > 100 and all(r.team != r.opp_team for r in pairs)
    decided = [r for r in pairs if r.WON != r.opp_WON]
    assert abs(sum(r.WON for r in decided) * 2 - len(decided)) <= 1
