"""Physical-plan checks: built-in expressions only, filters in the scan, pruned columns."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from kestrel.plans import geography, hockey, transit


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [transit.boarding_density, transit.hourly_demand,
                                   geography.driveway_zones, hockey.shot_conversion, hockey.player_totals])
def test_no_python_evaluation(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_box_filter_reaches_scan(spark, data_root):
    plan = _plan(transit.boarding_density(spark, os.path.join(data_root, "sf0.001")))
    assert "GreaterThan(latitude,44.0)" in plan and "LessThan(longitude,-76.0)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(transit.hourly_demand(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<tap_time:string,route:int,latitude:double,longitude:double>" in plan
