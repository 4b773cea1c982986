"""Physical plans: no Python evaluation, no cartesian or nested-loop joins, pruned scans."""

import contextlib
import io

import pytest

from zonestats.plans import core, maps, reports
from zonestats.plans.study import Study

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("make", [
    lambda s, d: core.bundle_income_correlation_table(s, d),
    lambda s, d: core.observation_price_index(s, d),
    lambda s, d: maps.polygon_zone_assignment(s, d),
    lambda s, d: reports.observation_outcome_counts(s, d),
], ids=["correlation", "price_index", "polygon_zones", "outcomes"])
def test_plans_stay_in_the_jvm(spark, small_dir, make):
    plan = _plan(make(spark, small_dir))
    for word in BANNED:
        assert word not in plan


def test_observation_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _plan(Study(spark, small_dir).panel)
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "loc_lat" in line]
    assert scans
    for line in scans:
        assert "place_name" not in line and "observed_at" not in line and "spec_product" not in line
    assert "PushedFilters: [IsNotNull(normalized_price), Not(EqualTo(normalized_price,g))" in plan


@pytest.mark.parametrize("make, scans", [
    (reports.observation_outcome_counts, 1),
    (reports.zone_coverage_report, 0),  # all columns come from sums that were stored in one pass
], ids=["outcomes", "coverage"])
def test_reports_read_the_observations_once(spark, small_dir, make, scans):
    plan = _plan(make(spark, small_dir))
    assert sum("Location" in line and "price_observations" in line for line in plan.splitlines()) == scans
