"""Physical plan checks: Python only where pages are parsed, no gathering windows, pushed filters."""

from __future__ import annotations

import re

import pytest

from zonescore.plans import extraction, scoring, tuning
from tests.conftest import data_dir

PYTHON_NODES = re.compile(r"\b(BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas|PythonUDF)\b")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.mark.parametrize(
    "query",
    [scoring.zone_scores, scoring.zone_features, tuning.tune_weights, tuning.candidate_correlation, scoring.tier_summary],
    ids=lambda q: q.__name__,
)
def test_scoring_plans_stay_in_the_jvm_without_windows(spark, folder, query):
    plan = plan_of(query(spark, folder))
    assert not PYTHON_NODES.search(plan)
    assert "Window" not in plan


def test_page_extraction_parses_once_in_python(spark, folder):
    plan = plan_of(extraction.portal_a_listings(spark, folder))
    assert len(re.findall(r"\bMapInArrow\b", plan)) == 1
    assert "Window" not in plan


def test_fetch_filters_reach_the_scan(spark, folder):
    plan = plan_of(extraction.scan_sources(spark, folder))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(status,400\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(html\)", plan)


def test_tuning_expands_candidates_on_city_summaries(spark, folder):
    plan = plan_of(tuning.candidate_correlation(spark, folder))
    assert "CartesianProduct" not in plan
    # The one nested-loop join attaches the single row of normalisation bounds.
    assert plan.count("BroadcastNestedLoopJoin") == 1
    assert re.search(r"BroadcastExchange IdentityBroadcastMode.*\n\s*\+- HashAggregate\(keys=\[\]", plan)
    assert "Generate" in plan
