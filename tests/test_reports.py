"""Report queries against brute-force versions computed from their inputs."""

from __future__ import annotations

import math

import pytest

from zonescore.operators.scoring import SCORE_COLUMNS
from zonescore.plans import scoring, tuning
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def score_rows(spark, odd):
    return [r.asDict() for r in scoring.zone_scores(spark, odd).collect()]


def order_key(r):
    rest = [c for c in SCORE_COLUMNS if c not in ("city", "zone", "growth_velocity_score")]
    return (-r["growth_velocity_score"], r["zone"], *[(r[c] is not None, r[c]) for c in rest])


def test_rank_within_city_matches_sorted_groups(spark, odd, score_rows):
    got = [(r["city"], r["zone"], r["growth_velocity_score"], r["city_rank"]) for r in scoring.rank_within_city(spark, odd).collect()]
    expected = []
    for city in sorted({r["city"] for r in score_rows}):
        members = sorted((r for r in score_rows if r["city"] == city), key=order_key)
        expected += [(city, r["zone"], r["growth_velocity_score"], i + 1) for i, r in enumerate(members)]
    assert got == expected


def test_rank_all_and_top_zones(spark, odd, score_rows):
    ranked = scoring.rank_all(spark, odd).collect()
    assert [r["position"] for r in ranked] == list(range(1, len(score_rows) + 1))
    scores = [r["growth_velocity_score"] for r in ranked]
    assert scores == sorted(scores, reverse=True)
    top = [(r["city"], r["zone"], r["growth_velocity_score"]) for r in scoring.top_zones(spark, odd).collect()]
    assert top == [(r["city"], r["zone"], r["growth_velocity_score"]) for r in ranked[:5]]


def test_summaries(spark, odd, score_rows):
    tiers = {(r["city"], r["hotspot_tier"]): r for r in scoring.tier_summary(spark, odd).collect()}
    assert sum(r["rows"] for r in tiers.values()) == len(score_rows)
    zones = scoring.zone_summary(spark, odd).collect()
    for city in {r["city"] for r in zones}:
        ranked = sorted((r for r in zones if r["city"] == city), key=lambda r: r["zone_rank"])
        assert [r["zone_rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert [(-r["mean_score"], r["zone"]) for r in ranked] == sorted((-r["mean_score"], r["zone"]) for r in ranked)
    (center,) = scoring.map_center(spark, odd).collect()
    assert center["rows"] == len(score_rows)
    assert math.isclose(center["lat"], sum(r["lat"] for r in score_rows) / len(score_rows), rel_tol=1e-9)


def test_markers_truncate_toward_zero(spark, odd):
    for r in scoring.map_markers(spark, odd).collect():
        s = r["growth_velocity_score"]
        assert r["red"] == int(255 * (s / 100)) and r["green"] == int(180 * (1 - s / 100)) and r["blue"] == 70


def test_quantiles_are_scores_near_their_rank(spark, odd, score_rows):
    for r in scoring.approx_score_quantiles(spark, odd).collect():
        values = sorted(x["growth_velocity_score"] for x in score_rows if x["city"] == r["city"])
        assert r["rows"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            slack = max(1, math.ceil(0.01 * len(values)))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(k - q * len(values)) <= slack + 1 for k in ranks)


def test_joins_and_demand_match_their_parts(spark, odd):
    market = scoring.scan_market(spark, odd)
    assert scoring.join_zone_profile(spark, odd).count() == market.count()
    assert scoring.join_city_profile(spark, odd).count() == market.count()
    demand = scoring.demand_index(spark, odd).select("city", "zone", "demand_norm").collect()
    comps = scoring.score_components(spark, odd).select("city", "zone", "demand_norm").collect()
    assert_same_rows(demand, comps)


def test_best_weights_agree_with_tuned_weights(spark, odd):
    best = {r["city"]: (r["municipal"], r["demand"], r["undervaluation"]) for r in tuning.best_weights(spark, odd).collect()}
    tuned = {r["city"]: (r["municipal"], r["demand"], r["undervaluation"]) for r in tuning.tune_weights(spark, odd).collect()}
    assert all(tuned[c] == w for c, w in best.items())
