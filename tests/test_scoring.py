"""Scores, tiers, projections and weight lookup on small built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonescore.operators import profiles, scoring
from zonescore.sources import exports
from zonescore.sources.weights import stored_weights, weight_entries
from tests.conftest import rows

# Each zone has every signal at its lowest, half-way or highest, so scores follow from the weights 0.45, 0.35 and 0.2.
DECLARATIONS = [
    ("Northport", zone, "10.5", "20.5", "Bridge", "2024-05-06", impact)
    for zone, impact in (("low", "20"), ("half", "40"), ("high", "60"), ("declared", "60"), ("cheap", "20"))
]
MARKET = [
    ("Northport", "low", "100", "200", "200", "2", "40", "1000"),
    ("Northport", "half", "300", "300", "200", "9", "60", "3000"),
    ("Northport", "high", "500", "400", "200", "20", "80", "5000"),
    ("Northport", "declared", "100", "200", "200", "2", "40", "1000"),
    ("Northport", "cheap", "100", "200", "200", "10", "40", "1000"),
]
DECL_DDL = ", ".join(f"{c} string" for c in exports.RAW_COLUMNS[exports.DECLARATIONS])
MARKET_DDL = ", ".join(f"{c} string" for c in exports.RAW_COLUMNS[exports.MARKET])


def sample_features(spark):
    decl = exports.clean_declarations(spark.createDataFrame(DECLARATIONS, DECL_DDL))
    market = exports.clean_market(spark.createDataFrame(MARKET, MARKET_DDL))
    return profiles.zone_features(market, decl)


def test_sample_scores_tiers_and_projections(spark):
    table = scoring.score_table(sample_features(spark)).orderBy(*scoring.score_order())
    got = [(r["zone"], r["growth_velocity_score"], r["hotspot_tier"], r["projection_24m"], r["projection_60m"]) for r in table.collect()]
    assert got == [
        ("high", 100.0, "High-Growth", 116.0, 140.0),
        ("half", 50.0, "Emerging", 58.0, 70.0),
        ("declared", 45.0, "Emerging", 52.2, 63.0),
        ("cheap", 20.0, "Monitor", 23.2, 28.0),
        ("low", 0.0, "Monitor", 0.0, 0.0),
    ]
    assert table.columns == scoring.SCORE_COLUMNS


def test_components_of_sample(spark):
    comps = {r["zone"]: r for r in rows(scoring.components(sample_features(spark)))}
    parts = ["municipal_lead_norm", "demand_norm", "undervaluation_norm"]
    assert [comps["half"][p] for p in parts] == pytest.approx([0.5, 0.5, 0.5])
    assert [comps["declared"][p] for p in parts] == pytest.approx([1.0, 0.0, 0.0])
    assert [comps["cheap"][p] for p in parts] == pytest.approx([0.0, 0.0, 1.0])


def test_unit_feature_rows_score_within_bounds(spark):
    features = spark.createDataFrame(
        [
            ("X", "none", 3.0, 7.0, 20.0, 50.0, 0.0, 0.001),
            ("X", "demand", 3.0, 9.0, 30.0, 90.0, 0.2, 0.001),
            ("X", "all", 8.0, 9.0, 30.0, 90.0, 0.2, 0.002),
        ],
        "city string, zone string, municipal_lead_raw double, listing_density double, rental_absorption double, "
        "search_volume double, pricing_velocity double, undervaluation_raw double",
    ).withColumns({"lat": F.lit(1.0), "lon": F.lit(2.0)})
    got = sorted(r["growth_velocity_score"] for r in scoring.growth_scores(features).collect())
    assert got == [0.0, 35.0, 100.0]


def test_constant_signals_and_single_row_score_zero(spark):
    features = spark.createDataFrame(
        [("X", "A", 5.0, 1.0, 1.0, 1.0, 0.1, 0.2)],
        "city string, zone string, municipal_lead_raw double, listing_density double, rental_absorption double, "
        "search_volume double, pricing_velocity double, undervaluation_raw double",
    ).withColumns({"lat": F.lit(1.0), "lon": F.lit(2.0)})
    (row,) = scoring.score_table(features).collect()
    assert row["growth_velocity_score"] == 0.0 and row["hotspot_tier"] == "Monitor"


def test_tier_edges_and_projection_examples(spark):
    df = spark.createDataFrame([(s,) for s in (-1.0, 33.0, 33.01, 66.0, 66.01, 100.0, 100.01, 10.0, 20.0)], "s double")
    out = df.select("s", scoring.hotspot_tier(F.col("s")).alias("t"), *[v.alias(k) for k, v in scoring.projections(F.col("s")).items()])
    got = {r["s"]: r for r in out.collect()}
    assert [got[s]["t"] for s in (-1.0, 33.0, 33.01, 66.0, 66.01, 100.0, 100.01)] == [
        None, "Monitor", "Emerging", "Emerging", "High-Growth", "High-Growth", None,
    ]
    assert (got[10.0]["projection_24m"], got[10.0]["projection_60m"]) == (11.6, 14.0)
    assert (got[20.0]["projection_24m"], got[20.0]["projection_60m"]) == (23.2, 28.0)


def test_zone_then_city_fallback_and_unlocated(spark):
    decl = exports.clean_declarations(
        spark.createDataFrame(
            [("P", "Z1", "10", "20", None, None, "80"), ("P", "Z2", "12", "22", "", "", "60"), ("Q", "Z9", "bad", "1", None, None, "5")],
            DECL_DDL,
        )
    )
    market = exports.clean_market(
        spark.createDataFrame(
            [
                ("P", "Z1", "1", "100", "0", "2", "3", "4"),
                ("P", "Z1", "1", "100", "0", "2", "3", "4"),
                ("P", "Z7", "1", "0", "50", "2", "3", "4"),
                ("pune", "Z1", "1", "100", "90", "2", "3", "4"),
                ("Q", "Z9", "1", "100", "90", "2", "3", "4"),
            ],
            MARKET_DDL,
        )
    )
    feats = sorted(rows(profiles.zone_features(market, decl)), key=lambda r: (r["zone"], r["price_psf_current"]))
    assert [(r["zone"], r["municipal_lead_raw"], r["lat"]) for r in feats] == [("Z1", 80.0, 10.0), ("Z1", 80.0, 10.0), ("Z7", 70.0, 11.0)]
    assert feats[0]["pricing_velocity"] == 0.0 and feats[2]["undervaluation_raw"] == 0.0
    dropped = sorted((r["city"], r["zone"]) for r in rows(profiles.drop_unlocated(market, decl)))
    assert dropped == [("Q", "Z9"), ("pune", "Z1")]


# Weight documents below are made up for the test.
WEIGHT_BODIES = [
    ("2025-01-01 00:00:00", '{"A": {"municipal": 2, "demand": 1, "undervaluation": 1}, "Z": {"municipal": 0, "demand": 0, "undervaluation": 0},'
     ' "S": {"municipal": "0.5", "demand": "high", "undervaluation": 0.2}, "B": {"municipal": true}, "N": null, "T": "x", "L": [1, 2],'
     ' "A": {"municipal": 1, "demand": 1, "undervaluation": 2}, "default": {"municipal": 0.5, "demand": 0.3, "undervaluation": 0.2}}'),
    ("2025-02-01 00:00:00", '{"A": {"municipal": 1, '),
    ("2024-12-01 00:00:00", "[]"),
]


def weight_versions(spark, bodies=WEIGHT_BODIES):
    return spark.createDataFrame(bodies, "written_at string, body string").withColumn(
        "written_at", F.to_timestamp("written_at")
    )


def test_weight_entries_normalise_and_skip_unusable(spark):
    got = {r["city"]: r for r in rows(weight_entries(weight_versions(spark)))}
    assert set(got) == {"A", "S", "B", "default"}
    assert (got["A"]["municipal"], got["A"]["demand"], got["A"]["undervaluation"]) == (0.25, 0.25, 0.5)
    s = got["S"]
    assert s["municipal"] == pytest.approx(0.5 / 1.05) and s["demand"] == pytest.approx(0.35 / 1.05)
    b = got["B"]
    assert b["municipal"] == pytest.approx(0.45) and b["demand"] == pytest.approx(0.35)


def test_stored_weights_use_newest_version_only(spark):
    assert stored_weights(weight_versions(spark)).count() == 0
    ok = stored_weights(weight_versions(spark, WEIGHT_BODIES[:1] + WEIGHT_BODIES[2:]))
    assert {r["city"] for r in ok.collect()} == {"A", "S", "B", "default"}


def test_resolve_weights_city_default_constant(spark):
    cities = spark.createDataFrame([("A",), ("Q",)], "city string")
    weights = spark.createDataFrame(
        [("A", 0.2, None, 0.3), ("default", 0.5, 0.3, 0.2)], "city string, municipal double, demand double, undervaluation double"
    )
    got = {r["city"]: r for r in rows(scoring.resolve_weights(cities, weights))}
    assert (got["A"]["w_municipal"], got["A"]["w_demand"], got["A"]["source"]) == (0.2, 0.35, "city")
    assert (got["Q"]["w_municipal"], got["Q"]["source"]) == (0.5, "default")
    none = {r["city"]: r for r in rows(scoring.resolve_weights(cities, weights.filter("city = 'A'")))}
    assert (none["Q"]["w_municipal"], none["Q"]["source"]) == (0.45, "constant")
