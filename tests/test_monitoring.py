"""Prices, sources, names, weights and scores over time, on built rows. All names and pages are invented."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from zonescore.operators import fetches, names, pages, prices
from zonescore.plans import monitoring
from zonescore.sources.configuration import read_configuration
from tests.conftest import data_dir, rows

PRICES_DDL = "city string, zone string, day date, psf double"
DAY = dt.date(2025, 3, 10)


def by(key, found):
    return {tuple(r[k] for k in key): r for r in found}


def test_monthly_median_and_change_on_the_year_before(spark):
    now = [("Pune", "Hill", DAY, p) for p in (10.0, 40.0, 20.0, 20.0)]
    year_ago = [("Pune", "Hill", dt.date(2024, 3, 31), p) for p in (5.0, 16.0, 90.0)]
    other = [("Pune", "hill", dt.date(2024, 4, 1), 7.0), ("Pune", "hill", dt.date(2024, 4, 1), 8.0)]
    found = by(["zone", "month"], rows(prices.monthly_medians(spark.createDataFrame(now + year_ago + other, PRICES_DDL))))
    latest = found["Hill", dt.date(2025, 3, 1)]
    assert (latest["listings"], latest["median_psf"], latest["year_ago_psf"]) == (4, 20.0, 16.0)
    assert latest["velocity"] == pytest.approx(0.25)
    assert found["Hill", dt.date(2024, 3, 1)]["velocity"] is None
    assert found["hill", dt.date(2024, 4, 1)]["median_psf"] == 7.5 and len(found) == 3


def test_declaration_effect_compares_a_zone_with_its_city(spark):
    def on(days, zone, price):
        return ("Pune", zone, DAY + dt.timedelta(days=days), price)

    asked = spark.createDataFrame(
        [on(-365, "Hill", 100.0), on(-366, "Hill", 9.0), on(0, "Hill", 150.0), on(364, "Hill", 130.0),
         on(365, "Hill", 9.0), on(-1, "Lake", 300.0), on(5, "Lake", 320.0)],
        PRICES_DDL,
    )
    declared = spark.createDataFrame(
        [("Pune", "Hill", "Metro", DAY), ("Pune", "Hill", "Metro", DAY), ("Pune", "Hill", None, DAY),
         ("Pune", "Hill", "Road", None), ("Pune", "Far", "Road", DAY)],
        "city string, zone string, declaration_type string, announced_date date",
    )
    found = by(["declaration_type"], rows(prices.declaration_effect(asked, declared)))
    assert set(found) == {("Metro",), (None,)}
    metro = found["Metro",]
    assert metro["declarations"] == 1 and metro["zone_change"] == pytest.approx(0.4)
    assert metro["city_change"] == pytest.approx(0.0) and metro["excess"] == pytest.approx(0.4)


def test_common_names_follow_the_usual_spelling(spark):
    def table(*pairs):
        return spark.createDataFrame(list(pairs), "city string, zone string")

    found = by(["city", "zone"], rows(names.common_names({
        "declarations": table(("Oldtown", "East  End"), ("NCR", "Ward 1")),
        "market": table(("oldtown ", "east end"), ("oldtown ", "east end"), ("Gurugram", "Hill"), ("gurgaon", "HILL")),
        "history": table(("New Delhi", "ward 1"), ("Oldtown", "West")),
    })))
    common = {k: (r["common_city"], r["common_zone"]) for k, r in found.items()}
    assert common == {
        ("Oldtown", "East  End"): ("Oldtown", "east end"),
        ("oldtown ", "east end"): ("Oldtown", "east end"),
        ("Oldtown", "West"): ("Oldtown", "West"),
        ("NCR", "Ward 1"): ("Delhi NCR", "Ward 1"),
        ("New Delhi", "ward 1"): ("Delhi NCR", "Ward 1"),
        ("Gurugram", "Hill"): ("Gurgaon", "HILL"),
        ("gurgaon", "HILL"): ("Gurgaon", "HILL"),
    }
    assert found["oldtown ", "east end"]["market"] == 2 and found["oldtown ", "east end"]["history"] == 0


def test_a_source_that_stopped_producing(spark):
    def at(day):
        return dt.datetime(2025, 1, day)

    manifest = spark.createDataFrame(
        [(pages.PORTAL_A, "a"), (pages.PORTAL_A, "b"), (pages.PORTAL_B, "never"), (pages.DOCUMENTS, "d")],
        "source_kind string, url string",
    )
    landed = spark.createDataFrame(
        [(1, "a", 200, at(1)), (2, "a", 503, at(2)), (3, "b", 200, at(5)), (4, "b", 200, at(4))],
        "fetch_id long, url string, status int, fetched_at timestamp",
    )
    extracted = spark.createDataFrame(
        [(pages.PORTAL_A, 1, True), (pages.PORTAL_A, 1, True), (pages.PORTAL_A, 3, True)],
        "source_kind string, fetch_id long, is_market boolean",
    )
    declared = spark.createDataFrame([("d", at(9), 1), ("unlisted", at(9), 1)], "url string, latest_at timestamp, declarations int")
    found = {r["url"]: list(r.values())[2:] for r in rows(fetches.source_yield(manifest, landed, extracted, declared))}
    assert found == {
        "a": [at(2), 503, 0, 0, 2, True],
        "b": [at(5), 200, 1, 0, 0, False],
        "never": [None, None, 0, 0, None, False],
        "d": [at(9), None, 0, 1, None, False],
    }


def test_zone_momentum_compares_two_versions(spark, scratch):
    first, second, third = (dt.datetime(2025, month, 1) for month in (1, 2, 3))
    spark.createDataFrame(
        [(third, "Pune", "Hill", 30.0), (third, "Pune", "Hill", 40.0), (second, "Pune", "Hill", 20.0),
         (second, "Pune", "Gone", 5.0), (third, "Pune", "New", 7.0), (third, "Pune", "New", float("nan")),
         (third, "Pune", "Unscored", None), (first, "Pune", "Hill", 90.0)],
        "published_at timestamp, city string, zone string, growth_velocity_score double",
    ).write.parquet(f"{scratch}/score_versions.parquet")
    found = {r["zone"]: list(r.values())[2:] for r in rows(monitoring.zone_momentum(spark, scratch))}
    assert found == {
        "Hill": [20.0, 35.0, 15.0, 1, 2],
        "Gone": [5.0, None, None, 1, 0],
        "New": [None, 7.0, None, 0, 1],
    }
    named = by(["zone"], rows(monitoring.zone_momentum(spark, scratch, (third, first))))
    assert named["Hill",]["change"] == -55.0


def test_source_configuration(spark, tmp_path):
    path = tmp_path / "sources.json"
    path.write_text(json.dumps({"portal_a_urls": ["u1", "u2"], "municipal_urls": [], "note": 1}))
    listed = {(r["source_kind"], r["url"], r["default_city"]) for r in rows(read_configuration(spark, str(path)))}
    assert listed == {(pages.PORTAL_A, "u1", "default"), (pages.PORTAL_A, "u2", "default")}
    path.write_text("[1, 2]")
    with pytest.raises(ValueError, match="JSON object"):
        read_configuration(spark, str(path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_configuration(spark, str(tmp_path / "missing.json"))


def test_every_listed_source_and_priced_row_is_reported(spark):
    odd = data_dir("odd")
    listed = spark.read.parquet(f"{odd}/source_manifest.parquet").select("source_kind", "url").distinct().count()
    assert monitoring.source_yield(spark, odd).count() == listed
    trend = monitoring.zone_price_trend(spark, odd).selectExpr("sum(listings)").first()[0]
    assert trend == monitoring.asking_price_rows(spark, odd).count()
