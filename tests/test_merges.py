"""Merges take in what landed since the last call, and nothing twice. The pages and rows are invented."""

from __future__ import annotations

import datetime as dt
import os

from zonescore.operators import pages
from zonescore.plans import incremental
from zonescore.session import workspace
from tests.conftest import rows

PAGES_DDL = "fetch_id long, url string, status int, fetched_at timestamp, html string"
ROW = "<table><tr><th>Locality</th><th>Price psf</th><th>Yield</th></tr><tr><td>{}</td><td>{}</td><td>3</td></tr></table>"


def batches(spark, folder, job, record):
    found = os.listdir(f"{workspace(spark, folder, job)}/{record}")
    return sorted(name for name in found if name.startswith("batch_id="))


def test_only_newly_landed_pages_are_merged(spark, scratch):
    def land(*fetches):
        landed = [(i, url, status, dt.datetime(2025, 1, day), html) for i, url, status, day, html in fetches]
        spark.createDataFrame(landed, PAGES_DDL).write.mode("append").parquet(f"{scratch}/landed_pages.parquet")

    def merged():
        found = rows(incremental.upsert_ingested_market(spark, scratch))
        return {(r["source_url"], r["zone"], r["price_psf_current"]) for r in found}

    spark.createDataFrame(
        [(pages.LISTING_TABLES, "u1", "Pune"), (pages.LISTING_TABLES, "u2", "Pune")],
        "source_kind string, url string, default_city string",
    ).write.parquet(f"{scratch}/source_manifest.parquet")
    land((1, "u1", 200, 5, ROW.format("Hill", 10)), (2, "u2", 200, 5, ROW.format("Lake", 20)))
    assert merged() == {("u1", "Hill", 10.0), ("u2", "Lake", 20.0)}
    assert merged() == {("u1", "Hill", 10.0), ("u2", "Lake", 20.0)}
    assert batches(spark, scratch, "upsert_ingested_market", "processed") == ["batch_id=0"]
    # A newer fetch replaces its URL's rows; a late one and a failed one change nothing.
    land(
        (3, "u1", 200, 6, ROW.format("Hill", 11)),
        (4, "u2", 200, 1, ROW.format("Lake", 1)),
        (5, "u2", 500, 9, None),
    )
    assert merged() == {("u1", "Hill", 11.0), ("u2", "Lake", 20.0)}
    assert batches(spark, scratch, "upsert_ingested_market", "processed") == ["batch_id=0", "batch_id=1"]


def test_pages_landed_before_their_source_is_listed_are_merged_later(spark, scratch):
    def listed(url):
        source = [(pages.LISTING_TABLES, url, "Pune")]
        spark.createDataFrame(source, "source_kind string, url string, default_city string").write.mode("append").parquet(f"{scratch}/source_manifest.parquet")

    def zones():
        return sorted(r["zone"] for r in rows(incremental.upsert_ingested_market(spark, scratch)))

    landed = [(i, url, 200, dt.datetime(2025, 1, 5), ROW.format(zone, 10)) for i, url, zone in ((1, "u1", "Hill"), (2, "u2", "Lake"))]
    spark.createDataFrame(landed, PAGES_DDL).write.parquet(f"{scratch}/landed_pages.parquet")
    listed("u1")
    assert zones() == ["Hill"]
    listed("u2")
    assert zones() == ["Hill", "Lake"]


def test_only_newly_landed_declarations_are_merged(spark, scratch):
    ddl = ", ".join(f"{c} string" for c in ["city", "zone", "lat", "lon", "declaration_type", "announced_date", "infra_impact_score"])

    def land(*impacts):
        declared = [("Pune", "Hill", "18", "73", "Road", "2025-01-01", impact) for impact in impacts]
        spark.createDataFrame(declared, ddl).coalesce(1).write.mode("append").parquet(f"{scratch}/declaration_rows.parquet")

    def merged():
        (profile,) = rows(incremental.upsert_zone_profile(spark, scratch))
        return profile["declarations"], profile["municipal_lead_raw"]

    land("10", "20")
    assert merged() == (2, 15.0)
    assert merged() == (2, 15.0)
    land("60")
    assert merged() == (3, 30.0)
    assert batches(spark, scratch, "upsert_zone_profile", "merged") == ["batch_id=0", "batch_id=1"]
