"""Streams and incremental merges reach the same tables as the batch jobs."""

from __future__ import annotations

import pytest

from zonescore.plans import extraction, incremental, scoring
from zonescore.streaming import queries as streams
from tests.conftest import assert_same_rows, data_dir


def same(a, b):
    assert_same_rows(a.collect(), b.collect())


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_stream_validation_splits_every_row(spark, odd):
    cleaned = streams.stream_validate_market(spark, odd)
    same(cleaned, scoring.scan_market(spark, odd))
    quarantined = scoring.quarantine_market(spark, odd)
    assert cleaned.count() + quarantined.count() == scoring.default_city(spark, odd).count()


def test_stream_zone_profile_equals_batch_profile(spark, odd):
    same(streams.stream_zone_profile(spark, odd), scoring.zone_profile(spark, odd))


def test_upsert_zone_profile_equals_batch_profile(spark, odd):
    same(incremental.upsert_zone_profile(spark, odd), scoring.zone_profile(spark, odd))
    again = incremental.upsert_zone_profile(spark, odd)
    assert again.count() == scoring.zone_profile(spark, odd).count()


def test_stream_documents_equal_batch_documents(spark, odd):
    same(streams.stream_extract_documents(spark, odd), extraction.document_declarations(spark, odd))


def test_stream_pages_equal_union_market(spark, odd):
    same(streams.stream_extract_pages(spark, odd), extraction.union_market(spark, odd))


def test_upsert_market_keeps_rows_of_latest_fetch_only(spark, odd):
    merged = incremental.upsert_ingested_market(spark, odd)
    latest = extraction.latest_fetches(spark, odd).filter("fetch_id IS NOT NULL").select("fetch_id")
    from zonescore.plans import inputs

    landed = inputs.landed_pages(spark, odd).join(latest, "fetch_id", "left_semi")
    expected = extraction.extracted_market(inputs.manifest(spark, odd), landed).select(
        *incremental.MARKET_STATE_COLUMNS
    )
    same(merged, expected)
    same(incremental.upsert_ingested_market(spark, odd), expected)
