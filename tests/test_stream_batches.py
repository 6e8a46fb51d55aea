"""Streams over tables that land as several files, in shuffled order, one file per micro-batch."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from zonescore.plans import extraction, scoring
from zonescore.streaming import queries as streams
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """The odd tables, with the streamed ones split into four files each, rows shuffled."""
    source = data_dir("odd")
    folder = tmp_path_factory.mktemp("landed")
    for table in ("source_manifest", "weight_files"):
        shutil.copy(os.path.join(source, f"{table}.parquet"), folder / f"{table}.parquet")
    for table in ("market_rows", "declaration_rows", "document_pages", "landed_pages"):
        rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
        order = sorted(range(rows.num_rows), key=lambda i: (i * 7919) % rows.num_rows)
        shuffled = rows.take(order)
        quarter = (rows.num_rows + 3) // 4
        for part in range(4):
            pq.write_table(shuffled.slice(part * quarter, quarter), folder / f"{table}-part{part}.parquet")
    return str(folder)


def test_documents_across_batches(spark, landed):
    assert_same_rows(
        streams.stream_extract_documents(spark, landed).collect(),
        extraction.document_declarations(spark, data_dir("odd")).collect(),
    )


def test_zone_profile_across_batches(spark, landed):
    assert_same_rows(
        streams.stream_zone_profile(spark, landed).collect(), scoring.zone_profile(spark, data_dir("odd")).collect()
    )


def test_validation_across_batches(spark, landed):
    assert_same_rows(
        streams.stream_validate_market(spark, landed).collect(), scoring.scan_market(spark, data_dir("odd")).collect()
    )


def test_pages_across_batches(spark, landed):
    assert_same_rows(
        streams.stream_extract_pages(spark, landed).collect(), extraction.union_market(spark, data_dir("odd")).collect()
    )


def test_rerun_resumes_without_repeating(spark, landed):
    first = streams.stream_zone_profile(spark, landed).collect()
    again = streams.stream_zone_profile(spark, landed).collect()
    assert_same_rows(first, again)


def test_streams_resume_when_more_files_land(spark, landed, tmp_path):
    """Half the files land, the streams run and stop; the rest land and the streams resume."""
    folder = tmp_path / "arriving"
    folder.mkdir()
    for table in ("source_manifest", "weight_files"):
        shutil.copy(os.path.join(landed, f"{table}.parquet"), folder / f"{table}.parquet")

    def land(parts):
        for table in ("market_rows", "declaration_rows", "document_pages", "landed_pages"):
            for part in parts:
                shutil.copy(os.path.join(landed, f"{table}-part{part}.parquet"), folder / f"{table}-part{part}.parquet")

    land([2, 0])
    streams.stream_zone_profile(spark, str(folder))
    streams.stream_extract_documents(spark, str(folder))
    streams.stream_validate_market(spark, str(folder))
    streams.stream_extract_pages(spark, str(folder))
    land([3, 1])
    odd = data_dir("odd")
    assert_same_rows(streams.stream_zone_profile(spark, str(folder)).collect(), scoring.zone_profile(spark, odd).collect())
    assert_same_rows(
        streams.stream_extract_documents(spark, str(folder)).collect(), extraction.document_declarations(spark, odd).collect()
    )
    assert_same_rows(streams.stream_validate_market(spark, str(folder)).collect(), scoring.scan_market(spark, odd).collect())
    assert_same_rows(streams.stream_extract_pages(spark, str(folder)).collect(), extraction.union_market(spark, odd).collect())
