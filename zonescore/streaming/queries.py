"""Stream entry points over a tables folder: each table is read as a file stream.

Every call runs its stream over all files available now, then returns the
sink's final contents. The checkpoint and sinks live in the session's
workspace, so calling again resumes from the committed progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonescore.operators import documents, pages, profiles
from zonescore.plans import inputs
from zonescore.session import workspace
from zonescore.sources import exports
from zonescore.sources.store import read_latest
from zonescore.streaming import jobs, weekly


def _stream(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Every parquet file of ``table``, be it a single file or a folder of part files, as files land."""
    path = f"{tables_dir.rstrip('/')}/{table}*.parquet"
    return jobs.read_table_stream(spark, path, spark.read.parquet(path).schema)


def stream_validate_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean market rows as a stream; invalid rows go to a quarantine with their reason."""
    base = workspace(spark, tables_dir, "stream_validate_market")
    stream = _stream(spark, tables_dir, exports.MARKET)
    jobs.validate_market(stream, f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint")
    return jobs.read_batches(spark, f"{base}/valid", exports.MARKET_SCHEMA)


def stream_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-zone declaration profile kept up to date from streamed declaration rows."""
    base = workspace(spark, tables_dir, "stream_zone_profile")
    stream = _stream(spark, tables_dir, exports.DECLARATIONS)
    jobs.maintain_zone_profile(stream, f"{base}/profile", f"{base}/checkpoint")
    sums = read_latest(spark, f"{base}/profile", profiles.PROFILE_SUMS_SCHEMA)
    if sums is None:
        sums = spark.createDataFrame([], profiles.PROFILE_SUMS_SCHEMA)
    return profiles.profile_means(sums, ["city", "zone"])


def stream_extract_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document declarations maintained while document pages stream in."""
    base = workspace(spark, tables_dir, "stream_extract_documents")
    stream = _stream(spark, tables_dir, "document_pages")
    manifest = inputs.manifest(spark, tables_dir)
    jobs.maintain_document_declarations(stream, manifest, f"{base}/declarations", f"{base}/checkpoint")
    rows = read_latest(spark, f"{base}/declarations", documents.DECLARATION_SCHEMA)
    return rows if rows is not None else spark.createDataFrame([], documents.DECLARATION_SCHEMA)


def stream_extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market rows extracted from landed pages as they stream in, the manifest as lookup."""
    base = workspace(spark, tables_dir, "stream_extract_pages")
    stream = _stream(spark, tables_dir, "landed_pages")
    manifest = inputs.manifest(spark, tables_dir)
    jobs.extract_page_stream(stream, manifest, f"{base}/market", f"{base}/checkpoint")
    return jobs.read_batches(spark, f"{base}/market", pages.LISTING_SCHEMA).select(*pages.LISTING_COLUMNS)


def weekly_prices(spark: SparkSession, tables_dir: str, delay_days: int = weekly.DELAY_DAYS) -> DataFrame:
    """Listings and mean price per city and week, kept up to date while pages stream in."""
    base = workspace(spark, tables_dir, "weekly_prices")
    weekly.maintain_weekly_prices(_stream(spark, tables_dir, "landed_pages"), inputs.manifest(spark, tables_dir), base, delay_days)
    return weekly.weekly_prices(spark, base)
