"""Incremental maintenance: merge new batches into stored tables instead of rebuilding.

Each merge step reads the state committed before it and writes its result
as the version named after its batch. Re-running a step therefore rewrites
the same version from the same inputs, and a restart after a stop resumes
without losing or repeating a batch.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonescore.operators import pages, profiles
from zonescore.plans import inputs
from zonescore.plans.extraction import extracted_market
from zonescore.session import workspace
from zonescore.sources import exports
from zonescore.sources.store import filesystem, publish, read_latest
from zonescore.streaming.jobs import BATCH_DIR, batch_version, write_batch

PROFILE_KEYS = ["city", "zone"]
PROFILE_SUMS_SCHEMA = profiles.PROFILE_SUMS_SCHEMA

MARKET_STATE_COLUMNS = ["source_url", "city", "zone", *exports.MARKET_MEASURES]
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField(
            "latest",
            T.StructType([T.StructField("fetched_at", T.TimestampType()), T.StructField("fetch_id", T.LongType())]),
        ),
    ]
)
MARKET_STATE_SCHEMA = T.StructType(
    [T.StructField("source_url", T.StringType()), T.StructField("city", T.StringType()), T.StructField("zone", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in exports.MARKET_MEASURES]
)


PROCESSED_FETCH_SCHEMA = "fetch_id bigint"
MERGED_FILE_SCHEMA = "file string"


def finished_batches(spark: SparkSession, record: str) -> list[int]:
    """Numbers of the batches that ``record`` holds complete, in order."""
    path, fs = filesystem(spark, record)
    if not fs.exists(path):
        return []
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted(
        int(name.split("=")[1])
        for name in names
        if name.startswith(f"{BATCH_DIR}=") and fs.exists(child(path, f"{name}/_SUCCESS"))
    )


def read_record(spark: SparkSession, record: str, batches: list[int], schema: str) -> DataFrame:
    """What the given batches of ``record`` hold."""
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{record}/{BATCH_DIR}={b}" for b in batches])


# ---------------------------------------------------------------- zone profile


def merge_zone_profile(stored: DataFrame | None, declarations: DataFrame) -> DataFrame:
    """Add a batch's counts and sums per (city, zone) to the stored profile sums."""
    batch = profiles.profile_sums(declarations, PROFILE_KEYS)
    if stored is None:
        return batch
    return (
        stored.unionByName(batch)
        .groupBy(*PROFILE_KEYS)
        .agg(
            F.sum("declarations").alias("declarations"),
            F.sum("impact_sum").alias("impact_sum"),
            F.sum("lat_sum").alias("lat_sum"),
            F.sum("lon_sum").alias("lon_sum"),
        )
    )


def merge_zone_profile_batch(spark: SparkSession, location: str, raw_batch: DataFrame, batch_id: int) -> None:
    version = batch_version(batch_id)
    stored = read_latest(spark, location, PROFILE_SUMS_SCHEMA, before=version)
    merged = merge_zone_profile(stored, exports.clean_declarations(raw_batch))
    publish(merged.select(*[f.name for f in PROFILE_SUMS_SCHEMA.fields]), location, version=version)


def stored_zone_profile(spark: SparkSession, location: str) -> DataFrame | None:
    sums = read_latest(spark, location, PROFILE_SUMS_SCHEMA)
    return None if sums is None else profiles.profile_means(sums, PROFILE_KEYS)


def upsert_zone_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the declaration files that landed since the last call into the stored profile.

    The names of merged files are recorded after their sums are stored, so a
    stopped call is repeated whole and a finished one never merges a file twice.
    """
    base = workspace(spark, tables_dir, "upsert_zone_profile")
    location, record = f"{base}/profile", f"{base}/merged"
    raw = inputs.table(spark, tables_dir, exports.DECLARATIONS)
    done = finished_batches(spark, record)
    merged = {r["file"] for r in read_record(spark, record, done, MERGED_FILE_SCHEMA).collect()}
    landed = sorted({unquote(f) for f in raw.inputFiles()} - merged)
    if landed:
        batch_id = len(done)
        merge_zone_profile_batch(spark, location, spark.read.schema(raw.schema).parquet(*landed), batch_id)
        write_batch(spark.createDataFrame([(f,) for f in landed], MERGED_FILE_SCHEMA), record, batch_id)
    return stored_zone_profile(spark, location)


# ---------------------------------------------------------------- ingested market


def _successful(landed: DataFrame) -> DataFrame:
    return landed.filter((F.col("status") < 400) & F.col("html").isNotNull())


def _listed(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """The fetches of URLs that the manifest lists as market sources."""
    return landed.join(manifest.filter(F.col("source_kind").isin(pages.MARKET_KINDS)).select("url").distinct(), "url", "left_semi")


def merge_market_batch(
    spark: SparkSession,
    manifest: DataFrame,
    landed_batch: DataFrame,
    base: str,
    batch_id: int,
) -> None:
    """Replace the rows of every URL whose current fetch this batch supersedes.

    A URL's current fetch is its successful fetch with the greatest
    (fetched_at, fetch_id). Failed fetches and older fetches change nothing.
    """
    version = batch_version(batch_id)
    ok = _successful(_listed(manifest, landed_batch))
    candidates = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("candidate"))
    current = read_latest(spark, f"{base}/current", CURRENT_SCHEMA, before=version)
    if current is None:
        current = spark.createDataFrame([], CURRENT_SCHEMA)
    newer = candidates.join(current, "url", "left").filter(
        F.col("latest").isNull() | (F.col("candidate") > F.col("latest"))
    )
    chosen = ok.join(
        newer.select("url", F.col("candidate.fetch_id").alias("fetch_id")), ["url", "fetch_id"], "left_semi"
    )
    fresh = extracted_market(manifest, chosen).select(*MARKET_STATE_COLUMNS)
    stored = read_latest(spark, f"{base}/market", MARKET_STATE_SCHEMA, before=version)
    replaced = newer.select(F.col("url").alias("source_url"))
    market = fresh if stored is None else stored.join(replaced, "source_url", "left_anti").unionByName(fresh)
    updated = current.join(newer.select("url"), "url", "left_anti").unionByName(
        newer.select("url", F.col("candidate").alias("latest"))
    )
    publish(market, f"{base}/market", version=version)
    publish(updated, f"{base}/current", version=version)
    write_batch(landed_batch.select("fetch_id"), f"{base}/processed", batch_id)


def upsert_ingested_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the pages landed since the last call into the ingested market table, by source URL.

    Fetches are recorded as processed after their rows are stored, so a stopped
    call is repeated whole and a finished one never processes a fetch again.
    Fetches of unlisted URLs wait until the manifest lists them.
    """
    base = workspace(spark, tables_dir, "upsert_ingested_market")
    record = f"{base}/processed"
    done = finished_batches(spark, record)
    processed = read_record(spark, record, done, PROCESSED_FETCH_SCHEMA)
    manifest = inputs.manifest(spark, tables_dir)
    landed = _listed(manifest, inputs.landed_pages(spark, tables_dir)).join(processed, "fetch_id", "left_anti")
    if not done or not landed.isEmpty():
        merge_market_batch(spark, manifest, landed, base, len(done))
    return read_latest(spark, f"{base}/market", MARKET_STATE_SCHEMA)
