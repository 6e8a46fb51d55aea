"""Fetch bookkeeping over landed pages: health per source kind and latest fetch per URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonescore.operators.pages import DOCUMENTS
from zonescore.operators.ranking import positions
from zonescore.session import staged


def successful() -> F.Column:
    """Whether a fetch brought a page."""
    return (F.col("status") < 400) & F.col("html").isNotNull() & (F.col("html") != "")


def url_fetch_stats(pages: DataFrame) -> DataFrame:
    """Per URL: fetches, failed fetches, empty successes and the latest successful fetch."""
    latest = F.max(F.when(successful(), F.struct("fetched_at", "fetch_id")))
    return pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status") >= 400, 1)).alias("failed"),
        F.count(F.when((F.col("status") < 400) & (F.col("html").isNull() | (F.col("html") == "")), 1)).alias(
            "empty"
        ),
        latest.alias("latest"),
    )


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Per fetched URL: the latest successful fetch (by fetched_at, then fetch_id) and counts."""
    stats = url_fetch_stats(pages)
    return stats.select(
        "url",
        F.col("latest.fetch_id").alias("fetch_id"),
        F.col("latest.fetched_at").alias("fetched_at"),
        "fetches",
        "failed",
    )


def fetch_health(manifest: DataFrame, pages: DataFrame) -> DataFrame:
    """Per page source kind: listed, fetched and never-fetched URLs, fetches, failures and empties.

    A last row with a null kind covers fetches of URLs that the manifest does not list at all.
    """
    stats = url_fetch_stats(pages).drop("latest")
    listed = manifest.filter(F.col("source_kind") != DOCUMENTS).select("source_kind", "url").distinct()
    per_kind = (
        listed.join(stats, "url", "left")
        .groupBy("source_kind")
        .agg(
            F.count(F.lit(1)).alias("listed_urls"),
            F.count("fetches").alias("fetched_urls"),
            F.coalesce(F.sum("fetches"), F.lit(0)).alias("fetches"),
            F.coalesce(F.sum("failed"), F.lit(0)).alias("failed"),
            F.coalesce(F.sum("empty"), F.lit(0)).alias("empty"),
        )
    )
    unlisted = (
        stats.join(manifest.select("url").distinct(), "url", "left_anti")
        .agg(
            F.lit(0).alias("listed_urls"),
            F.count(F.lit(1)).alias("fetched_urls"),
            F.coalesce(F.sum("fetches"), F.lit(0)).alias("fetches"),
            F.coalesce(F.sum("failed"), F.lit(0)).alias("failed"),
            F.coalesce(F.sum("empty"), F.lit(0)).alias("empty"),
        )
        .select(F.lit(None).cast("string").alias("source_kind"), "*")
    )
    out = per_kind.unionByName(unlisted)
    return out.select(
        "source_kind",
        F.col("listed_urls").cast("bigint").alias("listed_urls"),
        F.col("fetched_urls").cast("bigint").alias("fetched_urls"),
        F.greatest(F.col("listed_urls") - F.col("fetched_urls"), F.lit(0)).cast("bigint").alias("never_fetched"),
        F.col("fetches").cast("bigint").alias("fetches"),
        F.col("failed").cast("bigint").alias("failed"),
        F.col("empty").cast("bigint").alias("empty"),
    )


def source_yield(manifest: DataFrame, landed: DataFrame, extracted: DataFrame, documents: DataFrame) -> DataFrame:
    """Per listed page source: what its latest fetch produced, and the most that any other fetch did.

    ``extracted`` has one row per market row or declaration (``is_market``) with
    its source_kind and fetch_id; ``documents`` one row per document source with
    its latest_at and declarations.
    """
    keys = ["source_kind", "url"]
    listed = manifest.select(*keys).distinct()
    produced = extracted.groupBy("source_kind", "fetch_id").agg(
        F.count(F.when(F.col("is_market"), 1)).alias("market_rows"),
        F.count(F.when(~F.col("is_market"), 1)).alias("declarations"),
    )
    fetches = staged(
        landed.select("url", "fetch_id", "fetched_at", "status")
        .join(listed.filter(F.col("source_kind") != DOCUMENTS), "url")
        .join(produced, ["source_kind", "fetch_id"], "left")
        .na.fill(0, ["market_rows", "declarations"])
    )
    latest = fetches.groupBy(*keys).agg(
        F.max(F.struct("fetched_at", "fetch_id", "status", "market_rows", "declarations")).alias("latest")
    )
    others = (
        fetches.join(latest, keys)
        .filter(F.col("fetch_id") != F.col("latest.fetch_id"))
        .groupBy(*keys)
        .agg(F.max(fetches["market_rows"] + fetches["declarations"]).alias("best_before"))
    )
    pages = latest.join(others, keys, "left").select(
        *keys,
        F.col("latest.fetched_at").alias("latest_at"),
        F.col("latest.status").alias("status"),
        F.col("latest.market_rows").alias("market_rows"),
        F.col("latest.declarations").alias("declarations"),
        "best_before",
    )
    counted = pages.unionByName(documents.withColumn("source_kind", F.lit(DOCUMENTS)), allowMissingColumns=True)
    filled = listed.join(counted, keys, "left").na.fill(0, ["market_rows", "declarations"])
    nothing = F.col("market_rows") + F.col("declarations") == 0
    return filled.select(
        *keys, "latest_at", "status", "market_rows", "declarations", "best_before",
        (nothing & (F.coalesce("best_before", F.lit(0)) > 0)).alias("stopped"),
    )


def outages(pages: DataFrame) -> DataFrame:
    """Per URL, every unbroken run of failed fetches: its start, end, length and last status.

    Fetches are numbered per URL, and failed ones once more among themselves.
    Both numbers grow alike within a run, so their difference names it, and a
    URL with very many fetches is handled by many tasks.
    """
    slim = pages.select("url", "fetch_id", "fetched_at", "status", (~F.coalesce(successful(), F.lit(False))).alias("is_failed"))
    numbered = staged(positions(slim, [F.asc("fetched_at"), F.asc("fetch_id")], ["url"], "n"))
    failures = positions(numbered.filter("is_failed").drop("is_failed"), [F.asc("n")], ["url"], "n_failed")
    first, last = F.min(F.struct("n", "fetch_id", "fetched_at")), F.max(F.struct("n", "status"))
    runs = failures.groupBy("url", (F.col("n") - F.col("n_failed")).alias("run")).agg(
        first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("failed")
    )
    following = numbered.filter("NOT is_failed").select("url", (F.col("n") - 1).alias("before"), F.col("fetched_at").alias("ended_at"))
    seconds = (F.unix_micros("ended_at") - F.unix_micros("first.fetched_at")) / 1e6
    return runs.withColumn("before", F.col("last.n")).join(following, ["url", "before"], "left").select(
        "url",
        F.col("first.fetch_id").alias("first_fetch"),
        F.col("first.fetched_at").alias("started_at"),
        "ended_at",
        "failed",
        F.col("last.status").alias("last_status"),
        (seconds / 3600).alias("hours"),
    )
