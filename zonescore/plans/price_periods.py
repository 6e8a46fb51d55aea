"""Price quantiles of any period, from stored daily summaries.

Each city and day has one KLL sketch of its asking prices. Sketches merge, so a
period needs none of its listings. An update summarises whole days anew: those
whose listed fetches have changed in number since they were last summarised. It
writes their sketches first and the table of current days last, so readers see
all of an update or nothing, and a stopped one is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonescore.operators.pages import utc_date
from zonescore.operators.prices import asking_prices
from zonescore.plans import inputs
from zonescore.plans.extraction import extracted_market
from zonescore.session import staged, workspace
from zonescore.sources.store import VERSION_PREFIX, new_version_name, publish, read_latest

SUMMARY_SCHEMA = "update_name string, day date, city string, listings bigint, sketch binary"
DAY_SCHEMA = "day date, fetches bigint, update_name string"

#: Size of a sketch; ranks are off by less than one percent of the listings.
SKETCH_K = 400


def _current_days(spark: SparkSession, base: str) -> DataFrame:
    """Per summarised day, its number of listed fetches and the update that holds its sketches."""
    days = read_latest(spark, f"{base}/days", DAY_SCHEMA)
    return days if days is not None else spark.createDataFrame([], DAY_SCHEMA)


def update_summaries(manifest: DataFrame, landed: DataFrame, base: str) -> int:
    """Summarise the days under ``base`` that have new pages; returns how many there were.

    A page counts once per listing of its URL, so a source that is listed
    later brings its days up to date too. Pages without a fetch time have no
    day and are left out.
    """
    spark = landed.sparkSession
    listings = manifest.select("url", "source_kind", "default_city").distinct()
    day = utc_date(F.col("fetched_at"))
    fetches = landed.select("url", day.alias("day")).filter("day IS NOT NULL").join(listings, "url")
    counted = fetches.groupBy("day").agg(F.count(F.lit(1)).alias("fetches"))
    current = _current_days(spark, base)
    changed = staged(counted.join(current.select("day", "fetches"), ["day", "fetches"], "left_anti"))
    first, last, n = changed.agg(F.min(F.unix_date("day")), F.max(F.unix_date("day")), F.count(F.lit(1))).first()
    if not n:
        return 0
    name = new_version_name()
    # The scan skips what lies outside this range; within it, only changed days are parsed.
    begins = lambda unix_day: F.timestamp_seconds(F.lit(unix_day * 86400))
    within = landed.filter((F.col("fetched_at") >= begins(first)) & (F.col("fetched_at") < begins(last + 1)))
    pages = within.withColumn("day", day).join(changed.select("day"), "day", "left_semi").select(*landed.columns)
    priced = asking_prices(extracted_market(manifest, pages, carry=["fetched_at"]))
    sketches = priced.groupBy("day", "city").agg(
        F.count(F.lit(1)).alias("listings"), F.kll_sketch_agg_double("psf", F.lit(SKETCH_K)).alias("sketch")
    )
    publish(sketches.select(F.lit(name).alias("update_name"), "day", "city", "listings", "sketch"), f"{base}/summaries", version=name)
    kept = current.join(changed.select("day"), "day", "left_anti")
    publish(kept.unionByName(changed.withColumn("update_name", F.lit(name))), f"{base}/days", version=name)
    return n


def period_quantiles(spark: SparkSession, base: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Per city: listings, median and 90th percentile of prices from ``first`` to ``last``, both included.

    Without a bound the period is open on that side. Listings are exact; the
    quantiles are prices whose rank is off by about one percent at most.
    """
    inside = F.lit(True)
    if first is not None:
        inside &= F.col("day") >= F.lit(first)
    if last is not None:
        inside &= F.col("day") <= F.lit(last)
    days = _current_days(spark, base).filter(inside).select("day", "update_name")
    if days.isEmpty():
        return spark.createDataFrame([], "city string, listings bigint, p50 double, p90 double")
    summaries = spark.read.schema(SUMMARY_SCHEMA).parquet(f"{base}/summaries/{VERSION_PREFIX}*").filter(inside)
    merged = summaries.join(days, ["day", "update_name"], "left_semi").groupBy("city").agg(
        F.sum("listings").alias("listings"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch")
    )
    quantile = lambda q: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
    return merged.select("city", "listings", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def period_price_quantiles(
    spark: SparkSession, tables_dir: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Median and 90th percentile of asking prices per city for a period, from daily summaries brought up to date."""
    base = workspace(spark, tables_dir, "period_price_quantiles")
    update_summaries(inputs.manifest(spark, tables_dir), inputs.landed_pages(spark, tables_dir), base)
    return period_quantiles(spark, base, first, last)
